, t AS (
  SELECT product_code, CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales, CAST(sum(product_quantity) AS BIGINT) AS units
  FROM enriched WHERE product_price IS NOT NULL GROUP BY product_code
)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_code ASC) AS INTEGER) AS rank, product_code, total_sales, units
FROM t ORDER BY total_sales DESC, product_code ASC LIMIT 10
