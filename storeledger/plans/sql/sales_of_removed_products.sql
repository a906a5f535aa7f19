SELECT product_code, count(*) AS sales, CAST(sum(product_quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales, max(datetime) AS last_sale
FROM enriched e WHERE product_code IN (SELECT product_code FROM dim_products WHERE still_available = false)
GROUP BY product_code
