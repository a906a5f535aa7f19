, g AS (
  SELECT CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location, o.product_quantity, count(*) AS sales
  FROM orders_table o LEFT JOIN dim_store_details s ON o.store_code = s.store_code GROUP BY ALL
)
SELECT location, product_quantity, sales, CAST(sales AS DOUBLE) / sum(sales) OVER (PARTITION BY location) AS share FROM g
