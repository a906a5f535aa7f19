SELECT d.time_period, count(*) AS sales, CAST(sum(o.product_quantity) AS BIGINT) AS units,
       CAST(sum(CAST(p.product_price * o.product_quantity AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS total_sales
FROM orders_table o
LEFT JOIN dim_date_times d ON o.date_uuid = d.date_uuid
LEFT JOIN dim_products p ON o.product_code = p.product_code
GROUP BY d.time_period
