SELECT CAST(d.datetime AS DATE) AS sale_date, count(*) AS sales,
       CAST(sum(CAST(p.product_price * o.product_quantity AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS total_sales
FROM orders_table o
JOIN dim_date_times d ON o.date_uuid = d.date_uuid
LEFT JOIN dim_products p ON o.product_code = p.product_code
WHERE d.datetime IS NOT NULL
GROUP BY CAST(d.datetime AS DATE)
