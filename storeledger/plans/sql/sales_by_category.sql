SELECT category, store_country_code, count(*) AS sales, CAST(sum(product_quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales FROM enriched GROUP BY category, store_country_code
