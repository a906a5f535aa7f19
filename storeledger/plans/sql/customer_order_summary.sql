SELECT user_uuid, count(*) AS sales, CAST(sum(product_quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_sales, min(datetime) AS first_sale, max(datetime) AS last_sale,
       count(DISTINCT store_code) AS stores
FROM enriched WHERE user_uuid IS NOT NULL GROUP BY user_uuid
