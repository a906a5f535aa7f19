, per_store AS (
  SELECT store_code, sum(revenue) AS total FROM enriched WHERE store_code IS NOT NULL GROUP BY store_code
), st AS (
  SELECT s.country_code, s.store_code, CAST(coalesce(p.total, 0) AS DECIMAL(38, 2)) AS total_sales
  FROM dim_store_details s LEFT JOIN per_store p ON s.store_code = p.store_code
)
SELECT country_code, store_code, total_sales,
       CAST(rank() OVER (PARTITION BY country_code ORDER BY total_sales DESC) AS INTEGER) AS rank_in_country,
       CASE WHEN sum(total_sales) OVER (PARTITION BY country_code) <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY country_code) AS DOUBLE) END AS share_of_country
FROM st
