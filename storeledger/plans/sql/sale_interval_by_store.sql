SELECT store_code, count(*) AS sales,
       CASE WHEN count(*) >= 2 THEN to_microseconds(CAST(round((epoch_us(max(datetime)) - epoch_us(min(datetime))) / (count(*) - 1)) AS BIGINT)) END AS mean_gap,
       min(datetime) AS first_sale, max(datetime) AS last_sale
FROM enriched WHERE datetime IS NOT NULL AND store_code IS NOT NULL GROUP BY store_code
