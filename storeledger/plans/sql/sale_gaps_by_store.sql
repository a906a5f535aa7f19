SELECT o.store_code, d.datetime, lead(d.datetime) OVER (PARTITION BY o.store_code ORDER BY d.datetime) - d.datetime AS next_gap
FROM orders_table o JOIN dim_date_times d ON o.date_uuid = d.date_uuid
WHERE o.store_code IS NOT NULL AND d.datetime IS NOT NULL
