SELECT d."year", d.datetime, lead(d.datetime) OVER (PARTITION BY d."year" ORDER BY d.datetime) - d.datetime AS next_gap
FROM orders_table o JOIN dim_date_times d ON o.date_uuid = d.date_uuid
