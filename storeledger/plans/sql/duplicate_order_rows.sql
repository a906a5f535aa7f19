SELECT level_0, date_uuid, count(*) AS copies FROM raw_orders
GROUP BY ALL HAVING count(*) > 1
