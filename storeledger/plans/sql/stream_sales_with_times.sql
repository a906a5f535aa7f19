SELECT level_0, any_value(o.date_uuid) AS date_uuid, min(datetime) AS datetime
FROM raw_orders o LEFT JOIN dim_date_times d ON replace(lower(o.date_uuid), '-', '') = replace(lower(d.date_uuid), '-', '')
GROUP BY level_0
