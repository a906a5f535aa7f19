SELECT CAST(year(join_date) AS INTEGER) AS join_year, CAST(month(join_date) AS INTEGER) AS join_month,
       count(*) AS new_customers,
       count(*) FILTER (WHERE user_uuid IN (SELECT user_uuid FROM orders_table WHERE user_uuid IS NOT NULL)) AS buyers
FROM dim_users GROUP BY ALL
