SELECT user_uuid, country_code, join_date FROM dim_users
WHERE user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM orders_table WHERE user_uuid IS NOT NULL)
