, keys AS (
  SELECT 'dim_date_times' AS table_name, 'date_uuid' AS key_column, date_uuid AS key_value FROM dim_date_times
  UNION ALL SELECT 'dim_users', 'user_uuid', user_uuid FROM dim_users
  UNION ALL SELECT 'dim_store_details', 'store_code', store_code FROM dim_store_details
  UNION ALL SELECT 'dim_products', 'product_code', product_code FROM dim_products
  UNION ALL SELECT 'dim_card_details', 'card_number', card_number FROM dim_card_details
)
SELECT table_name, key_column, key_value, count(*) AS row_count
FROM keys GROUP BY table_name, key_column, key_value
HAVING key_value IS NULL OR count(*) > 1
