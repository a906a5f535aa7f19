, pk AS (
  SELECT 'dim_date_times' AS table_name, 'date_uuid' AS key_column, date_uuid AS k FROM dim_date_times
  UNION ALL SELECT 'dim_users', 'user_uuid', user_uuid FROM dim_users
  UNION ALL SELECT 'dim_store_details', 'store_code', store_code FROM dim_store_details
  UNION ALL SELECT 'dim_products', 'product_code', product_code FROM dim_products
  UNION ALL SELECT 'dim_card_details', 'card_number', card_number FROM dim_card_details
), pk_groups AS (
  SELECT table_name, key_column, k, count(*) AS n FROM pk GROUP BY ALL
), pk_counts AS (
  SELECT table_name, 'primary_key' AS check_name, key_column,
         CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations
  FROM pk_groups GROUP BY table_name, key_column
), fk_counts AS (
  SELECT 'orders_table' AS table_name, 'foreign_key' AS check_name, 'date_uuid' AS key_column,
         count(*) FILTER (WHERE date_uuid IS NOT NULL AND date_uuid NOT IN (SELECT date_uuid FROM dim_date_times WHERE date_uuid IS NOT NULL)) AS violations FROM orders_table
  UNION ALL SELECT 'orders_table', 'foreign_key', 'user_uuid',
         count(*) FILTER (WHERE user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM dim_users WHERE user_uuid IS NOT NULL)) FROM orders_table
  UNION ALL SELECT 'orders_table', 'foreign_key', 'store_code',
         count(*) FILTER (WHERE store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM dim_store_details WHERE store_code IS NOT NULL)) FROM orders_table
  UNION ALL SELECT 'orders_table', 'foreign_key', 'product_code',
         count(*) FILTER (WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL)) FROM orders_table
  UNION ALL SELECT 'orders_table', 'foreign_key', 'card_number',
         count(*) FILTER (WHERE card_number IS NOT NULL AND card_number NOT IN (SELECT card_number FROM dim_card_details WHERE card_number IS NOT NULL)) FROM orders_table
)
SELECT * FROM pk_counts UNION ALL SELECT * FROM fk_counts
