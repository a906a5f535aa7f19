, fk AS (
  SELECT 'date_uuid' AS key_column, date_uuid AS key_value FROM orders_table o
    WHERE date_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date_times d WHERE d.date_uuid = o.date_uuid)
  UNION ALL SELECT 'user_uuid', user_uuid FROM orders_table o
    WHERE user_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_users d WHERE d.user_uuid = o.user_uuid)
  UNION ALL SELECT 'card_number', card_number FROM orders_table o
    WHERE card_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_card_details d WHERE d.card_number = o.card_number)
  UNION ALL SELECT 'store_code', store_code FROM orders_table o
    WHERE store_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store_details d WHERE d.store_code = o.store_code)
  UNION ALL SELECT 'product_code', product_code FROM orders_table o
    WHERE product_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_code = o.product_code)
)
SELECT key_column, key_value, count(*) AS fact_rows FROM fk GROUP BY key_column, key_value
