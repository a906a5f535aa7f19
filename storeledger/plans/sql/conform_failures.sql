, users_kept AS (SELECT DISTINCT * EXCLUDE ("index", code) FROM u_good),
cards_kept AS (SELECT DISTINCT cn, ed, card_provider, date_payment_confirmed FROM c_good),
times_kept AS (SELECT DISTINCT * FROM dt_good),
products_kept AS (SELECT * FROM p_good),
stores_kept AS (SELECT * FROM s_good)
SELECT 'dim_users' AS table_name, 'date_of_birth' AS column_name, count(*) FILTER (WHERE date_of_birth IS NOT NULL AND try_strptime(date_of_birth, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d']) IS NULL) AS failures FROM users_kept
UNION ALL SELECT 'dim_users', 'join_date', count(*) FILTER (WHERE join_date IS NOT NULL AND try_strptime(join_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d']) IS NULL) FROM users_kept
UNION ALL SELECT 'dim_card_details', 'card_number',
  count(*) FILTER (WHERE cn IS NOT NULL AND NOT regexp_full_match(trim(cn, '?'), '[0-9]+')) FROM cards_kept
UNION ALL SELECT 'dim_card_details', 'date_payment_confirmed', count(*) FILTER (WHERE date_payment_confirmed IS NOT NULL AND try_strptime(date_payment_confirmed, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d']) IS NULL) FROM cards_kept
UNION ALL SELECT 'dim_store_details', 'longitude',
  count(*) FILTER (WHERE store_type IS DISTINCT FROM 'Web Portal' AND longitude IS NOT NULL AND TRY_CAST(longitude AS DOUBLE) IS NULL) FROM stores_kept
UNION ALL SELECT 'dim_store_details', 'latitude',
  count(*) FILTER (WHERE store_type IS DISTINCT FROM 'Web Portal' AND latitude IS NOT NULL AND TRY_CAST(latitude AS DOUBLE) IS NULL) FROM stores_kept
UNION ALL SELECT 'dim_store_details', 'staff_numbers',
  count(*) FILTER (WHERE staff_numbers IS NOT NULL
                   AND TRY_CAST(nullif(regexp_replace(staff_numbers, '[^0-9]', '', 'g'), '') AS SMALLINT) IS NULL) FROM stores_kept
UNION ALL SELECT 'dim_store_details', 'opening_date', count(*) FILTER (WHERE opening_date IS NOT NULL AND try_strptime(opening_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d']) IS NULL) FROM stores_kept
UNION ALL SELECT 'dim_products', 'product_price',
  count(*) FILTER (WHERE product_price IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(
      CASE WHEN starts_with(product_price, '£') THEN replace(product_price, '£', '') ELSE product_price END,
      '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    THEN CASE WHEN starts_with(product_price, '£') THEN replace(product_price, '£', '') ELSE product_price END END
    AS DECIMAL(12, 2)) IS NULL) FROM products_kept
UNION ALL SELECT 'dim_products', 'weight', count(*) FILTER (WHERE weight IS NOT NULL AND kg IS NULL) FROM p_kg
UNION ALL SELECT 'dim_products', 'date_added', count(*) FILTER (WHERE date_added IS NOT NULL AND try_strptime(date_added, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d']) IS NULL) FROM products_kept
UNION ALL SELECT 'dim_date_times', 'datetime',
  count(*) FILTER (WHERE "timestamp" IS NOT NULL AND "month" IS NOT NULL AND "year" IS NOT NULL AND "day" IS NOT NULL
    AND try_strptime(CAST(TRY_CAST("year" AS INTEGER) AS VARCHAR) || '-' || CAST(TRY_CAST("month" AS INTEGER) AS VARCHAR)
                     || '-' || CAST(TRY_CAST("day" AS INTEGER) AS VARCHAR) || ' ' || "timestamp", '%Y-%m-%d %H:%M:%S') IS NULL)
  FROM times_kept
UNION ALL SELECT 'orders_table', 'product_quantity',
  count(*) FILTER (WHERE product_quantity IS NOT NULL AND product_quantity NOT BETWEEN -32768 AND 32767) FROM raw_orders
UNION ALL SELECT 'orders_table', 'date_uuid',
  count(*) FILTER (WHERE date_uuid IS NOT NULL AND NOT regexp_full_match(lower(date_uuid), '\{?(-*[0-9a-f]){32}-*\}?')) FROM raw_orders
UNION ALL SELECT 'orders_table', 'user_uuid',
  count(*) FILTER (WHERE user_uuid IS NOT NULL AND NOT regexp_full_match(lower(user_uuid), '\{?(-*[0-9a-f]){32}-*\}?')) FROM raw_orders
