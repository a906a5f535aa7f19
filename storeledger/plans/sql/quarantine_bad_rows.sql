, labelled AS (
  SELECT 'raw_date_times' AS table_name, CASE WHEN coalesce(regexp_full_match("timestamp", '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match("month", '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match("year", '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match("day", '[0-9A-Z]{10}'), false) THEN 'scrambled' WHEN "timestamp" IS NOT DISTINCT FROM 'NULL' AND "month" IS NOT DISTINCT FROM 'NULL' THEN 'null_text' END AS reason FROM raw_date_times
  UNION ALL SELECT 'raw_users', CASE WHEN coalesce(regexp_full_match(first_name, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(last_name, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(date_of_birth, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(company, '[0-9A-Z]{10}'), false) THEN 'scrambled' WHEN first_name IS NOT DISTINCT FROM 'NULL' AND last_name IS NOT DISTINCT FROM 'NULL' THEN 'null_text' END FROM raw_users
  UNION ALL SELECT 'raw_cards', CASE WHEN coalesce(regexp_full_match(cn, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(ed, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(card_provider, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(date_payment_confirmed, '[0-9A-Z]{10}'), false) THEN 'scrambled' WHEN cn IS NOT DISTINCT FROM 'NULL' AND ed IS NOT DISTINCT FROM 'NULL' THEN 'null_text' END FROM c_split
  UNION ALL SELECT 'raw_products', CASE WHEN coalesce(regexp_full_match(product_name, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(product_price, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(weight, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(category, '[0-9A-Z]{10}'), false) THEN 'scrambled' WHEN product_name IS NOT DISTINCT FROM 'NULL' AND product_price IS NOT DISTINCT FROM 'NULL' THEN 'null_text' WHEN product_name IS NULL AND product_price IS NULL AND weight IS NULL AND category IS NULL AND ean IS NULL AND date_added IS NULL AND uuid IS NULL AND removed IS NULL AND product_code IS NULL THEN 'empty' END FROM raw_products
  UNION ALL SELECT 'store_responses', CASE WHEN coalesce(regexp_full_match(address, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(longitude, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(lat, '[0-9A-Z]{10}'), false) AND coalesce(regexp_full_match(locality, '[0-9A-Z]{10}'), false) THEN 'scrambled' WHEN address IS NOT DISTINCT FROM 'NULL' AND longitude IS NOT DISTINCT FROM 'NULL' THEN 'null_text' END FROM s_records
)
SELECT table_name, reason, count(*) AS "rows" FROM labelled WHERE reason IS NOT NULL GROUP BY table_name, reason
