-- The six star tables stated directly in DuckDB SQL over the raw extracts
-- (raw_orders, raw_date_times, raw_users, raw_cards, raw_products, store_responses).
-- A common-table-expression list: queries prepend "WITH" and append their own CTEs.
orders_table AS (
  SELECT
    CASE WHEN regexp_full_match(lower(date_uuid), '\{?(-*[0-9a-f]){32}-*\}?')
         THEN regexp_replace(regexp_replace(lower(date_uuid), '[{}-]', '', 'g'), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS date_uuid,
    CASE WHEN regexp_full_match(lower(user_uuid), '\{?(-*[0-9a-f]){32}-*\}?')
         THEN regexp_replace(regexp_replace(lower(user_uuid), '[{}-]', '', 'g'), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS user_uuid,
    card_number, store_code, product_code,
    CAST(product_quantity AS SMALLINT) AS product_quantity
  FROM raw_orders
),
dt_good AS (
  SELECT * FROM raw_date_times
  WHERE NOT (coalesce(regexp_full_match("timestamp", '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match("month", '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match("year", '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match("day", '[0-9A-Z]{10}'), false))
    AND NOT ("timestamp" IS NOT DISTINCT FROM 'NULL' AND "month" IS NOT DISTINCT FROM 'NULL')
),
dim_date_times AS (
  SELECT DISTINCT
    "timestamp",
    CAST(CAST("month" AS INTEGER) AS VARCHAR) AS "month",
    CAST(CAST("year" AS INTEGER) AS VARCHAR) AS "year",
    CAST(CAST("day" AS INTEGER) AS VARCHAR) AS "day",
    time_period,
    lower(date_uuid) AS date_uuid,
    CAST(strptime(CAST(CAST("year" AS INTEGER) AS VARCHAR) || '-' || CAST(CAST("month" AS INTEGER) AS VARCHAR) || '-'
                  || CAST(CAST("day" AS INTEGER) AS VARCHAR) || ' ' || "timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS datetime
  FROM dt_good
),
u_good AS (
  SELECT *,
    CASE WHEN country = 'United Kingdom' AND country_code = 'GGB' THEN 'GB' ELSE country_code END AS code
  FROM raw_users
  WHERE NOT (coalesce(regexp_full_match(first_name, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(last_name, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(date_of_birth, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(company, '[0-9A-Z]{10}'), false))
    AND NOT (first_name IS NOT DISTINCT FROM 'NULL' AND last_name IS NOT DISTINCT FROM 'NULL')
),
u_ph1 AS (
  SELECT *, CASE
    WHEN code = 'US' AND starts_with(phone_number, '(') AND contains(phone_number, ')') THEN replace(replace(phone_number, '(', ''), ')', ' ')
    WHEN code = 'GB' AND starts_with(phone_number, '+44') AND contains(phone_number, '(0)') THEN replace(phone_number, '(0)', '')
    WHEN code = 'DE' AND starts_with(phone_number, '+49') AND contains(phone_number, '(0)') THEN replace(phone_number, '(0)', '')
    ELSE phone_number END AS p1
  FROM u_good
),
u_ph2 AS (
  SELECT *, CASE
    WHEN code = 'US' THEN replace(replace(replace(p1, '.', ' '), '-', ' '), 'x', ' ext ')
    WHEN code IN ('GB', 'DE') AND starts_with(p1, '(') THEN replace(replace(p1, '(', ''), ')', '')
    ELSE p1 END AS p2
  FROM u_ph1
),
u_ph3 AS (
  SELECT *, CASE
    WHEN code = 'US' AND starts_with(p2, '001') THEN trim(substr(p2, 4))
    WHEN code = 'GB' AND starts_with(p2, '0') THEN '+44' || substr(p2, 2)
    WHEN code = 'DE' AND starts_with(p2, '0') THEN replace('+49' || substr(p2, 2), ' ', '')
    ELSE p2 END AS p3
  FROM u_ph2
),
u_ph4 AS (
  SELECT *, CASE
    WHEN code = 'US' AND NOT starts_with(p3, '+1') THEN '+1 ' || p3
    WHEN code = 'GB' AND starts_with(p3, '44') THEN '+' || p3
    WHEN code = 'DE' AND starts_with(p3, '49') THEN '+' || p3
    ELSE p3 END AS phone
  FROM u_ph3
),
dim_users AS (
  SELECT DISTINCT
    first_name, last_name,
    CAST(try_strptime(date_of_birth, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d']) AS DATE) AS date_of_birth,
    company, email_address, address, country,
    code AS country_code,
    phone AS phone_number,
    CAST(try_strptime(join_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d']) AS DATE) AS join_date,
    CASE WHEN regexp_full_match(lower(user_uuid), '\{?(-*[0-9a-f]){32}-*\}?')
         THEN regexp_replace(regexp_replace(lower(user_uuid), '[{}-]', '', 'g'), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS user_uuid
  FROM u_ph4
),
c_split AS (
  SELECT
    CASE WHEN card_number_expiry_date IS NOT NULL THEN split_part(card_number_expiry_date, ' ', 1) ELSE card_number END AS cn,
    CASE WHEN card_number_expiry_date IS NOT NULL THEN
           CASE WHEN strpos(card_number_expiry_date, ' ') > 0 THEN substr(card_number_expiry_date, strpos(card_number_expiry_date, ' ') + 1) END
         ELSE expiry_date END AS ed,
    card_provider, date_payment_confirmed
  FROM raw_cards
),
c_good AS (
  SELECT * FROM c_split
  WHERE NOT (coalesce(regexp_full_match(cn, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(ed, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(card_provider, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(date_payment_confirmed, '[0-9A-Z]{10}'), false))
    AND NOT (cn IS NOT DISTINCT FROM 'NULL' AND ed IS NOT DISTINCT FROM 'NULL')
),
dim_card_details AS (
  SELECT DISTINCT
    regexp_replace(trim(cn, '?'), '^0+([0-9])', '\1') AS card_number,
    ed AS expiry_date,
    card_provider,
    CAST(try_strptime(date_payment_confirmed, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d']) AS DATE) AS date_payment_confirmed
  FROM c_good
),
s_latest AS (
  SELECT store_index, arg_max(body, fetched_at) AS body
  FROM store_responses WHERE status = 200 GROUP BY store_index
),
s_records AS (
  SELECT store_index,
    body ->> '$.index' AS "index", body ->> '$.address' AS address, body ->> '$.longitude' AS longitude,
    body ->> '$.lat' AS lat, body ->> '$.locality' AS locality, body ->> '$.store_code' AS store_code,
    body ->> '$.staff_numbers' AS staff_numbers, body ->> '$.opening_date' AS opening_date,
    body ->> '$.store_type' AS store_type, body ->> '$.latitude' AS latitude,
    body ->> '$.country_code' AS country_code, body ->> '$.continent' AS continent
  FROM s_latest
),
s_good AS (
  SELECT * FROM s_records
  WHERE NOT (coalesce(regexp_full_match(address, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(longitude, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(lat, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(locality, '[0-9A-Z]{10}'), false))
    AND NOT (address IS NOT DISTINCT FROM 'NULL' AND longitude IS NOT DISTINCT FROM 'NULL')
),
dim_store_details AS (
  SELECT
    nullif(replace(address, chr(10), ', '), 'N/A') AS address,
    CASE WHEN store_type = 'Web Portal' THEN NULL ELSE TRY_CAST(longitude AS DOUBLE) END AS longitude,
    locality, store_code,
    TRY_CAST(nullif(regexp_replace(staff_numbers, '[^0-9]', '', 'g'), '') AS SMALLINT) AS staff_numbers,
    CAST(try_strptime(opening_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d']) AS DATE) AS opening_date,
    store_type,
    CASE WHEN store_type = 'Web Portal' THEN NULL ELSE TRY_CAST(latitude AS DOUBLE) END AS latitude,
    country_code,
    CASE WHEN starts_with(continent, 'ee') AND length(continent) > 2 THEN substr(continent, 3) ELSE continent END AS continent
  FROM s_good
),
p_good AS (
  SELECT * FROM raw_products
  WHERE NOT (coalesce(regexp_full_match(product_name, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(product_price, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(weight, '[0-9A-Z]{10}'), false)
             AND coalesce(regexp_full_match(category, '[0-9A-Z]{10}'), false))
    AND NOT (product_name IS NOT DISTINCT FROM 'NULL' AND product_price IS NOT DISTINCT FROM 'NULL')
    AND NOT (product_name IS NULL AND product_price IS NULL AND weight IS NULL AND category IS NULL AND ean IS NULL
             AND date_added IS NULL AND uuid IS NULL AND removed IS NULL AND product_code IS NULL)
),
p_w1 AS (SELECT *, regexp_replace(weight, '[ .]+$', '') AS w0 FROM p_good),
p_w2 AS (
  SELECT *, CASE WHEN ends_with(w0, 'kg') THEN 'kg' WHEN ends_with(w0, 'g') THEN 'g'
                 WHEN ends_with(w0, 'ml') THEN 'ml' WHEN ends_with(w0, 'oz') THEN 'oz' END AS unit
  FROM p_w1
),
p_w3 AS (SELECT *, CASE WHEN unit IS NULL THEN w0 ELSE left(w0, length(w0) - length(unit)) END AS rest FROM p_w2),
p_w4 AS (
  SELECT *, CASE WHEN contains(rest, ' x ')
                 THEN TRY_CAST(split_part(rest, ' x ', 1) AS DOUBLE) * TRY_CAST(split_part(rest, ' x ', 2) AS DOUBLE)
                 ELSE TRY_CAST(rest AS DOUBLE) END AS v
  FROM p_w3
),
p_kg AS (
  SELECT *, CASE unit WHEN 'g' THEN v / 1000.0 WHEN 'ml' THEN v / 1000.0 WHEN 'oz' THEN v * CAST(0.0283 AS DOUBLE) ELSE v END AS kg
  FROM p_w4
),
dim_products AS (
  SELECT
    product_name,
    CAST(CASE WHEN starts_with(product_price, '£') THEN replace(product_price, '£', '') ELSE product_price END AS DECIMAL(12, 2)) AS product_price,
    kg AS weight,
    category,
    ean AS "EAN",
    CAST(try_strptime(date_added, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d']) AS DATE) AS date_added,
    CASE WHEN regexp_full_match(lower(uuid), '\{?(-*[0-9a-f]){32}-*\}?')
         THEN regexp_replace(regexp_replace(lower(uuid), '[{}-]', '', 'g'), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS uuid,
    CASE removed WHEN 'Still_avaliable' THEN true WHEN 'Removed' THEN false END AS still_available,
    product_code,
    CASE WHEN kg < 2 THEN 'Light' WHEN kg < 40 THEN 'Mid_Sized' WHEN kg < 140 THEN 'Heavy' WHEN kg >= 140 THEN 'Truck_Required' END AS weight_class,
    unnamed_0
  FROM p_kg
),
enriched AS (
  SELECT o.date_uuid, d.datetime, o.user_uuid, u.country_code AS user_country_code, o.card_number, c.card_provider,
         o.store_code, s.store_type, s.country_code AS store_country_code, o.product_code, p.product_price,
         p.weight_class, o.product_quantity,
         CAST(p.product_price * o.product_quantity AS DECIMAL(18, 2)) AS revenue,
         d."year", d."month", d.time_period, p.category, u.date_of_birth, c.expiry_date
  FROM orders_table o
  LEFT JOIN dim_date_times d ON o.date_uuid = d.date_uuid
  LEFT JOIN dim_users u ON o.user_uuid = u.user_uuid
  LEFT JOIN dim_card_details c ON o.card_number = c.card_number
  LEFT JOIN dim_store_details s ON o.store_code = s.store_code
  LEFT JOIN dim_products p ON o.product_code = p.product_code
)
