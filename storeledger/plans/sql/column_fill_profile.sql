SELECT 'raw_orders' AS table_name, column_name, CAST("rows" AS BIGINT) AS "rows", CAST(non_null AS BIGINT) AS non_null, non_null < 5 AS sparse
FROM (UNPIVOT (SELECT count(*) AS "rows", count("level_0") AS "level_0", count("index") AS "index", count("date_uuid") AS "date_uuid", count("first_name") AS "first_name", count("last_name") AS "last_name", count("user_uuid") AS "user_uuid", count("card_number") AS "card_number", count("store_code") AS "store_code", count("product_code") AS "product_code", count("col_1") AS "col_1", count("product_quantity") AS "product_quantity" FROM raw_orders) ON "level_0", "index", "date_uuid", "first_name", "last_name", "user_uuid", "card_number", "store_code", "product_code", "col_1", "product_quantity" INTO NAME column_name VALUE non_null)
UNION ALL
SELECT 'raw_date_times' AS table_name, column_name, CAST("rows" AS BIGINT) AS "rows", CAST(non_null AS BIGINT) AS non_null, non_null < 5 AS sparse
FROM (UNPIVOT (SELECT count(*) AS "rows", count("timestamp") AS "timestamp", count("month") AS "month", count("year") AS "year", count("day") AS "day", count("time_period") AS "time_period", count("date_uuid") AS "date_uuid" FROM raw_date_times) ON "timestamp", "month", "year", "day", "time_period", "date_uuid" INTO NAME column_name VALUE non_null)
UNION ALL
SELECT 'raw_users' AS table_name, column_name, CAST("rows" AS BIGINT) AS "rows", CAST(non_null AS BIGINT) AS non_null, non_null < 5 AS sparse
FROM (UNPIVOT (SELECT count(*) AS "rows", count("index") AS "index", count("first_name") AS "first_name", count("last_name") AS "last_name", count("date_of_birth") AS "date_of_birth", count("company") AS "company", count("email_address") AS "email_address", count("address") AS "address", count("country") AS "country", count("country_code") AS "country_code", count("phone_number") AS "phone_number", count("join_date") AS "join_date", count("user_uuid") AS "user_uuid" FROM raw_users) ON "index", "first_name", "last_name", "date_of_birth", "company", "email_address", "address", "country", "country_code", "phone_number", "join_date", "user_uuid" INTO NAME column_name VALUE non_null)
UNION ALL
SELECT 'raw_cards' AS table_name, column_name, CAST("rows" AS BIGINT) AS "rows", CAST(non_null AS BIGINT) AS non_null, non_null < 5 AS sparse
FROM (UNPIVOT (SELECT count(*) AS "rows", count("card_number") AS "card_number", count("expiry_date") AS "expiry_date", count("card_provider") AS "card_provider", count("date_payment_confirmed") AS "date_payment_confirmed", count("card_number_expiry_date") AS "card_number_expiry_date", count("unnamed_0") AS "unnamed_0" FROM raw_cards) ON "card_number", "expiry_date", "card_provider", "date_payment_confirmed", "card_number_expiry_date", "unnamed_0" INTO NAME column_name VALUE non_null)
UNION ALL
SELECT 'raw_products' AS table_name, column_name, CAST("rows" AS BIGINT) AS "rows", CAST(non_null AS BIGINT) AS non_null, non_null < 5 AS sparse
FROM (UNPIVOT (SELECT count(*) AS "rows", count("unnamed_0") AS "unnamed_0", count("product_name") AS "product_name", count("product_price") AS "product_price", count("weight") AS "weight", count("category") AS "category", count("ean") AS "ean", count("date_added") AS "date_added", count("uuid") AS "uuid", count("removed") AS "removed", count("product_code") AS "product_code" FROM raw_products) ON "unnamed_0", "product_name", "product_price", "weight", "category", "ean", "date_added", "uuid", "removed", "product_code" INTO NAME column_name VALUE non_null)
UNION ALL
SELECT 'store_responses' AS table_name, column_name, CAST("rows" AS BIGINT) AS "rows", CAST(non_null AS BIGINT) AS non_null, non_null < 5 AS sparse
FROM (UNPIVOT (SELECT count(*) AS "rows", count("store_index") AS "store_index", count("status") AS "status", count("fetched_at") AS "fetched_at", count("body") AS "body" FROM store_responses) ON "store_index", "status", "fetched_at", "body" INTO NAME column_name VALUE non_null)
UNION ALL
SELECT 'store_records' AS table_name, column_name, CAST("rows" AS BIGINT) AS "rows", CAST(non_null AS BIGINT) AS non_null, non_null < 5 AS sparse
FROM (UNPIVOT (SELECT count(*) AS "rows", count("index") AS "index", count("address") AS "address", count("longitude") AS "longitude", count("lat") AS "lat", count("locality") AS "locality", count("store_code") AS "store_code", count("staff_numbers") AS "staff_numbers", count("opening_date") AS "opening_date", count("store_type") AS "store_type", count("latitude") AS "latitude", count("country_code") AS "country_code", count("continent") AS "continent" FROM s_records) ON "index", "address", "longitude", "lat", "locality", "store_code", "staff_numbers", "opening_date", "store_type", "latitude", "country_code", "continent" INTO NAME column_name VALUE non_null)
