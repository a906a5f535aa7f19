SELECT 'orders_table' AS table_name, 'card_number' AS column_name, 19 AS max_length, count(*) FILTER (WHERE length(rtrim("card_number", ' ')) > 19) AS too_long FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'store_code' AS column_name, 12 AS max_length, count(*) FILTER (WHERE length(rtrim("store_code", ' ')) > 12) AS too_long FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'product_code' AS column_name, 11 AS max_length, count(*) FILTER (WHERE length(rtrim("product_code", ' ')) > 11) AS too_long FROM orders_table
UNION ALL
SELECT 'dim_users' AS table_name, 'first_name' AS column_name, 255 AS max_length, count(*) FILTER (WHERE length(rtrim("first_name", ' ')) > 255) AS too_long FROM dim_users
UNION ALL
SELECT 'dim_users' AS table_name, 'last_name' AS column_name, 255 AS max_length, count(*) FILTER (WHERE length(rtrim("last_name", ' ')) > 255) AS too_long FROM dim_users
UNION ALL
SELECT 'dim_users' AS table_name, 'country_code' AS column_name, 2 AS max_length, count(*) FILTER (WHERE length(rtrim("country_code", ' ')) > 2) AS too_long FROM dim_users
UNION ALL
SELECT 'dim_store_details' AS table_name, 'locality' AS column_name, 255 AS max_length, count(*) FILTER (WHERE length(rtrim("locality", ' ')) > 255) AS too_long FROM dim_store_details
UNION ALL
SELECT 'dim_store_details' AS table_name, 'store_code' AS column_name, 12 AS max_length, count(*) FILTER (WHERE length(rtrim("store_code", ' ')) > 12) AS too_long FROM dim_store_details
UNION ALL
SELECT 'dim_store_details' AS table_name, 'store_type' AS column_name, 255 AS max_length, count(*) FILTER (WHERE length(rtrim("store_type", ' ')) > 255) AS too_long FROM dim_store_details
UNION ALL
SELECT 'dim_store_details' AS table_name, 'country_code' AS column_name, 2 AS max_length, count(*) FILTER (WHERE length(rtrim("country_code", ' ')) > 2) AS too_long FROM dim_store_details
UNION ALL
SELECT 'dim_store_details' AS table_name, 'continent' AS column_name, 255 AS max_length, count(*) FILTER (WHERE length(rtrim("continent", ' ')) > 255) AS too_long FROM dim_store_details
UNION ALL
SELECT 'dim_products' AS table_name, 'EAN' AS column_name, 17 AS max_length, count(*) FILTER (WHERE length(rtrim("EAN", ' ')) > 17) AS too_long FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'product_code' AS column_name, 11 AS max_length, count(*) FILTER (WHERE length(rtrim("product_code", ' ')) > 11) AS too_long FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'weight_class' AS column_name, 14 AS max_length, count(*) FILTER (WHERE length(rtrim("weight_class", ' ')) > 14) AS too_long FROM dim_products
UNION ALL
SELECT 'dim_date_times' AS table_name, 'month' AS column_name, 2 AS max_length, count(*) FILTER (WHERE length(rtrim("month", ' ')) > 2) AS too_long FROM dim_date_times
UNION ALL
SELECT 'dim_date_times' AS table_name, 'year' AS column_name, 4 AS max_length, count(*) FILTER (WHERE length(rtrim("year", ' ')) > 4) AS too_long FROM dim_date_times
UNION ALL
SELECT 'dim_date_times' AS table_name, 'day' AS column_name, 2 AS max_length, count(*) FILTER (WHERE length(rtrim("day", ' ')) > 2) AS too_long FROM dim_date_times
UNION ALL
SELECT 'dim_date_times' AS table_name, 'time_period' AS column_name, 10 AS max_length, count(*) FILTER (WHERE length(rtrim("time_period", ' ')) > 10) AS too_long FROM dim_date_times
UNION ALL
SELECT 'dim_card_details' AS table_name, 'card_number' AS column_name, 19 AS max_length, count(*) FILTER (WHERE length(rtrim("card_number", ' ')) > 19) AS too_long FROM dim_card_details
UNION ALL
SELECT 'dim_card_details' AS table_name, 'expiry_date' AS column_name, 5 AS max_length, count(*) FILTER (WHERE length(rtrim("expiry_date", ' ')) > 5) AS too_long FROM dim_card_details
