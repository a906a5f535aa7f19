"""Declared schemas of the raw sources and of the typed star.

Raw sources are read as delivered (text where the source is text); the star tables
are conformed to the target types below. Lengths are the declared text bounds that
the warehouse enforces; keys are the star's primary and foreign keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

RAW_ORDERS = T.StructType([
    T.StructField("level_0", T.LongType()),
    T.StructField("index", T.LongType()),
    T.StructField("date_uuid", S),
    T.StructField("first_name", S),
    T.StructField("last_name", S),
    T.StructField("user_uuid", S),
    T.StructField("card_number", S),
    T.StructField("store_code", S),
    T.StructField("product_code", S),
    T.StructField("col_1", T.DoubleType()),
    T.StructField("product_quantity", T.LongType()),
])

RAW_DATE_TIMES = T.StructType([T.StructField(c, S) for c in
                               ["timestamp", "month", "year", "day", "time_period", "date_uuid"]])

RAW_USERS = T.StructType([T.StructField("index", T.LongType())] + [T.StructField(c, S) for c in [
    "first_name", "last_name", "date_of_birth", "company", "email_address", "address",
    "country", "country_code", "phone_number", "join_date", "user_uuid"]])

RAW_CARDS = T.StructType([T.StructField(c, S) for c in [
    "card_number", "expiry_date", "card_provider", "date_payment_confirmed",
    "card_number_expiry_date", "unnamed_0"]])

RAW_PRODUCTS = T.StructType([T.StructField("unnamed_0", T.LongType())] + [T.StructField(c, S) for c in [
    "product_name", "product_price", "weight", "category", "ean", "date_added", "uuid",
    "removed", "product_code"]])

STORE_RESPONSES = T.StructType([
    T.StructField("store_index", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", S),
])

CARD_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("card_number", S),
    T.StructField("card_provider", S),
    T.StructField("store_code", S),
    T.StructField("amount_pence", T.LongType()),
    T.StructField("status", S),
])

# Fields of one store record returned by the store API, in the API's order.
STORE_RECORD_FIELDS = ["index", "address", "longitude", "lat", "locality", "store_code",
                       "staff_numbers", "opening_date", "store_type", "latitude",
                       "country_code", "continent"]
STORE_RECORD = T.StructType([T.StructField(c, S) for c in STORE_RECORD_FIELDS])

RAW_SCHEMAS = {
    "raw_orders": RAW_ORDERS,
    "raw_date_times": RAW_DATE_TIMES,
    "raw_users": RAW_USERS,
    "raw_cards": RAW_CARDS,
    "raw_products": RAW_PRODUCTS,
    "store_responses": STORE_RESPONSES,
}

RAW_SOURCES = list(RAW_SCHEMAS)

# Columns a loader cannot work without.
REQUIRED_COLUMNS = {
    "raw_orders": ["date_uuid", "user_uuid", "card_number", "store_code", "product_code", "product_quantity"],
    "raw_date_times": ["timestamp", "month", "year", "day", "time_period", "date_uuid"],
    "raw_users": ["first_name", "last_name", "date_of_birth", "company", "country", "country_code",
                  "phone_number", "join_date", "user_uuid"],
    "raw_cards": ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"],
    "raw_products": ["product_name", "product_price", "weight", "category", "ean", "date_added",
                     "uuid", "removed", "product_code"],
    "store_responses": ["store_index", "status", "fetched_at", "body"],
}

ORDERS_TABLE = T.StructType([
    T.StructField("date_uuid", S),
    T.StructField("user_uuid", S),
    T.StructField("card_number", S),
    T.StructField("store_code", S),
    T.StructField("product_code", S),
    T.StructField("product_quantity", T.ShortType()),
])

DIM_USERS = T.StructType([
    T.StructField("first_name", S), T.StructField("last_name", S),
    T.StructField("date_of_birth", T.DateType()), T.StructField("company", S),
    T.StructField("email_address", S), T.StructField("address", S),
    T.StructField("country", S), T.StructField("country_code", S),
    T.StructField("phone_number", S), T.StructField("join_date", T.DateType()),
    T.StructField("user_uuid", S),
])

DIM_CARD_DETAILS = T.StructType([
    T.StructField("card_number", S), T.StructField("expiry_date", S),
    T.StructField("card_provider", S), T.StructField("date_payment_confirmed", T.DateType()),
])

DIM_STORE_DETAILS = T.StructType([
    T.StructField("address", S), T.StructField("longitude", T.DoubleType()),
    T.StructField("locality", S), T.StructField("store_code", S),
    T.StructField("staff_numbers", T.ShortType()), T.StructField("opening_date", T.DateType()),
    T.StructField("store_type", S), T.StructField("latitude", T.DoubleType()),
    T.StructField("country_code", S), T.StructField("continent", S),
])

DIM_PRODUCTS = T.StructType([
    T.StructField("product_name", S), T.StructField("product_price", T.DecimalType(12, 2)),
    T.StructField("weight", T.DoubleType()), T.StructField("category", S),
    T.StructField("EAN", S), T.StructField("date_added", T.DateType()),
    T.StructField("uuid", S), T.StructField("still_available", T.BooleanType()),
    T.StructField("product_code", S), T.StructField("weight_class", S),
])

DIM_DATE_TIMES = T.StructType([
    T.StructField("timestamp", S), T.StructField("month", S), T.StructField("year", S),
    T.StructField("day", S), T.StructField("time_period", S), T.StructField("date_uuid", S),
    T.StructField("datetime", T.TimestampNTZType()),
])

STAR_TABLES = ["orders_table", "dim_date_times", "dim_users", "dim_card_details",
               "dim_store_details", "dim_products"]

# Primary key of each dimension.
PRIMARY_KEYS = {
    "dim_date_times": "date_uuid",
    "dim_users": "user_uuid",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_card_details": "card_number",
}

# Foreign keys of the fact: fact column -> dimension holding the same-named key.
FOREIGN_KEYS = {
    "date_uuid": "dim_date_times",
    "user_uuid": "dim_users",
    "store_code": "dim_store_details",
    "product_code": "dim_products",
    "card_number": "dim_card_details",
}

# Declared text bounds of the star: (table, column, max characters).
MAX_LENGTHS = [
    ("orders_table", "card_number", 19),
    ("orders_table", "store_code", 12),
    ("orders_table", "product_code", 11),
    ("dim_users", "first_name", 255),
    ("dim_users", "last_name", 255),
    ("dim_users", "country_code", 2),
    ("dim_store_details", "locality", 255),
    ("dim_store_details", "store_code", 12),
    ("dim_store_details", "store_type", 255),
    ("dim_store_details", "country_code", 2),
    ("dim_store_details", "continent", 255),
    ("dim_products", "EAN", 17),
    ("dim_products", "product_code", 11),
    ("dim_products", "weight_class", 14),
    ("dim_date_times", "month", 2),
    ("dim_date_times", "year", 4),
    ("dim_date_times", "day", 2),
    ("dim_date_times", "time_period", 10),
    ("dim_card_details", "card_number", 19),
    ("dim_card_details", "expiry_date", 5),
]
