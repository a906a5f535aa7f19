"""Loaders of the six star tables: raw extract in, cleaned and typed table out.

Each loader is a lazy plan of narrow steps (filters and projections), plus a
``distinct`` where identical rows must be kept once. ``on_error`` decides what an
unconvertible value does: ``"fail"`` stops the job (naming the column, never the
value) and ``"null"`` leaves NULL for ``quality.conform_failures`` to count. ``date_layouts``
names the accepted forms of dates, see ``functions.dates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cards import clean_card_number
from ..functions.dates import DATE_LAYOUTS, assemble_timestamp, infer_date_layouts, parse_mixed_dates
from ..functions.errors import with_checked
from ..functions.measures import availability, classify_weight, parse_price, weight_to_kg
from ..functions.phones import normalize_phone
from ..functions.text import (canonical_uuid, fix_country_code, flatten_lines, nullify,
                              strip_prefix, whole_number)
from ..operators.rows import (filter_empty_rows, filter_null_text_rows, filter_scrambled_rows,
                              require_columns, sparse_columns, split_merged_column)
from ..schemas import REQUIRED_COLUMNS
from ..sources.store_api import latest_successful, parse_store_records

# Row tests of each source: (columns of the scrambled test, columns of the NULL-text test).
USER_ROW_TESTS = (["first_name", "last_name", "date_of_birth", "company"], ["first_name", "last_name"])
CARD_ROW_TESTS = (["card_number", "expiry_date", "card_provider", "date_payment_confirmed"],
                  ["card_number", "expiry_date"])
STORE_ROW_TESTS = (["address", "longitude", "lat", "locality"], ["address", "longitude"])
PRODUCT_ROW_TESTS = (["product_name", "product_price", "weight", "category"], ["product_name", "product_price"])
DATE_TIME_ROW_TESTS = (["timestamp", "month", "year", "day"], ["timestamp", "month"])

MERGED_CARD_COLUMN = "card_number_expiry_date"
WEB_PORTAL = "Web Portal"
PRODUCT_LABEL_COLUMN = "unnamed_0"
ORDER_DROPPED_COLUMNS = ["level_0", "index", "first_name", "last_name", "col_1", "1"]


def keep_good_rows(df: DataFrame, tests) -> DataFrame:
    scrambled, null_text = tests
    return filter_null_text_rows(filter_scrambled_rows(df, scrambled), null_text)


def clean_users(raw: DataFrame, on_error: str = "fail", date_layouts=DATE_LAYOUTS) -> DataFrame:
    """Customer dimension: drop junk rows, parse dates, fix codes and phones, canonical ids."""
    require_columns(raw, REQUIRED_COLUMNS["raw_users"], "raw_users")
    df = keep_good_rows(raw, USER_ROW_TESTS)
    code = fix_country_code("country", "country_code")
    return df.select(
        "first_name", "last_name",
        parse_mixed_dates("date_of_birth", date_layouts).alias("date_of_birth"),
        "company", "email_address", "address", "country",
        code.alias("country_code"),
        normalize_phone("phone_number", code).alias("phone_number"),
        parse_mixed_dates("join_date", date_layouts).alias("join_date"),
        canonical_uuid("user_uuid").alias("user_uuid"),
    ).distinct()


def customer_dates(raw: DataFrame, date_layouts=DATE_LAYOUTS) -> DataFrame:
    """Dates of birth and of joining per customer row label (``index``), in the accepted forms."""
    return raw.dropDuplicates(["index"]).select(
        "index", *[parse_mixed_dates(c, date_layouts).alias(c) for c in ("date_of_birth", "join_date")])


def customer_dates_of_any_form(raw: DataFrame, report_path: str | None = None) -> DataFrame:
    """``customer_dates`` for columns whose form nobody has stated, see ``infer_date_layouts``.

    Its report is written to ``report_path`` if one is given.
    """
    customers, columns = raw.dropDuplicates(["index"]), ["date_of_birth", "join_date"]
    layouts, report = infer_date_layouts(customers, columns)
    if report_path:
        report.write.parquet(report_path)
    return customers.select("index", *[parse_mixed_dates(c, layouts[c]).alias(c) for c in columns])


def clean_cards(raw: DataFrame, on_error: str = "fail", drop_empty_page_columns: bool = False,
                date_layouts=DATE_LAYOUTS) -> DataFrame:
    """Card dimension: repair merged number/expiry cells and marked numbers, drop junk rows.

    The output holds the four declared card columns only, so page columns that the
    reader invented never reach it. ``drop_empty_page_columns`` additionally runs the
    profiling pass that finds and drops all-empty page columns before the row tests
    (one aggregate over just those columns), as the standalone card load does.
    """
    require_columns(raw, REQUIRED_COLUMNS["raw_cards"], "raw_cards")
    df = split_merged_column(raw, MERGED_CARD_COLUMN, ("card_number", "expiry_date"))
    if drop_empty_page_columns:
        # Page columns with no value at all are reader artefacts; profile only those
        # that are not part of the card record, so the pass reads few columns.
        extra = [c for c in df.columns if c not in CARD_ROW_TESTS[0]]
        df = df.drop(*sparse_columns(df, 1, extra))
    df = keep_good_rows(df, CARD_ROW_TESTS)
    df = with_checked(df, {"card_number": (
        F.col("card_number"), clean_card_number("card_number"),
        "dim_card_details.card_number: a card number has characters other than digits")}, on_error)
    return df.select(
        "card_number", "expiry_date", "card_provider",
        parse_mixed_dates("date_payment_confirmed", date_layouts).alias("date_payment_confirmed"),
    ).distinct()


def clean_store_records(records: DataFrame, on_error: str = "fail", date_layouts=DATE_LAYOUTS) -> DataFrame:
    """Store dimension from decoded store records (one row per store number)."""
    df = keep_good_rows(records, STORE_ROW_TESTS)
    web = F.col("store_type") == WEB_PORTAL

    def not_web(c):
        # The web portal has no location: its coordinates are blanked, not converted.
        return F.when(~web | web.isNull(), F.col(c))

    df = with_checked(df, {
        "longitude": (not_web("longitude"), not_web("longitude").try_cast("double"),
                      "dim_store_details.longitude: not a number"),
        "latitude": (not_web("latitude"), not_web("latitude").try_cast("double"),
                     "dim_store_details.latitude: not a number"),
        "staff_numbers": (F.col("staff_numbers"), whole_number("staff_numbers", "smallint"),
                          "dim_store_details.staff_numbers: no whole number"),
    }, on_error)
    return df.select(
        nullify(flatten_lines("address")).alias("address"),
        "longitude", "locality", "store_code", "staff_numbers",
        parse_mixed_dates("opening_date", date_layouts).alias("opening_date"),
        "store_type", "latitude", "country_code",
        strip_prefix("continent").alias("continent"),
    )


def clean_stores(responses: DataFrame, on_error: str = "fail", date_layouts=DATE_LAYOUTS) -> DataFrame:
    """Store dimension from the store API response log."""
    require_columns(responses, REQUIRED_COLUMNS["store_responses"], "store_responses")
    return clean_store_records(parse_store_records(latest_successful(responses)), on_error, date_layouts)


def clean_products(raw: DataFrame, on_error: str = "fail", date_layouts=DATE_LAYOUTS) -> DataFrame:
    """Product dimension: drop the leaked row label and junk rows, convert price and weight."""
    require_columns(raw, REQUIRED_COLUMNS["raw_products"], "raw_products")
    df = raw.drop(PRODUCT_LABEL_COLUMN, "_c0", "Unnamed: 0")
    df = filter_empty_rows(keep_good_rows(df, PRODUCT_ROW_TESTS))
    df = with_checked(df, {
        "product_price": (F.col("product_price"), parse_price("product_price"), "dim_products.product_price: not a price"),
        "weight": (F.col("weight"), weight_to_kg("weight"), "dim_products.weight: unreadable weight"),
    }, on_error)
    return (df.select(
        "product_name", "product_price", "weight", "category",
        F.col("ean").alias("EAN"),
        parse_mixed_dates("date_added", date_layouts).alias("date_added"),
        canonical_uuid("uuid").alias("uuid"),
        availability("removed").alias("still_available"),
        "product_code",
    ).withColumn("weight_class", classify_weight("weight")))


def clean_date_times(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Sale-time dimension: the ``sale_times`` without repeated rows."""
    return sale_times(raw, on_error).distinct()


def sale_times(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Drop junk rows of the sale times, unpad date parts, assemble each sale's timestamp.

    ``date_uuid`` is only lower-cased: the sale-time feed delivers hyphenated ids.
    """
    require_columns(raw, REQUIRED_COLUMNS["raw_date_times"], "raw_date_times")
    df = keep_good_rows(raw, DATE_TIME_ROW_TESTS)
    parts = {c: F.col(c).try_cast("int") for c in ("month", "year", "day")}
    stamp = assemble_timestamp(parts["year"], parts["month"], parts["day"], F.col("timestamp"))
    # A missing part gives a missing timestamp; parts that are all present but do
    # not form a real date and time are an error.
    complete = F.greatest(*[F.col(c).isNull() for c in ("timestamp", "month", "year", "day")]) == F.lit(False)
    df = with_checked(df.withColumns({f"_{c}": v for c, v in parts.items()}), {
        "datetime": (F.when(complete, F.lit(1)), stamp, "dim_date_times.datetime: impossible date or time"),
    }, on_error)
    return df.select(
        "timestamp",
        F.col("_month").cast("string").alias("month"),
        F.col("_year").cast("string").alias("year"),
        F.col("_day").cast("string").alias("day"),
        "time_period",
        F.lower("date_uuid").alias("date_uuid"),
        "datetime",
    )


def clean_orders(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Sales fact: drop leaked and personal columns, canonical ids, quantity as smallint.

    No row is removed: rows delivered twice stay twice, since the fact has no key.
    """
    require_columns(raw, REQUIRED_COLUMNS["raw_orders"], "raw_orders")
    q = F.col("product_quantity").cast("bigint")
    df = with_checked(raw.drop(*ORDER_DROPPED_COLUMNS), {"product_quantity": (
        q, F.when(q.between(-32768, 32767), q.cast("smallint")),
        "orders_table.product_quantity: out of smallint range")}, on_error)
    return df.select(
        canonical_uuid("date_uuid").alias("date_uuid"),
        canonical_uuid("user_uuid").alias("user_uuid"),
        "card_number", "store_code", "product_code", "product_quantity",
    )
