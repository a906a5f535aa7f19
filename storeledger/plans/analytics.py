"""Data-quality profiles and customer and product analytics over the star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cards import clean_card_number
from ..functions.dates import assemble_timestamp, parse_mixed_dates
from ..functions.errors import converted
from ..functions.measures import classify_weight, parse_price, weight_to_kg
from ..functions.text import canonical_uuid, whole_number
from ..operators import quality
from ..operators.graph import connected_components
from ..operators.numbering import number_rows
from ..operators.rows import (empty_condition, null_text_condition, scrambled_condition,
                              split_merged_column)
from ..operators.sketches import heavy_hitters
from ..operators.spatial import pairs_within
from ..schemas import RAW_SOURCES, STORE_RECORD_FIELDS
from ..session import checkpoint_root
from ..sources.store_api import latest_successful, parse_store_records
from . import loads
from .star import enrich_sales

MONEY = "decimal(38,2)"


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- profiles -----------------------------------------------------------------------

def column_fill_profile(raw: dict[str, DataFrame], threshold: int = 5) -> DataFrame:
    """Rows and non-NULL values per column of each raw source and of the store records.

    The texts ``NULL`` and ``N/A`` count as values. One aggregate pass per table.
    """
    frames = [quality.fill_profile(df, name, threshold) for name, df in raw.items()]
    if "store_responses" in raw:
        records = parse_store_records(latest_successful(raw["store_responses"], fail_on_missing=False))
        frames.append(quality.fill_profile(records.select(*STORE_RECORD_FIELDS), "store_records", threshold))
    return _union(frames)


def _good_rows(df, tests):
    scrambled, null_text = tests
    return df.filter(~scrambled_condition(scrambled) & ~null_text_condition(null_text))


def conform_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Per typed column of the star: kept source values that do not convert.

    Counted over the rows each loader keeps (junk rows removed, identical rows
    once), before typing. One aggregate pass per table, no job per column.
    Web-portal coordinates, blanked on purpose, are not failures.
    """
    def failed(src, result):
        return F.col(src).isNotNull() & result.isNull()

    users = _good_rows(raw["raw_users"], loads.USER_ROW_TESTS).drop("index").distinct()
    cards = _good_rows(split_merged_column(raw["raw_cards"], loads.MERGED_CARD_COLUMN,
                                           ("card_number", "expiry_date")), loads.CARD_ROW_TESTS)
    cards = cards.select("card_number", "expiry_date", "card_provider", "date_payment_confirmed").distinct()
    stores = _good_rows(parse_store_records(latest_successful(raw["store_responses"], fail_on_missing=False)),
                        loads.STORE_ROW_TESTS)
    web = F.col("store_type").eqNullSafe(loads.WEB_PORTAL)
    products = _good_rows(raw["raw_products"].drop(loads.PRODUCT_LABEL_COLUMN), loads.PRODUCT_ROW_TESTS)
    products = products.filter(~empty_condition([c for c in products.columns]))
    times = _good_rows(raw["raw_date_times"], loads.DATE_TIME_ROW_TESTS).distinct()
    parts = {c: F.col(c).try_cast("int") for c in ("month", "year", "day")}
    stamp = assemble_timestamp(parts["year"], parts["month"], parts["day"], F.col("timestamp"))
    any_part = F.greatest(*[F.col(c).isNull() for c in ("timestamp", "month", "year", "day")]) == F.lit(False)
    q = F.col("product_quantity")
    return _union([
        quality.failure_counts(users, "dim_users", {
            "date_of_birth": failed("date_of_birth", parse_mixed_dates("date_of_birth")),
            "join_date": failed("join_date", parse_mixed_dates("join_date"))}),
        quality.failure_counts(cards, "dim_card_details", {
            "card_number": failed("card_number", clean_card_number("card_number")),
            "date_payment_confirmed": failed("date_payment_confirmed", parse_mixed_dates("date_payment_confirmed"))}),
        quality.failure_counts(stores, "dim_store_details", {
            "longitude": ~web & failed("longitude", F.col("longitude").try_cast("double")),
            "latitude": ~web & failed("latitude", F.col("latitude").try_cast("double")),
            "staff_numbers": failed("staff_numbers", whole_number("staff_numbers", "smallint")),
            "opening_date": failed("opening_date", parse_mixed_dates("opening_date"))}),
        quality.failure_counts(products, "dim_products", {
            "product_price": failed("product_price", parse_price("product_price")),
            "weight": failed("weight", weight_to_kg("weight")),
            "date_added": failed("date_added", parse_mixed_dates("date_added"))}),
        quality.failure_counts(times, "dim_date_times", {"datetime": any_part & stamp.isNull()}),
        quality.failure_counts(raw["raw_orders"], "orders_table", {
            "product_quantity": q.isNotNull() & ~q.between(-32768, 32767),
            "date_uuid": failed("date_uuid", canonical_uuid("date_uuid")),
            "user_uuid": failed("user_uuid", canonical_uuid("user_uuid"))}),
    ])


def set_aside_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """The rows the loaders drop, with source and reason (``scrambled`` before
    ``null_text`` before ``empty``) and the row itself as JSON text."""
    def labelled(df, name, tests, empty_cols=None):
        scrambled, null_text = tests
        checks = [("scrambled", scrambled_condition(scrambled)), ("null_text", null_text_condition(null_text))]
        if empty_cols:
            checks.append(("empty", empty_condition(empty_cols)))
        out = quality.labelled_rows(df, checks).filter(F.col("reason").isNotNull())
        return out.select(F.lit(name).alias("table_name"), "reason",
                          F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))

    products = raw["raw_products"].drop(loads.PRODUCT_LABEL_COLUMN)
    cards = split_merged_column(raw["raw_cards"], loads.MERGED_CARD_COLUMN, ("card_number", "expiry_date"))
    stores = parse_store_records(latest_successful(raw["store_responses"], fail_on_missing=False))
    return _union([
        labelled(raw["raw_date_times"], "raw_date_times", loads.DATE_TIME_ROW_TESTS),
        labelled(raw["raw_users"], "raw_users", loads.USER_ROW_TESTS),
        labelled(cards, "raw_cards", loads.CARD_ROW_TESTS),
        labelled(products, "raw_products", loads.PRODUCT_ROW_TESTS, products.columns),
        labelled(stores, "store_responses", loads.STORE_ROW_TESTS),
    ])


def duplicate_rows(raw_orders: DataFrame) -> DataFrame:
    """Groups of identical order rows (NULLs equal) with more than one row."""
    return (raw_orders.groupBy(*raw_orders.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1).select("level_0", "date_uuid", "copies"))


def product_weight_classes(raw_products: DataFrame) -> DataFrame:
    """Per kept product row (by its CSV row label): weight in kilograms and weight class."""
    df = raw_products
    kept = _good_rows(df, loads.PRODUCT_ROW_TESTS)
    rest = [c for c in df.columns if c != loads.PRODUCT_LABEL_COLUMN]
    kept = kept.filter(~empty_condition(rest))
    kg = converted(F.col("weight"), weight_to_kg("weight"), "dim_products.weight: unreadable weight")
    return (kept.select(loads.PRODUCT_LABEL_COLUMN, "product_code", kg.alias("weight"))
            .withColumn("weight_class", classify_weight("weight")))


# --- customers ----------------------------------------------------------------------

def customer_order_summary(star) -> DataFrame:
    """One row per buying customer: sales, units, spend, first and last sale, stores."""
    return (enrich_sales(star, reads=("dim_date_times", "dim_products")).filter(F.col("user_uuid").isNotNull()).groupBy("user_uuid")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("product_quantity").cast("bigint").alias("units"),
                 F.sum("revenue").cast(MONEY).alias("total_sales"),
                 F.min("datetime").alias("first_sale"), F.max("datetime").alias("last_sale"),
                 F.count_distinct("store_code").alias("stores")))


def customer_retention_by_cohort(star) -> DataFrame:
    """Customers of each first-purchase year still buying N years later."""
    years = (star.orders_table.filter(F.col("user_uuid").isNotNull()).select("user_uuid", "date_uuid")
             .join(star.dim_date_times.filter(F.col("datetime").isNotNull())
                   .select("date_uuid", F.year("datetime").alias("sale_year")), "date_uuid")
             .groupBy("user_uuid").agg(F.collect_set("sale_year").alias("years")))
    # A customer has one entry per calendar year at most. The first year's entries are the cohort.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_year"))
    return (years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("sale_year"))
            .groupBy("cohort_year", (F.col("sale_year") - F.col("cohort_year")).alias("years_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .withColumn("cohort_size", cohort_size)
            .select(F.col("cohort_year").cast("int"), F.col("years_since").cast("int"), "active_customers",
                    "cohort_size", (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))
            .orderBy("cohort_year", "years_since"))


def _buyers(star) -> DataFrame:
    return star.orders_table.filter(F.col("user_uuid").isNotNull()).select("user_uuid").distinct()


def new_customers_by_join_month(star) -> DataFrame:
    """New customers per join month and how many of them ever bought."""
    flagged = star.dim_users.join(_buyers(star).withColumn("_bought", F.lit(1)), "user_uuid", "left")
    return (flagged.groupBy(F.year("join_date").cast("int").alias("join_year"),
                            F.month("join_date").cast("int").alias("join_month"))
            .agg(F.count(F.lit(1)).alias("new_customers"), F.count("_bought").alias("buyers"))
            .orderBy("join_year", "join_month"))


def users_without_orders(star) -> DataFrame:
    """Registered customers who never bought anything."""
    return (star.dim_users.filter(F.col("user_uuid").isNotNull())
            .join(_buyers(star), "user_uuid", "left_anti")
            .select("user_uuid", "country_code", "join_date"))


def resolve_duplicate_customers(star) -> DataFrame:
    """Group customer records linked by a shared e-mail address or phone number.

    Links: equal e-mail after trimming and lower-casing, or equal phone after
    keeping only digits and ``+``. Groups are connected components; each is named
    by its smallest ``user_uuid``.
    """
    users = star.dim_users.filter(F.col("user_uuid").isNotNull())
    email = F.lower(F.trim(F.col("email_address")))
    phone = F.regexp_replace(F.col("phone_number"), "[^0-9+]", "")
    links = (users.select("user_uuid", F.concat(F.lit("e:"), email).alias("link")).filter(email != "")
             .unionByName(users.select("user_uuid", F.concat(F.lit("p:"), phone).alias("link")).filter(phone != ""))
             .distinct())
    nodes = users.select("user_uuid").distinct()
    labels = connected_components(nodes, links, "user_uuid", "link")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "user_uuid", F.col("component").alias("cluster_id"), "cluster_size")


# --- sketches -----------------------------------------------------------------------

def approx_distinct_customers_by_month(star, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per year and month (HyperLogLog++)."""
    wide = enrich_sales(star, reads=("dim_date_times",)).filter(F.col("datetime").isNotNull() & F.col("user_uuid").isNotNull())
    return (wide.groupBy(F.year("datetime").cast("int").alias("year"), F.month("datetime").cast("int").alias("month"))
            .agg(F.approx_count_distinct("user_uuid", relative_error).cast("double").alias("customers"))
            .orderBy("year", "month"))


def approx_sale_value_quantiles(star, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of revenue per sale, per store type."""
    wide = enrich_sales(star, reads=("dim_store_details", "dim_products")).filter(F.col("revenue").isNotNull())
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (wide.groupBy("store_type").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("store_type", "sales", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
            .orderBy("store_type"))


def approx_top_products(star, support: float = 0.002) -> DataFrame:
    """Frequently sold products in one pass with bounded memory (mergeable frequent-items summary)."""
    return heavy_hitters(star.orders_table, "product_code", support).select(
        "product_code", F.col("estimated_count").cast("double").alias("estimated_sales"))


def card_reissue_history(star) -> DataFrame:
    """Card numbers listed more than once in the card dimension, with their rows in
    order of payment confirmation (a reissued card keeps its number)."""
    cards = star.dim_card_details.filter(F.col("card_number").isNotNull())
    repeated = cards.groupBy("card_number").agg(F.count(F.lit(1)).alias("listings")).filter(F.col("listings") > 1)
    return (cards.join(repeated, "card_number")
            .select("card_number", "listings", "expiry_date", "card_provider", "date_payment_confirmed")
            .orderBy("card_number", F.asc_nulls_last("date_payment_confirmed"), "expiry_date"))


def store_catchment_overlap(star, radius_km: float = 25.0) -> DataFrame:
    """Pairs of physical stores within ``radius_km`` of each other, for closure planning."""
    stores = star.dim_store_details.filter(~F.col("store_type").eqNullSafe(loads.WEB_PORTAL))
    pairs = pairs_within(stores, "store_code", "latitude", "longitude", radius_km)
    info = stores.select("store_code", "store_type", "country_code")
    a = info.toDF("store_a", "store_type_a", "country_code_a")
    b = info.toDF("store_b", "store_type_b", "country_code_b")
    return (pairs.withColumnRenamed("key_a", "store_a").withColumnRenamed("key_b", "store_b")
            .join(a, "store_a").join(b, "store_b")
            .select("store_a", "store_b", "distance_km", "store_type_a", "store_type_b",
                    "country_code_a", "country_code_b")
            .orderBy("distance_km", "store_a", "store_b"))


def store_catchment_overlap_by_country(star, radii: dict[str, float] | None = None, country: str | None = None,
                                       radius_km: float = 25.0) -> DataFrame:
    """Pairs of physical stores of one country that lie within the larger of their two radii.

    ``radii`` gives the radius of a store type, ``radius_km`` that of all others. ``country``
    keeps the pairs of one country code.
    """
    stores = star.dim_store_details.filter(
        ~F.col("store_type").eqNullSafe(loads.WEB_PORTAL) & F.col("country_code").isNotNull()
        & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    if country is not None:
        stores = stores.filter(F.col("country_code") == country)
    reach = F.lit(float(radius_km))
    for store_type, own in (radii or {}).items():
        reach = F.when(F.col("store_type") == store_type, float(own)).otherwise(reach)
    pairs = pairs_within(stores.withColumn("reach", reach), "store_code", "latitude", "longitude",
                         max([radius_km, *(radii or {}).values()]), same="country_code", reach="reach")
    return pairs.withColumnsRenamed({"key_a": "store_code_a", "key_b": "store_code_b"})


PAIRS_PER_TASK = 4_000_000


def products_bought_together(raw_orders: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others that most of its customers also bought.

    Products are numbered in the order of their codes. Each product gets the baskets of its
    customers as lists of numbers, so that its pairs are made, counted and ranked where they are,
    and are not moved one by one. A basket is what a customer bought, each product once. For a
    product with very many pairs the lists are split by the other product over several tasks.
    """
    checkpoint_root(raw_orders.sparkSession)
    sales = raw_orders.select(F.lower("user_uuid").alias("customer"), "product_code").dropna()
    products = number_rows(sales.select("product_code").distinct().orderBy("product_code").checkpoint(), "product")
    products = products.withColumn("product", F.col("product").cast("int")).checkpoint()
    baskets = (sales.join(products, "product_code").select("customer", "product").distinct()
               .groupBy("customer").agg(F.collect_list("product").alias("basket"))
               .select("basket").filter(F.size("basket") > 1).checkpoint())
    pairs = baskets.agg(F.sum(F.size("basket").cast("long") * F.size("basket"))).first()[0] or 0
    tasks = max(pairs // PAIRS_PER_TASK + 1, baskets.sparkSession.sparkContext.defaultParallelism)
    lists = baskets.select(F.explode("basket").alias("product"), "basket")
    # Fewer products than tasks can be this busy, so the table is small at any input size.
    busy = (lists.groupBy("product").agg(F.ceil(F.sum(F.size("basket")) / PAIRS_PER_TASK).cast("int").alias("parts"))
            .filter("parts > 1"))
    lists = (lists.join(F.broadcast(busy), "product", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.explode(F.expr("array_distinct(transform(basket, x -> x % parts))")))
             .withColumn("basket", F.expr("if(parts = 1, basket, filter(basket, x -> x % parts = part))")))
    counted = (lists.select("product", "part", "basket").repartition(tasks, "product", "part")
               .select("product", "part", F.explode("basket").alias("other")).filter("product <> other")
               .groupBy("product", "part", "other").agg(F.count(F.lit(1)).alias("customers")))
    order = Window.partitionBy("product").orderBy(F.desc("customers"), "other")
    top = counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return (top.join(products, "product")
            .join(products.select(F.col("product").alias("other"), F.col("product_code").alias("also_bought")), "other")
            .select("product_code", "rank", "also_bought", "customers"))


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def late_order_rows(raw_orders: DataFrame, dim_date_times: DataFrame, rows_per_block: int = 1000,
                    fence: float = 3.0) -> DataFrame:
    """Order rows whose sale time lies far before those of the rows delivered around them.

    "Around them" is the block of ``rows_per_block`` consecutive row labels
    (``level_0``) the row was delivered in, so each block is one bounded group. A
    row is late when its sale time is below the block's lower fence,
    ``Q1 - fence * (Q3 - Q1)`` of the block's sale times (exact quartiles), which
    adapts to how densely sales arrive. Rows without a sale time are not judged.
    """
    seconds = F.expr(f"timestampdiff(SECOND, {_EPOCH}, datetime)")
    rows = (raw_orders.select("level_0", canonical_uuid("date_uuid").alias("date_uuid"))
            .join(dim_date_times.select("date_uuid", "datetime"), "date_uuid")
            .filter(F.col("datetime").isNotNull() & F.col("level_0").isNotNull())
            .withColumns({"block": F.floor(F.col("level_0") / rows_per_block), "sec": seconds}))
    quartiles = rows.groupBy("block").agg(F.percentile("sec", [0.25, 0.5, 0.75]).alias("q"))
    q1, median, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    return (rows.join(quartiles, "block")
            .filter(F.col("sec") < q1 - F.lit(fence) * (q3 - q1))
            .select("level_0", "date_uuid", "datetime",
                    F.expr(f"timestampadd(SECOND, CAST(q[1] AS BIGINT), {_EPOCH})").alias("block_median"),
                    ((median - F.col("sec")) / 86400.0).alias("days_behind"))
            .orderBy("level_0"))
