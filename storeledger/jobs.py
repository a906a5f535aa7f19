"""Job entry points: each takes ``(spark, base_dir)``, where ``base_dir`` holds the raw
extracts as ``<source>.parquet``, and returns the job's result as a DataFrame.

Jobs that write (loads, the star build, streams) write under the session's shared
checkpoint folder unless given an output folder, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import phones
from .functions.dates import DATE_LAYOUTS
from .functions.text import fix_country_code
from .operators import quality
from .operators.sequence import gaps_to_next
from .plans import analytics, loads, payments, rejects, reports
from .plans import star as star_plans
from .plans.star import build_star, read_star, write_star
from .schemas import MAX_LENGTHS, RAW_SOURCES, STORE_RECORD_FIELDS
from .session import scratch_path, table_path
from .sources.named_tables import save_table
from .sources.raw import conform_raw, read_raw, read_snapshot
from .sources.store_api import latest_successful, parse_store_records


# --- loads -------------------------------------------------------------------------

def _load(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Clean once, check what was written, and only then replace the table called ``name``.

    Tables live in ``out_dir``, see ``sources.named_tables``. A load that fails its check leaves
    the previous table in place.
    """
    bounds = [b for b in MAX_LENGTHS if b[0] == name]

    def check(written: DataFrame) -> None:
        bad = [r for r in quality.check_max_length_counts({name: written}, bounds).collect() if r["too_long"] > 0]
        if bad:
            raise ValueError(f"{name}: declared lengths exceeded in " + ", ".join(r["column_name"] for r in bad))

    return save_table(df, name, root=out_dir, check=check if bounds else None)


def load_dim_users(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   snapshot_path: str | None = None, date_layouts=DATE_LAYOUTS) -> DataFrame:
    """Clean the customer snapshot (``snapshot_path``, else ``base_dir``), check lengths,
    and write ``dim_users``."""
    raw = (read_snapshot(spark, snapshot_path, "raw_users") if snapshot_path
           else read_raw(spark, base_dir, "raw_users"))
    return _load(loads.clean_users(raw, date_layouts=date_layouts), out_dir, "dim_users")


def load_dim_card_details(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          documents_path: str | None = None, extractor=None,
                          date_layouts=DATE_LAYOUTS) -> DataFrame:
    """Stack the card tables read off document pages (``documents_path``, with an optional
    page extractor; else the stacked table in ``base_dir``), repair and clean them, and
    write ``dim_card_details``."""
    if documents_path:
        from .sources.documents import read_document_tables, text_page_tables
        raw = conform_raw(read_document_tables(spark, documents_path, extractor or text_page_tables), "raw_cards")
    else:
        raw = read_raw(spark, base_dir, "raw_cards")
    df = loads.clean_cards(raw, date_layouts=date_layouts)
    return _load(df, out_dir, "dim_card_details")


def load_dim_store_details(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           endpoint: str | None = None, count_endpoint: str | None = None,
                           headers: dict | None = None, date_layouts=DATE_LAYOUTS) -> DataFrame:
    """Fetch the store records from the API (``endpoint``), or take the response log in
    ``base_dir``; clean them and write ``dim_store_details``."""
    if endpoint:
        from .sources.rest import fetch_store_log
        log = fetch_store_log(spark, endpoint, count_endpoint=count_endpoint, headers=headers)
    else:
        log = read_raw(spark, base_dir, "store_responses")
    df = loads.clean_stores(log, date_layouts=date_layouts)
    return _load(df, out_dir, "dim_store_details")


def load_dim_products(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      csv_path: str | None = None, date_layouts=DATE_LAYOUTS) -> DataFrame:
    """Clean the product extract (CSV at ``csv_path``, else ``base_dir``), convert prices and
    weights, and write ``dim_products``."""
    if csv_path:
        from .sources.files import read_csv_text
        raw = conform_raw(read_csv_text(spark, csv_path, integer_columns=("unnamed_0",)), "raw_products")
    else:
        raw = read_raw(spark, base_dir, "raw_products")
    return _load(loads.clean_products(raw, date_layouts=date_layouts), out_dir, "dim_products")


def load_dim_date_times(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        json_path: str | None = None) -> DataFrame:
    """Clean the sale-time records (JSON documents at ``json_path``, else ``base_dir``),
    assemble timestamps, and write ``dim_date_times``."""
    if json_path:
        from .schemas import RAW_DATE_TIMES
        from .sources.large_json import read_large_json
        raw = conform_raw(read_large_json(spark, json_path, RAW_DATE_TIMES.fieldNames())
                          .select(*RAW_DATE_TIMES.fieldNames()), "raw_date_times")
    else:
        raw = read_raw(spark, base_dir, "raw_date_times")
    df = loads.clean_date_times(raw)
    return _load(df, out_dir, "dim_date_times")


def load_orders_table(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      jdbc_url: str | None = None, table: str = "orders_table",
                      properties: dict | None = None, partition_column: str = "index",
                      num_partitions: int = 8) -> DataFrame:
    """Read the orders table (from the database at ``jdbc_url`` in parallel ranges of
    ``partition_column``, else from ``base_dir``), drop leaked and personal columns, and
    write ``orders_table``."""
    if jdbc_url:
        from .sources.jdbc import read_table
        raw = conform_raw(read_table(spark, jdbc_url, table, properties or {}, partition_column, num_partitions),
                          "raw_orders")
    else:
        raw = read_raw(spark, base_dir, "raw_orders")
    df = loads.clean_orders(raw)
    return _load(df, out_dir, "orders_table")


def build_star_schema(spark: SparkSession, base_dir: str, out_root: str | None = None,
                      build_id: str | None = None) -> DataFrame:
    """Build, validate and write the six star tables to a new build folder; return the
    ten key-violation counts recorded with the build."""
    star = build_star(spark, base_dir)
    out_root = out_root or scratch_path(spark, "star")
    build_id = build_id or uuid.uuid4().hex[:12]
    target = write_star(star, out_root, build_id, checks=quality.key_violation_counts)
    return spark.read.parquet(f"{target}/_checks")


def load_star_with_rejects(spark: SparkSession, base_dir: str, out_root: str | None = None,
                           build_id: str | None = None) -> DataFrame:
    """Build and write the star from all usable rows; the others are written beside it as table
    ``rejected_rows``, with the columns at fault and why. Return what became of each table's rows."""
    marked = rejects.mark_rows({n: read_raw(spark, base_dir, n) for n in RAW_SOURCES})
    target = write_star(rejects.split_star(marked), out_root or scratch_path(spark, "star"),
                        build_id or uuid.uuid4().hex[:12], checks=lambda written: rejects.load_counts(marked, written))
    return spark.read.parquet(f"{target}/_checks")


# --- checks --------------------------------------------------------------------------

def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate or NULL primary keys in the five dimensions."""
    return quality.check_primary_key(build_star(spark, base_dir).tables())


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact key values with no matching dimension row, with their fact row counts."""
    return quality.check_foreign_key(build_star(spark, base_dir).tables())


def check_max_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values longer than their declared text bound, per bounded column."""
    return quality.check_max_length_counts(build_star(spark, base_dir).tables())


def conform_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source values that cannot be converted to their declared type, per typed column."""
    return analytics.conform_failures({n: read_raw(spark, base_dir, n) for n in RAW_SOURCES})


def column_fill_profile(spark: SparkSession, base_dir: str, threshold: int = 5) -> DataFrame:
    """Non-NULL values per column of every raw source and of the store records."""
    return analytics.column_fill_profile({n: read_raw(spark, base_dir, n) for n in RAW_SOURCES},
                                         threshold)


def quarantine_bad_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows the loaders set aside with source and reason; return counts."""
    raw = {n: read_raw(spark, base_dir, n) for n in RAW_SOURCES}
    bad = analytics.set_aside_rows(raw)
    path = out_dir or scratch_path(spark, "quarantine")
    bad.write.mode("overwrite").partitionBy("table_name", "reason").parquet(path)
    written = spark.read.schema("row string, table_name string, reason string").parquet(path)
    return (written.groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows delivered more than once, one row per group of copies."""
    return analytics.duplicate_rows(read_raw(spark, base_dir, "raw_orders"))


def normalize_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer phone numbers rewritten with their international prefix, per raw row label."""
    raw = read_raw(spark, base_dir, "raw_users")
    code = fix_country_code("country", "country_code")
    return (raw.select("index", phones.normalize_phone("phone_number", code).alias("phone_number"))
            .dropDuplicates(["index"]))


def product_weight_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights in kilograms and delivery classes of the products the loader keeps."""
    return analytics.product_weight_classes(read_raw(spark, base_dir, "raw_products"))


# --- the nine business questions ---------------------------------------------------

def _over_star(fn):
    """A job that builds the star over ``base_dir`` and applies report ``fn`` to it."""
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(build_star(spark, base_dir))
    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


stores_by_country = _over_star(reports.stores_by_country)
stores_by_locality = _over_star(reports.stores_by_locality)
sales_by_month = _over_star(reports.sales_by_month)
sales_by_channel = _over_star(reports.sales_by_channel)
sales_share_by_store_type = _over_star(reports.sales_share_by_store_type)
sales_by_year_month = _over_star(reports.sales_by_year_month)
staff_by_country = _over_star(reports.staff_by_country)
country_sales_by_store_type = _over_star(reports.country_sales_by_store_type)
sale_interval_by_year = _over_star(reports.sale_interval_by_year)


def answer_business_questions(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the star unless ``out_root`` already holds a published build, write the nine
    reports as tables next to it, and return an index of what was written."""
    from .plans.star import is_complete_build
    out_root = out_root or scratch_path(spark, "answers")
    star_dir = f"{out_root}/build=current"
    if not is_complete_build(spark, star_dir):
        write_star(build_star(spark, base_dir), out_root, "current")
    star = read_star(spark, star_dir)
    rows = []
    for name, fn in reports.BUSINESS_QUESTIONS.items():
        path = f"{out_root}/reports/{name}"
        fn(star).coalesce(1).write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


# --- reports over the wide sales table ----------------------------------------------

def enrich_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every sale joined to its time, customer, card, store and product, written as a
    table partitioned by sale year and returned as written."""
    from .plans.star import ENRICHED_COLUMNS, write_enriched_sales
    path = out_dir or scratch_path(spark, "enriched-sales")
    wide = star_plans.enrich_sales(build_star(spark, base_dir))
    write_enriched_sales(wide, path)
    return spark.read.schema(wide.schema).parquet(path).select(*ENRICHED_COLUMNS)


sales_by_time_period = _over_star(reports.sales_by_time_period)
sales_by_weight_class = _over_star(reports.sales_by_weight_class)
sales_by_category = _over_star(reports.sales_by_category)
sales_by_card_provider = _over_star(reports.sales_by_card_provider)
sales_by_country_year_month = _over_star(reports.sales_by_country_year_month)
sales_by_weekday_hour = _over_star(reports.sales_by_weekday_hour)
sales_by_customer_age_band = _over_star(reports.sales_by_customer_age_band)
basket_size_by_channel = _over_star(reports.basket_size_by_channel)
sales_of_removed_products = _over_star(reports.sales_of_removed_products)
cards_expired_before_sale = _over_star(reports.cards_expired_before_sale)
store_revenue_per_staff = _over_star(reports.store_revenue_per_staff)
store_rank_in_country = _over_star(reports.store_rank_in_country)
stores_opened_by_year = _over_star(reports.stores_opened_by_year)
sale_interval_by_store = _over_star(reports.sale_interval_by_store)
monthly_running_total = _over_star(reports.monthly_running_total)
revenue_year_over_year = _over_star(reports.revenue_year_over_year)
top_products_by_revenue = _over_star(reports.top_products_by_revenue)
top_customers_by_revenue = _over_star(reports.top_customers_by_revenue)


def sale_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each sale, the time until the next sale in the same year."""
    star = build_star(spark, base_dir)
    events = star.orders_table.select("date_uuid").join(
        star.dim_date_times.select("date_uuid", "year", "datetime"), "date_uuid", "inner")
    return gaps_to_next(events, ["year"], "datetime")


# --- customers, sketches -------------------------------------------------------------

customer_order_summary = _over_star(analytics.customer_order_summary)
customer_retention_by_cohort = _over_star(analytics.customer_retention_by_cohort)
new_customers_by_join_month = _over_star(analytics.new_customers_by_join_month)
users_without_orders = _over_star(analytics.users_without_orders)
approx_distinct_customers_by_month = _over_star(analytics.approx_distinct_customers_by_month)
approx_sale_value_quantiles = _over_star(analytics.approx_sale_value_quantiles)
approx_top_products = _over_star(analytics.approx_top_products)
resolve_duplicate_customers = _over_star(analytics.resolve_duplicate_customers)
card_reissue_history = _over_star(analytics.card_reissue_history)
store_catchment_overlap = _over_star(analytics.store_catchment_overlap)
store_catchment_overlap_by_country = _over_star(analytics.store_catchment_overlap_by_country)


def products_bought_together(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For each product the products that most of its customers also bought."""
    return analytics.products_bought_together(read_raw(spark, base_dir, "raw_orders"), k)


# --- card payments -------------------------------------------------------------------

def card_provider_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card numbers of another length than their provider label states."""
    return payments.card_provider_mismatch(read_raw(spark, base_dir, "raw_cards"),
                                           spark.read.parquet(table_path(base_dir, "card_payments")))


def cards_in_two_places(spark: SparkSession, base_dir: str, max_kmh: float = 900.0) -> DataFrame:
    """Payments too far from their card's payment before to travel between in the time."""
    return payments.cards_in_two_places(spark.read.parquet(table_path(base_dir, "card_payments")),
                                        build_star(spark, base_dir).dim_store_details, max_kmh)


def repair_miskeyed_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with an unknown card number and the known card they were meant for."""
    return payments.repair_miskeyed_cards(read_raw(spark, base_dir, "raw_cards"),
                                          spark.read.parquet(table_path(base_dir, "card_payments")))


def stream_double_charges(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          within_seconds: int = 600) -> DataFrame:
    """Payments charged twice within ten minutes, from the stream of payments."""
    from .schemas import CARD_PAYMENTS
    from .streaming.orders import read_table_stream
    from .streaming.payments import double_charges, read_double_charges
    root = out_dir or scratch_path(spark, "double-charges")
    double_charges(read_table_stream(spark, base_dir, "card_payments", CARD_PAYMENTS), root, f"{root}/_checkpoint",
                   within_seconds)
    return read_double_charges(spark, root)


def late_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows delivered far behind the sale times of the rows around them."""
    return analytics.late_order_rows(read_raw(spark, base_dir, "raw_orders"),
                                     build_star(spark, base_dir).dim_date_times)


# --- sources ------------------------------------------------------------------------

def source_rest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store API's response log resolved to one text record per store number."""
    log = read_raw(spark, base_dir, "store_responses")
    records = parse_store_records(latest_successful(log))
    return records.select("store_index", *STORE_RECORD_FIELDS)



# --- streams and incremental loads ---------------------------------------------------

def _static_dims(spark: SparkSession, base_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Clean and write the lookup dimensions once, so micro-batches read finished tables."""
    star = build_star(spark, base_dir)
    root = scratch_path(spark, "lookups")
    out = {}
    for name in names:
        getattr(star, name).write.mode("overwrite").parquet(f"{root}/{name}")
        out[name] = spark.read.parquet(f"{root}/{name}")
    return out


def _order_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from .schemas import RAW_ORDERS
    from .streaming.orders import read_table_stream
    return read_table_stream(spark, base_dir, "raw_orders", RAW_ORDERS)


def stream_orders_to_fact(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the order deliveries continuously into the fact, exactly once per delivery."""
    from .streaming import orders as st
    root = out_dir or scratch_path(spark, "stream-fact")
    st.orders_to_fact(_order_stream(spark, base_dir), f"{root}/orders_table", f"{root}/_checkpoint")
    return st.read_fact(spark, f"{root}/orders_table")


def stream_sales_by_month(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact revenue per calendar month, maintained as orders stream in."""
    from .streaming import orders as st
    dims = _static_dims(spark, base_dir, ["dim_date_times", "dim_products"])
    root = out_dir or scratch_path(spark, "stream-month")
    st.sales_by_month(_order_stream(spark, base_dir), dims["dim_date_times"], dims["dim_products"],
                      f"{root}/result", f"{root}/_checkpoint")
    return st.read_result(spark, f"{root}/result", st.MONTHLY_SCHEMA)


def stream_daily_revenue(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales and revenue per sale day from the order stream, late sales included."""
    from .streaming import orders as st
    dims = _static_dims(spark, base_dir, ["dim_date_times", "dim_products"])
    root = out_dir or scratch_path(spark, "stream-day")
    st.daily_revenue(_order_stream(spark, base_dir), dims["dim_date_times"], dims["dim_products"],
                     f"{root}/result", f"{root}/_checkpoint")
    return st.read_result(spark, f"{root}/result", st.DAILY_SCHEMA)


def stream_sales_by_channel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live sales and units online versus offline."""
    from .streaming import orders as st
    dims = _static_dims(spark, base_dir, ["dim_store_details"])
    root = out_dir or scratch_path(spark, "stream-channel")
    st.sales_by_channel(_order_stream(spark, base_dir), dims["dim_store_details"],
                        f"{root}/result", f"{root}/_checkpoint")
    return st.read_result(spark, f"{root}/result", st.CHANNEL_SCHEMA).orderBy("numbers_of_sales")


def stream_store_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest successful record per store number from the stream of API responses."""
    from .schemas import STORE_RESPONSES
    from .streaming import orders as st
    root = out_dir or scratch_path(spark, "stream-stores")
    responses = st.read_table_stream(spark, base_dir, "store_responses", STORE_RESPONSES)
    st.latest_store_records(responses, f"{root}/result", f"{root}/_checkpoint")
    return st.read_result(spark, f"{root}/result", st.STORE_RECORD_SCHEMA)


def stream_sales_with_times(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order with the time of its sale, from the streams of orders and of sale times."""
    from .schemas import RAW_DATE_TIMES, RAW_ORDERS
    from .streaming.orders import read_table_stream
    from .streaming.sale_times import read_sales, sales_with_times
    root = out_dir or scratch_path(spark, "timed-sales")
    sales_with_times(read_table_stream(spark, base_dir, "raw_orders", RAW_ORDERS),
                     read_table_stream(spark, base_dir, "raw_date_times", RAW_DATE_TIMES), f"{root}/sales",
                     f"{root}/_checkpoint")
    return read_sales(spark, f"{root}/sales")


def append_orders_batch(spark: SparkSession, base_dir: str, fact_root: str | None = None,
                        batch_id: str | None = None) -> DataFrame:
    """Append the raw orders delivery to the fact exactly once and return the fact.

    Without ``fact_root`` an empty fact is started under the checkpoint folder. The
    batch id defaults to a fingerprint of the delivery's rows.
    """
    from .plans.incremental import append_batch, batch_fingerprint, read_fact_batches
    fact_root = fact_root or scratch_path(spark, "fact")
    raw = read_raw(spark, base_dir, "raw_orders")
    batch_id = batch_id or batch_fingerprint(raw)
    dims = build_star(spark, base_dir)
    append_batch(raw, fact_root, batch_id, dims=dims.tables())
    return read_fact_batches(spark, fact_root)


# --- models ----------------------------------------------------------------------------

def cluster_store_locations(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Physical stores grouped into regional clusters by position, with cluster centres."""
    from .plans import models
    return models.cluster_store_locations(build_star(spark, base_dir), k)


def predict_product_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product scored by the estimated probability of being withdrawn from sale."""
    from .plans import models
    return models.predict_product_removal(build_star(spark, base_dir))


def predict_customer_return(spark: SparkSession, base_dir: str, cutoff: dt.datetime = dt.datetime(2022, 1, 1),
                            out_dir: str | None = None) -> DataFrame:
    """Every customer's estimated probability of buying again within a year of ``cutoff``.

    The trained model and its error on held-out customers are kept in ``out_dir``.
    """
    from .plans import customer_return
    star = rejects.split_star(rejects.mark_rows({n: read_raw(spark, base_dir, n) for n in RAW_SOURCES}))
    return customer_return.predict_customer_return(customer_return.customer_sales(star), cutoff,
                                                   out_dir or scratch_path(spark, "customer-return"))


def forecast_monthly_revenue(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    """Monthly revenue history with a trend-and-season forecast for the coming months."""
    from .plans import models
    return models.forecast_monthly_revenue(build_star(spark, base_dir), horizon)


def sale_gaps_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each sale with a known time and store, the time until the next sale at the same store."""
    star = build_star(spark, base_dir)
    events = (star.orders_table.filter(F.col("store_code").isNotNull()).select("date_uuid", "store_code")
              .join(star.dim_date_times.select("date_uuid", "datetime"), "date_uuid", "inner"))
    return gaps_to_next(events.filter(F.col("datetime").isNotNull()), ["store_code"], "datetime")
