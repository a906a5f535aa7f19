"""Incremental loads and live reports over the order and store-response streams.

Sources are read with declared schemas from folders of Parquet files (a new file
is a new delivery). Progress and aggregate state live in a checkpoint folder, so a
stopped query restarts where it left off; every sink write is idempotent per
micro-batch id (see ``streaming.tables``), so a replayed batch is never counted
twice. Running totals have no watermark on purpose: a sale arriving years late
still updates its month or day. State is one row per key (month, day, channel,
store), bounded by the calendar and the store list, not by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import loads
from ..plans.reports import channel_of
from ..plans.star import revenue
from ..schemas import ORDERS_TABLE, RAW_ORDERS, STORE_RESPONSES
from ..session import table_path
from ..sources.commits import file_system
from ..sources.store_api import OK
from . import tables


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet`` as a stream, be it one file or a folder of part files."""
    path = table_path(base_dir, name)
    fs, place = file_system(spark, path)
    if fs.getFileStatus(place).isDirectory():
        return read_stream(spark, path, schema)
    return read_stream(spark, base_dir, schema, file_glob=f"{name}.parquet")


def _run(writer, once: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def orders_to_fact(raw_orders: DataFrame, fact_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Clean each delivery of raw orders and append it to the fact, exactly once."""
    cleaned = loads.clean_orders(raw_orders)
    writer = (cleaned.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: tables.write_append_batch(df, fact_root, batch_id)))
    return _run(writer, once)


def read_fact(spark: SparkSession, fact_root: str) -> DataFrame:
    return tables.read_append_table(spark, fact_root, ORDERS_TABLE)


def _keyed_sink(aggregated: DataFrame, root: str, keys: list[str], checkpoint: str, once: bool):
    written = []
    writer = (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: tables.upsert_keyed_batch(df, root, batch_id, keys, written)))
    return _run(writer, once)


def priced_sales(raw_orders: DataFrame, dim_date_times: DataFrame, dim_products: DataFrame,
                 date_cols: list[str]) -> DataFrame:
    """Stream of cleaned sales looked up against static time and product tables."""
    orders = loads.clean_orders(raw_orders)
    return (orders.join(dim_date_times.select("date_uuid", *date_cols), "date_uuid", "left")
            .join(dim_products.select("product_code", "product_price"), "product_code", "left")
            .withColumn("revenue", revenue()))


MONTHLY_SCHEMA = "month string, total_sales decimal(38,2)"
DAILY_SCHEMA = "sale_date date, sales bigint, total_sales decimal(38,2)"
CHANNEL_SCHEMA = "numbers_of_sales bigint, product_quantity_count bigint, location string"
STORE_RECORD_SCHEMA = ("store_index bigint, store_code string, store_type string, country_code string, "
                       "fetched_at timestamp_ntz, body string")


def sales_by_month(raw_orders, dim_date_times, dim_products, root, checkpoint, once=True):
    """Exact revenue per calendar month, kept current as orders arrive."""
    sales = priced_sales(raw_orders, dim_date_times, dim_products, ["month"])
    agg = sales.groupBy("month").agg(F.sum("revenue").cast("decimal(38,2)").alias("total_sales"))
    return _keyed_sink(agg, root, ["month"], checkpoint, once)


def daily_revenue(raw_orders, dim_date_times, dim_products, root, checkpoint, once=True):
    """Sales and exact revenue per sale day; sales without a time are not counted."""
    sales = priced_sales(raw_orders, dim_date_times, dim_products, ["datetime"]).filter(F.col("datetime").isNotNull())
    agg = (sales.groupBy(F.to_date("datetime").alias("sale_date"))
           .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").cast("decimal(38,2)").alias("total_sales")))
    return _keyed_sink(agg, root, ["sale_date"], checkpoint, once)


def sales_by_channel(raw_orders, dim_store_details, root, checkpoint, once=True):
    """Live count of sales and units online versus offline."""
    orders = loads.clean_orders(raw_orders).join(
        dim_store_details.select("store_code", "store_type"), "store_code", "left")
    agg = (orders.groupBy(channel_of().alias("location"))
           .agg(F.count(F.lit(1)).alias("numbers_of_sales"),
                F.sum("product_quantity").cast("bigint").alias("product_quantity_count")))
    return _keyed_sink(agg.select("numbers_of_sales", "product_quantity_count", "location"),
                       root, ["location"], checkpoint, once)


def latest_store_records(responses: DataFrame, root: str, checkpoint: str, once: bool = True):
    """Per store number, the 200 response with the greatest ``fetched_at`` seen so far."""
    ok = F.col("status") == OK
    agg = (responses.filter(ok).groupBy("store_index")
           .agg(F.max_by("body", "fetched_at").alias("body"), F.max("fetched_at").alias("fetched_at")))
    fields = F.from_json("body", "store_code string, store_type string, country_code string")
    out = agg.select("store_index", fields["store_code"].alias("store_code"),
                     fields["store_type"].alias("store_type"), fields["country_code"].alias("country_code"),
                     "fetched_at", "body")
    return _keyed_sink(out, root, ["store_index"], checkpoint, once)


def read_result(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return tables.read_keyed_table(spark, root, schema)


__all__ = ["read_stream", "read_table_stream", "orders_to_fact", "read_fact", "sales_by_month", "daily_revenue",
           "sales_by_channel", "latest_store_records", "read_result", "RAW_ORDERS", "STORE_RESPONSES"]
