"""Sales with their times, while orders and sale times both stream in.

Either may come first, by any length of time, so everything that has arrived is kept, as plain
tables. A batch joins its new orders with all times, and earlier orders with its new times.
Every order is written at once, without a time if none is known, and again with each earlier or
first time found later. The reader takes the earliest time per order, so neither order of arrival
nor copies matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import canonical_uuid
from ..plans.loads import sale_times
from ..plans.rejects import usable_rows
from . import tables

TIMED_SALE = "level_0 bigint, date_uuid string, datetime timestamp_ntz"
ARRIVED = f"{TIMED_SALE}, kind string, batch_id bigint"  # kind: order or time


def sales_with_times(raw_orders: DataFrame, raw_date_times: DataFrame, root: str, checkpoint: str, once: bool = True):
    """Keep the sales under ``root`` current as both streams arrive; ``read_sales`` reads them."""
    times = sale_times(usable_rows(raw_date_times, "dim_date_times")).filter("datetime is not null")
    arriving = (raw_orders.select("level_0", "date_uuid", F.lit(None).cast("timestamp_ntz").alias("datetime"),
                                  F.lit("order").alias("kind"))
                .union(times.select(F.lit(None).cast("bigint"), "date_uuid", "datetime", F.lit("time"))))
    writer = (arriving.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _add_batch(df, root, batch_id)))
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def _add_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Store what arrived, then write the sales for which it tells something new."""
    spark, store = batch.sparkSession, f"{root}/arrived"
    tables.write_append_batch(batch, store, batch_id, ("kind",))
    arrived = (spark.read.schema(ARRIVED).option("basePath", store).parquet(store)
               .withColumn("sale", canonical_uuid("date_uuid")))
    new, earlier = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
    orders = arrived.filter("kind = 'order'").drop("datetime")

    def earliest(times: DataFrame) -> DataFrame:
        return times.filter("kind = 'time'").groupBy("sale").agg(F.min("datetime").alias("datetime"))

    found = (orders.filter(new).join(earliest(arrived.filter(new | earlier)), "sale", "left")
             .unionByName(orders.filter(earlier).join(earliest(arrived.filter(new)), "sale")))
    tables.write_append_batch(found.select("level_0", "date_uuid", "datetime"), root, batch_id)


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """``(level_0, date_uuid, datetime)``, one row per order; ``datetime`` is NULL until it is known."""
    return (tables.read_append_table(spark, root, TIMED_SALE).groupBy("level_0")
            .agg(F.max("date_uuid").alias("date_uuid"), F.min("datetime").alias("datetime")))
