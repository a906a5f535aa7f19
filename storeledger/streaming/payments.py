"""Payments charged twice, found while payments stream in, late and out of order.

Each batch is added to the stored payments by day. The payments that match one of the batch
are then compared again, over the days that the batch can affect. A late payment can only
bring a payment's predecessor closer, so the newest predecessor found is the right one, and
findings can be added batch by batch without rewriting older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import digits_only
from ..operators.sequence import with_previous
from . import tables

SAME_CHARGE = ["store_code", "amount_pence", "card"]
PAYMENTS = "payment_id long, paid_at timestamp_ntz, store_code string, amount_pence long, card string, paid_on date"
FINDINGS = "payment_id long, previous_payment_id long, previous_paid_at timestamp_ntz, gap interval day to second"


def _find(batch: DataFrame, batch_id: int, root: str, within_seconds: int) -> None:
    spark = batch.sparkSession
    charges = (batch.filter("status = 'approved'").withColumn("card", digits_only("card_number"))
               .filter("card <> '' and store_code is not null and amount_pence is not null")
               .select("payment_id", "paid_at", *SAME_CHARGE, F.to_date("paid_at").alias("paid_on"))
               .hint("rebalance", "paid_on"))  # few files a day
    tables.write_append_batch(charges, f"{root}/payments", batch_id, ("paid_on",))
    new = spark.read.schema(PAYMENTS).parquet(f"{root}/payments/batch_id={batch_id}")
    span = F.make_dt_interval(secs=F.lit(within_seconds))
    days = (new.select(F.explode(F.sequence(F.to_date(F.col("paid_at") - span), F.to_date(F.col("paid_at") + span)))
                       .alias("day")).distinct().toArrow().column(0).to_pylist())  # one row per calendar day
    near = (tables.read_append_table(spark, f"{root}/payments", PAYMENTS).filter(F.col("paid_on").isin(days))
            .join(new.select(*SAME_CHARGE).distinct(), SAME_CHARGE, "left_semi").dropDuplicates(["payment_id"]))
    gap = F.col("paid_at") - F.col("previous.paid_at")
    found = (with_previous(near, SAME_CHARGE, ["paid_at", "payment_id"], ["paid_at", "payment_id"],
                           F.date_trunc("hour", "paid_at"))
             .filter(gap <= span)
             .select("payment_id", F.col("previous.payment_id").alias("previous_payment_id"),
                     F.col("previous.paid_at").alias("previous_paid_at"), gap.alias("gap")))
    tables.write_append_batch(found, f"{root}/findings", batch_id)


def double_charges(payments: DataFrame, root: str, checkpoint: str, within_seconds: int = 600, once: bool = True):
    """Keep the findings under ``root`` current as ``payments`` arrive.

    Two approved payments match if store, amount and card digits agree.
    """
    writer = (payments.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _find(df, batch_id, root, within_seconds)))
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def read_double_charges(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment whose last matching payment before it was close enough."""
    newest = F.max_by(F.struct("previous_payment_id", "gap"), F.struct("previous_paid_at", "previous_payment_id"))
    return (tables.read_append_table(spark, f"{root}/findings", FINDINGS)
            .groupBy("payment_id").agg(newest.alias("last")).select("payment_id", "last.*"))
