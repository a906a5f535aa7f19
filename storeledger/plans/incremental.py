"""Appending deliveries of raw orders to an existing fact, exactly once.

The fact is a folder of batch folders, ``<fact>/batch=<id>``. Readers see a batch once it is
recorded as complete, so its rows and its record become visible in the same commit. Applying
a batch that is already recorded does nothing; a batch interrupted part-way (folder without
record) is rewritten whole. Old batches are never rewritten.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import orphan_keys
from ..schemas import FOREIGN_KEYS, ORDERS_TABLE
from ..sources.commits import commit, committed, is_committed
from . import loads


def batch_fingerprint(raw: DataFrame) -> str:
    """Identifier of a delivery's content: its row count and sums of row hashes, in any order.

    The same rows under another path are the same delivery; new rows under an old path are not.
    """
    columns = sorted(raw.columns)
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return hashlib.sha256(str(tuple(raw.agg(F.count(F.lit(1)), *sums).first())).encode()).hexdigest()[:16]


def read_fact_batches(spark: SparkSession, fact_root: str) -> DataFrame:
    """The fact: every applied batch, nothing from interrupted ones."""
    root = fact_root.rstrip("/")
    paths = [f"{root}/{name}" for name in committed(spark, root)]
    if not paths:
        return spark.createDataFrame([], ORDERS_TABLE)
    return spark.read.schema(ORDERS_TABLE).parquet(*paths)


def append_batch(raw_orders: DataFrame, fact_root: str, batch_id: str,
                 dims: dict[str, DataFrame] | None = None) -> DataFrame | None:
    """Clean and append one delivery unless it is already recorded.

    Returns the batch's foreign-key orphans against the current dimensions
    (``key_column``, ``key_value``, ``fact_rows``), or None without ``dims`` or when there was
    nothing left to do. The report is written after the batch; one that a stop left out is
    written by the next run.
    """
    spark = raw_orders.sparkSession
    root = fact_root.rstrip("/")
    name, reports = f"batch={batch_id}", f"{root}/_orphans"
    if not is_committed(spark, root, name):
        loads.clean_orders(raw_orders).write.mode("overwrite").parquet(f"{root}/{name}")
        commit(spark, root, name)
    if not dims or is_committed(spark, reports, name):
        return None
    written = spark.read.parquet(f"{root}/{name}")
    frames = [orphan_keys(written, key, dims[dim]).selectExpr(
        f"'{key}' AS key_column", "CAST(key_value AS string) AS key_value", "fact_rows")
        for key, dim in FOREIGN_KEYS.items()]
    reduce(DataFrame.unionByName, frames).write.mode("overwrite").parquet(f"{reports}/{name}")
    commit(spark, reports, name)
    return spark.read.parquet(f"{reports}/{name}")
