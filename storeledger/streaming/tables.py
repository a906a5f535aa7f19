"""Idempotent table writes for micro-batches, on plain Parquet folders.

Two layouts, both safe to replay after a restart (a batch that is recorded as complete is
not written again, and one that was stopped part-way is written anew):

* **append tables** - every batch writes ``<table>/batch_id=<n>``; the table is the
  union of the recorded batches.
* **keyed tables** - every batch writes a full snapshot ``<table>/version=<n>``:
  the previous snapshot without the batch's keys, plus the batch's rows. Readers take the
  newest recorded snapshot. Keyed tables hold aggregates (one row per month, day,
  channel or store), so a snapshot is small, and a running stream removes the snapshots
  that it has replaced itself.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.commits import commit, committed, file_system, is_committed


def _numbered(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """``(number, path)`` of the recorded ``<root>/<prefix>=<number>`` folders."""
    names = [n for n in committed(spark, root) if n.startswith(prefix + "=")]
    return sorted((int(n.split("=", 1)[1]), f"{root}/{n}") for n in names)


def write_append_batch(batch: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    spark, name = batch.sparkSession, f"batch_id={batch_id}"
    if not is_committed(spark, root, name):
        batch.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root}/{name}")
        commit(spark, root, name)


def read_append_table(spark: SparkSession, root: str, schema) -> DataFrame:
    paths = [p for _, p in _numbered(spark, root, "batch_id")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).drop("batch_id")


def read_keyed_table(spark: SparkSession, root: str, schema) -> DataFrame:
    versions = _numbered(spark, root, "version")
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[-1][1])


def upsert_keyed_batch(batch: DataFrame, root: str, batch_id: int, keys: list[str],
                       written: list[str] | None = None) -> None:
    """Write snapshot ``batch_id``: the latest earlier snapshot with the batch's keys replaced.

    ``written`` lists the snapshots that this run has written; all but its last two are removed.
    """
    spark, name = batch.sparkSession, f"version={batch_id}"
    if is_committed(spark, root, name):
        return
    earlier = [v for v in _numbered(spark, root, "version") if v[0] < batch_id]
    if earlier:
        previous = spark.read.schema(batch.schema).parquet(earlier[-1][1])
        new = batch.select(*[F.col(k).alias(f"__{k}") for k in keys])
        same = reduce(and_, [previous[k].eqNullSafe(new[f"__{k}"]) for k in keys])  # NULL is a key too
        merged = previous.join(new, same, "left_anti").unionByName(batch)
    else:
        merged = batch
    merged.write.mode("overwrite").parquet(f"{root}/{name}")
    commit(spark, root, name)
    if written is not None:
        written.append(name)
        while len(written) > 2:
            old = written.pop(0)
            for path in (f"{root}/_committed/{old}", f"{root}/{old}"):
                fs, place = file_system(spark, path)
                fs.delete(place, True)
