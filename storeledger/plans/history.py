"""Every version of a record with its period of validity, kept as new snapshots arrive.

A snapshot adds one folder: the versions valid from then on, and those that it ended. Work
per snapshot depends on the number of records, not on the length of their history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.commits import commit, committed


def _versions(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All stored versions with the snapshot that wrote them and whether they were valid after it."""
    stored = T.StructType([*schema.fields, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType()),
                           T.StructField("snapshot", T.StringType()), T.StructField("current", T.BooleanType())])
    done = committed(spark, root)
    if not done:
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(root).filter(F.col("snapshot").isin([d.split("=")[1] for d in done]))


def apply_snapshot(snapshot: DataFrame, root: str, date: dt.date, key: str, columns: list[str]) -> None:
    """Bring the history under ``root`` up to the ``snapshot`` of ``date``.

    A new version starts where a record is new, is back or differs in one of ``columns``, NULL
    being equal to NULL. ``snapshot`` holds one row per ``key``; rows without a key are left out.
    Snapshots come in order of date; one that was applied already changes nothing.
    """
    spark, root, name = snapshot.sparkSession, root.rstrip("/"), f"snapshot={date.isoformat()}"
    done = committed(spark, root)
    if name in done:
        return
    if done and done[-1] > name:
        raise ValueError(f"a later snapshot than {date} has been applied")
    new = snapshot.select(key, *columns).filter(F.col(key).isNotNull())
    old = _versions(spark, root, new.schema).filter("current")
    old = old.filter(F.col("snapshot") == (done[-1].split("=")[1] if done else ""))
    both = (old.select(F.col(key).alias("k"), F.struct(key, *columns, "valid_from").alias("old"))
            .join(new.select(F.col(key).alias("k"), F.struct(key, *columns).alias("new")), "k", "full_outer"))
    same = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in [key, *columns]])

    def version(side: str, start, end, current: bool):
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in [key, *columns]], start.alias("valid_from"),
                        end.cast("date").alias("valid_to"), F.lit(current).alias("current"))

    today, never = F.lit(date), F.lit(None)
    kept = version("old", F.col("old.valid_from"), never, True)
    ended = F.when(F.col("old").isNotNull(), version("old", F.col("old.valid_from"), today, False))
    begun = F.when(F.col("new").isNotNull(), version("new", today, never, True))
    rows = both.select(F.explode(F.array_compact(F.when(same, F.array(kept)).otherwise(F.array(ended, begun)))).alias("v"))
    rows.select("v.*").write.mode("overwrite").partitionBy("current").parquet(f"{root}/{name}")
    commit(spark, root, name)


def read_history(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All versions: ended ones, and those still valid with a NULL ``valid_to``.

    ``schema`` holds the key and the columns that ``apply_snapshot`` was given.
    """
    root = root.rstrip("/")
    latest = (committed(spark, root) or ["="])[-1].split("=")[1]
    return _versions(spark, root, schema).filter(~F.col("current") | (F.col("snapshot") == latest)).drop("snapshot", "current")
