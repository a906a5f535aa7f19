"""Consecutive row numbers without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: each row's place, from 0, in the order of ``df``'s partitions.

    Rows are numbered within their partition and shifted by the rows of the partitions
    before. Only one row per partition is gathered for that. ``df`` is read twice and must
    give the same rows in the same order both times: a file scan does, and so does a
    checkpointed ``orderBy``.
    """
    spot, part = f"{name}__spot", f"{name}__part"
    rows = (df.withColumn(spot, F.monotonically_increasing_id())
            .withColumn(part, F.shiftright(F.col(spot), 33)))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(part).agg(F.count(F.lit(1)).alias("__rows"))
               .select(part, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")))
    # One row per partition: small enough for every executor at any input size.
    return (rows.join(F.broadcast(offsets), part)
            .withColumn(name, F.col("__offset") + F.col(spot).bitwiseAND((1 << 33) - 1))
            .drop(spot, part, "__offset"))
