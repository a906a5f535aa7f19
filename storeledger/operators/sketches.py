"""Frequent items in one pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float = 0.002) -> DataFrame:
    """Items on at least ``support * n`` rows (and none under half that), with estimates.

    ``n`` counts all rows, NULL items included; NULL items are never reported. Spark's
    ``approx_top_k`` errs by at most 3.5 n over the items it tracks, so enough are tracked to
    keep every estimate within ``support * n / 10``. ``support`` can't be below 0.000035.
    """
    tracked, most = math.ceil(35 / support), math.ceil(2 / support)
    item = F.col(column).cast("string")
    found = df.select(item.alias("item")).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(item, {most}, {tracked}) FILTER (WHERE item IS NOT NULL)").alias("top"))
    return (found.select("n", F.inline("top"))
            .filter(F.col("count") >= F.lit(0.9 * support) * F.col("n"))
            .select(F.col("item").alias(column), F.col("count").alias("estimated_count")))
