"""Gaps between consecutive events, computed without one task per group.

A plain ``lead() OVER (PARTITION BY year ORDER BY t)`` sorts a whole year in one
task. Here the ordering is spread over range partitions instead:

1. events are first aggregated to distinct ``(group, t)`` values with their row
   counts (map-side combine, so a hot instant or a block of copies collapses early);
2. the distinct values are range-partitioned on ``(group, t)``, which splits even a
   hot group into balanced, ordered slices;
3. each slice finds its own next value with a window over the slice, and the last
   value of a slice takes the first value of the next non-empty slice of the same
   group from a per-slice summary, whose size is bounded by the number of slices.

Mean gaps need no ordering at all: the gaps of a sorted run add up to
``max - min``, and ``n`` events have ``n - 1`` gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def mean_gap(t) -> Column:
    """Aggregate: mean gap between consecutive values of ``t``; NULL for fewer than two."""
    t = F.col(t) if isinstance(t, str) else t
    n = F.count(t)
    return F.when(n >= 2, (F.max(t) - F.min(t)) / (n - 1))


def next_distinct_value(values: DataFrame, group: list[str], order: str, slices: int | None = None) -> DataFrame:
    """For distinct ``(group..., order)`` rows, add ``next_value``: the next greater
    ``order`` value within the same group (NULL for the last one).

    The range-partitioned slices are checkpointed once, so the in-slice pass and the
    per-slice summary see the same slice boundaries (and a lost executor recomputes
    nothing upstream).
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (values.repartitionByRange(slices, *[F.col(g) for g in group], F.col(order))
              .withColumn("__slice", F.spark_partition_id())
              .checkpoint())
    in_slice = Window.partitionBy("__slice", *group).orderBy(order)
    with_next = ranged.withColumn("__next", F.lead(order).over(in_slice))
    # One row per (slice, group): its first value, and the first value of the
    # following slice of the same group. Bounded by slices x groups.
    heads = ranged.groupBy("__slice", *group).agg(F.min(order).alias("__head"))
    follow = heads.select(
        "__slice", *group,
        F.lead("__head").over(Window.partitionBy(*group).orderBy("__slice")).alias("__after"))
    return (with_next.join(follow, ["__slice", *group], "left")
            .withColumn("next_value", F.coalesce("__next", "__after"))
            .drop("__slice", "__next", "__after"))


def gaps_to_next(events: DataFrame, group: list[str], order: str, chunk: int = 10000) -> DataFrame:
    """Every event row with ``next_gap``: the time to the next event of its group in ``order``.

    Equal values give a zero gap; the group's last value gives NULL. Events are
    interchangeable when their values tie, so the result is the multiset of
    ``(group..., order, next_gap)``: for a value held by ``c`` rows, one row carries
    the gap to the next distinct value and ``c - 1`` rows carry zero. Rows are
    regenerated from the per-value counts in chunks of at most ``chunk`` rows that
    are spread over tasks, so a value held by a huge number of rows is never
    expanded by a single task. Events with a NULL ``order`` value stay, with a NULL gap.
    """
    counted = (events.filter(F.col(order).isNotNull())
               .groupBy(*group, order).agg(F.count(F.lit(1)).alias("__rows")))
    nexts = next_distinct_value(counted, group, order)
    chunks = nexts.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), ((F.col("__rows") - 1) / chunk).cast("long"))))
    size = F.least(F.lit(chunk).cast("long"), F.col("__rows") - F.col("__chunk") * chunk)
    spread = chunks.hint("rebalance")
    rows = spread.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    zero = F.col(order) - F.col(order)
    first = (F.col("__chunk") == 0) & (F.col("__i") == 1)
    gap = F.when(first, F.col("next_value") - F.col(order)).otherwise(zero)
    timed = rows.select(*group, order, gap.alias("next_gap"))
    untimed = events.filter(F.col(order).isNull())
    return timed.union(untimed.select(*group, order, (F.col(order) - F.col(order)).alias("next_gap")))


def with_previous(rows: DataFrame, group: list[str], order: list[str], columns: list[str],
                  slice_by: Column) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` of the row before, by ``order`` within ``group``.

    ``slice_by`` cuts a group's order into successive slices, such as hours. Each slice is sorted
    by itself, and its first row takes the last row of the slice before, so a group that
    holds a large share of all rows is spread over many tasks.
    """
    own = F.struct(*columns)
    sliced = rows.withColumn("__slice", slice_by)
    lasts = sliced.groupBy(*group, "__slice").agg(F.max_by(own, F.struct(*order)).alias("__last"))
    before = F.lag("__last").over(Window.partitionBy(*group).orderBy("__slice"))
    earlier = lasts.select(*group, "__slice", before.alias("__before")).filter("__before is not null")
    within = Window.partitionBy(*group, "__slice").orderBy(*order)
    return (sliced.withColumn("__own", F.lag(own).over(within)).join(earlier, [*group, "__slice"], "left")
            .withColumn("previous", F.coalesce("__own", "__before")).drop("__slice", "__own", "__before"))
