"""Integrity checks of the star, each returning a DataFrame of findings.

Every check is an aggregate (map-side combined before the shuffle) or an anti
join against a deduplicated key set; none collects rows to the driver. Checks
over several tables are unioned into one plan so that they run as one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur on more than one row, with their row counts."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))


def check_primary_key(tables: dict[str, DataFrame], keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """One row per (table, key value) that breaks the table's primary key."""
    return _union([
        duplicate_keys(tables[t], k).select(F.lit(t).alias("table_name"), F.lit(k).alias("key_column"),
                                            "key_value", F.col("row_count").cast("bigint"))
        for t, k in keys.items()
    ])


def orphan_keys(fact: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Non-NULL fact key values with no equal key in ``dim``, with their fact row counts.

    The fact side is aggregated per key first (partial aggregation before the
    shuffle), then anti-joined against the distinct dimension keys.
    """
    dim_key = dim_key or key
    per_key = (fact.filter(F.col(key).isNotNull())
               .groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("fact_rows")))
    keys = dim.select(F.col(dim_key).alias("key_value")).filter(F.col("key_value").isNotNull()).distinct()
    return per_key.join(keys, "key_value", "left_anti")


def check_foreign_key(tables: dict[str, DataFrame], fact: str = "orders_table",
                      keys: dict[str, str] = FOREIGN_KEYS) -> DataFrame:
    """One row per (fact key column, key value) with no matching dimension row.

    All keys are counted in one pass over the fact, and combined before they are shuffled.
    """
    def entry(column: str):
        return F.struct(F.lit(column).alias("key_column"), F.col(column).cast("string").alias("key_value"))

    carried = (tables[fact].select(F.explode(F.array(*map(entry, keys))).alias("k")).select("k.*")
               .filter("key_value IS NOT NULL").groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("fact_rows")))
    known = _union([tables[d].select(entry(k).alias("k")).select("k.*") for k, d in keys.items()])
    return carried.join(known.filter("key_value IS NOT NULL").distinct(), ["key_column", "key_value"], "left_anti")


def key_violation_counts(tables: dict[str, DataFrame], fact: str = "orders_table") -> DataFrame:
    """Ten rows: primary-key and foreign-key violation counts, zero included.

    A dimension's keys and the fact's are counted together, so each is shuffled once, as counts
    per key value, and nothing is joined.
    """
    def checked(key: str, dimension: str) -> DataFrame:
        def keys(table: str, listed: int) -> DataFrame:
            return tables[table].select(F.col(key).cast("string").alias("key_value"), F.lit(listed).alias("listed"))

        value, per_key = F.col("key_value"), keys(dimension, 1).union(keys(fact, 0)).groupBy("key_value").agg(
            F.sum("listed").alias("rows"), F.count_if(F.col("listed") == 0).alias("fact_rows"))
        sums = per_key.agg(F.sum(F.when(value.isNull() | (F.col("rows") > 1), F.col("rows"))).alias("repeated"),
                           F.sum(F.when(value.isNotNull() & (F.col("rows") == 0), F.col("fact_rows"))).alias("orphaned"))
        return sums.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(key).alias("key_column"),
                     F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations"))
            for table, check, violations in ((dimension, "primary_key", "repeated"), (fact, "foreign_key", "orphaned"))])))

    return _union([checked(key, dimension) for key, dimension in FOREIGN_KEYS.items()])


def check_max_length_counts(tables: dict[str, DataFrame], bounds=MAX_LENGTHS) -> DataFrame:
    """One row per declared bound: values longer than the bound after trailing spaces are cut.

    One aggregate pass per table; lengths count characters, not bytes.
    """
    by_table: dict[str, list] = {}
    for t, c, n in bounds:
        by_table.setdefault(t, []).append((c, n))
    frames = []
    for t, cols in by_table.items():
        agg = tables[t].agg(*[
            F.count_if(F.length(F.rtrim(F.col(c).cast("string"))) > n).alias(f"c{i}")
            for i, (c, n) in enumerate(cols)])
        stack = ", ".join(f"'{c}', {n}, c{i}" for i, (c, n) in enumerate(cols))
        frames.append(agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, max_length, too_long)")
                      .select(F.lit(t).alias("table_name"), "column_name",
                              F.col("max_length").cast("int"), F.col("too_long").cast("bigint")))
    return _union(frames)


def fill_profile(df: DataFrame, table_name: str, threshold: int = 5) -> DataFrame:
    """Rows and non-NULL values per column of ``df`` in one pass, with a sparse flag."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    return (agg.selectExpr("__rows", f"stack({len(cols)}, {stack}) as (column_name, non_null)")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("__rows").cast("bigint").alias("rows"), F.col("non_null").cast("bigint"),
                    (F.col("non_null") < threshold).alias("sparse")))


def failure_counts(df: DataFrame, table_name: str, checks: dict) -> DataFrame:
    """One pass over ``df``: per column, rows where ``checks[column]`` holds."""
    names = list(checks)
    agg = df.agg(*[F.count_if(checks[c]).alias(f"c{i}") for i, c in enumerate(names)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(names))
    return (agg.selectExpr(f"stack({len(names)}, {stack}) as (column_name, failures)")
            .select(F.lit(table_name).alias("table_name"), "column_name", F.col("failures").cast("bigint")))


def labelled_rows(df: DataFrame, tests: list[tuple[str, object]]) -> DataFrame:
    """Add ``reason``: the label of the first test a row fails, NULL for good rows."""
    reason = F.lit(None).cast("string")
    for label, cond in reversed(tests):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return df.withColumn("reason", reason)
