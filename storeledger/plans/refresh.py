"""Bring a stored star up to date, writing only the tables whose source has changed.

Every refresh adds a build: new folders for changed tables, and a list of where all six tables
lie. Readers use the last build recorded as complete, so a stop leaves the star as it was.
"""

from __future__ import annotations

import uuid
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import key_violation_counts
from ..sources.commits import commit, committed
from .rejects import mark_rows, split_star
from .star import Star

TABLE_SOURCES = {"orders_table": "raw_orders", "dim_date_times": "raw_date_times", "dim_users": "raw_users",
                 "dim_card_details": "raw_cards", "dim_store_details": "store_responses", "dim_products": "raw_products"}


def content_fingerprint(df: DataFrame) -> str:
    """Text that is equal for equal rows, repeats counted, whatever their order and files."""
    values = [x for c in sorted(df.columns) for x in (F.col(c), F.col(c).isNull())]  # a hash alone skips NULLs
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return "/".join(map(str, df.agg(F.count(F.lit(1)), *sums).first()))


def _last_build(spark: SparkSession, root: str) -> dict[str, dict]:
    builds = committed(spark, root)
    if not builds:
        return {}
    return {r.table_name: r.asDict() for r in spark.read.parquet(f"{root}/{builds[-1]}/tables").collect()}


def refresh_star(raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Refresh the star under ``root`` from the six raw sources and return its list of tables:
    ``table_name, rewritten, row_count, fingerprint, path``.

    Rows that can't be loaded are set aside as in ``plans.rejects``, in ``rejected`` beside the
    tables. Keys are checked over all six tables, unchanged ones too; the counts of violations
    are stored as ``checks`` with each build.
    """
    spark, root = next(iter(raw.values())).sparkSession, root.rstrip("/")
    before, star, tables = _last_build(spark, root), None, []
    build = f"{len(committed(spark, root)):06d}-{uuid.uuid4().hex[:12]}"
    for table, source in TABLE_SOURCES.items():
        fingerprint, path = content_fingerprint(raw[source]), f"{root}/{build}/{table}"
        old = before.get(table)
        if old and old["fingerprint"] == fingerprint:
            tables.append((table, False, old["row_count"], fingerprint, old["path"]))
            continue
        star = star or split_star(mark_rows(raw))
        getattr(star, table).write.parquet(path)
        star.rejected_rows.filter(F.col("table_name") == table).write.parquet(f"{root}/{build}/rejected/{table}")
        tables.append((table, True, spark.read.parquet(path).count(), fingerprint, path))
    written = {table: spark.read.parquet(path) for table, _, _, _, path in tables}
    key_violation_counts(written).write.parquet(f"{root}/{build}/checks")
    (spark.createDataFrame(tables, "table_name string, rewritten boolean, row_count long, fingerprint string, path string")
     .coalesce(1).write.parquet(f"{root}/{build}/tables"))
    commit(spark, root, build)
    return spark.read.parquet(f"{root}/{build}/tables")


def read_refreshed_star(spark: SparkSession, root: str) -> Star:
    """The star as of the last complete build under ``root``."""
    tables = _last_build(spark, root.rstrip("/"))
    return Star(**{f.name: spark.read.parquet(tables[f.name]["path"]) for f in fields(Star)})
