"""Writing tables: whole-table replace, append, or fail when the table exists."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The loaders' write modes and Spark's names for them.
WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def write_table(df: DataFrame, path: str, if_exists: str = "replace", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a table at ``path``; ``if_exists`` is ``replace``, ``append`` or ``fail``."""
    if if_exists not in WRITE_MODES:
        raise ValueError(f"if_exists must be one of {sorted(WRITE_MODES)}")
    writer = df.write.mode(WRITE_MODES[if_exists]).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, if_exists: str = "replace") -> None:
    """Write ``df`` to a database table over JDBC in parallel (one connection per partition)."""
    df.write.mode(WRITE_MODES[if_exists]).jdbc(url, table, properties=properties)
