"""Row and column filters used by the loaders.

All of them are narrow transformations (no shuffle), except the column profile,
which is one aggregate pass over the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import SCRAMBLED_PATTERN, full_match, is_null_text


def require_columns(df: DataFrame, columns, source: str = "source") -> None:
    """Fail when a column the job depends on is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{source}: expected column(s) {missing} not found; columns are {df.columns}")


def scrambled_condition(columns, pattern: str = SCRAMBLED_PATTERN):
    """True when every one of ``columns`` fully matches ``pattern`` (NULL never matches)."""
    return reduce(lambda a, b: a & b, [full_match(c, pattern) for c in columns])


def null_text_condition(columns):
    """True when every one of ``columns`` is exactly the text ``NULL``."""
    return reduce(lambda a, b: a & b, [is_null_text(c) for c in columns])


def empty_condition(columns):
    """True when every one of ``columns`` is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])


def default_test_columns(df: DataFrame, n: int, skip=("index",)):
    """The first ``n`` columns of ``df``, ignoring a leaked row label."""
    cols = [c for c in df.columns if c not in skip]
    if len(cols) < n:
        raise ValueError(f"row test needs at least {n} columns besides {list(skip)}, got {cols}")
    return cols[:n]


def filter_scrambled_rows(df: DataFrame, columns=None, pattern: str = SCRAMBLED_PATTERN) -> DataFrame:
    """Drop rows whose test columns (default: first four, skipping ``index``) are all scrambled codes."""
    columns = columns or default_test_columns(df, 4)
    return df.filter(~scrambled_condition(columns, pattern))


def filter_null_text_rows(df: DataFrame, columns=None) -> DataFrame:
    """Drop rows whose test columns (default: first two, skipping ``index``) are all the text ``NULL``."""
    columns = columns or default_test_columns(df, 2)
    return df.filter(~null_text_condition(columns))


def filter_empty_rows(df: DataFrame, columns=None) -> DataFrame:
    """Drop rows where every (listed) column is NULL."""
    return df.na.drop(how="all", subset=columns)


def column_fill_counts(df: DataFrame, columns=None) -> DataFrame:
    """One aggregate pass: a one-row table of non-NULL counts per column plus ``__rows``."""
    columns = columns or df.columns
    return df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in columns])


def sparse_columns(df: DataFrame, min_non_null: int, columns=None) -> list[str]:
    """Names of the (listed) columns holding fewer than ``min_non_null`` values."""
    columns = list(columns if columns is not None else df.columns)
    if not columns:
        return []
    counts = column_fill_counts(df, columns).first().asDict()
    return [c for c in columns if counts[c] < min_non_null]


def drop_sparse_columns(df: DataFrame, min_non_null: int = 1, protect=()) -> DataFrame:
    """Drop columns with fewer than ``min_non_null`` values, never those in ``protect``.

    Only unprotected columns are profiled, so the pass reads just those columns.
    """
    candidates = [c for c in df.columns if c not in set(protect)]
    return df.drop(*sparse_columns(df, min_non_null, candidates))


def split_merged_column(df: DataFrame, merged: str, into: tuple[str, str], sep: str = " ") -> DataFrame:
    """Where ``merged`` holds a value, split it at the first ``sep`` and overwrite both targets.

    The merged column is dropped. Without that column the table is returned unchanged.
    """
    if merged not in df.columns:
        return df
    has = F.col(merged).isNotNull()
    parts = F.split(F.col(merged), sep, 2)
    first, second = into
    return (df.withColumns({
        first: F.when(has, F.get(parts, 0)).otherwise(F.col(first)),
        second: F.when(has, F.get(parts, 1)).otherwise(F.col(second)),
    }).drop(merged))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates and NULL-filling absent columns."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
