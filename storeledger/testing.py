"""Helpers to compare a job's result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame

RAW_TABLES = ["raw_orders", "raw_date_times", "raw_users", "raw_cards", "raw_products", "store_responses",
              "card_payments"]


def duckdb_rows(sql: str, base_dir: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``base_dir`` registered as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    """A comparable, hashable form of one value (numbers to 9 significant digits)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(value, dt.timedelta):
        return round(value / dt.timedelta(microseconds=1))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset(rows) -> list[tuple]:
    norm = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(norm, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def compare(spark_df: DataFrame, sql: str, base_dir: str, interval_tolerance_us: int = 1) -> list[str]:
    """Differences between the job's rows and the reference rows (empty when they agree).

    Rows are compared as multisets; interval values may differ by one microsecond
    (either neighbour of an exact value between two microseconds is accepted).
    """
    problems = []
    cols, expected = duckdb_rows(sql, base_dir)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
    got = multiset(spark_rows(spark_df))
    want = multiset(expected)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    mismatches = 0
    for a, b in zip(got, want):
        if a == b:
            continue
        close = len(a) == len(b) and all(
            x == y or (isinstance(x, int) and isinstance(y, int) and abs(x - y) <= interval_tolerance_us)
            for x, y in zip(a, b))
        if not close:
            mismatches += 1
            if mismatches <= 5:
                problems.append(f"row differs: {a} vs {b}")
    if mismatches:
        problems.append(f"{mismatches} differing rows")
    return problems
