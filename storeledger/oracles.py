"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

The SQL files live in ``plans/sql``: ``clean_star.sql`` states the six cleaned star
tables and the wide sales table as common table expressions over the raw extracts,
and every other file is one job's result over them. Files whose text starts with a
comma add their own common table expressions first.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("storeledger.plans").joinpath("sql", name).read_text(encoding="utf-8")


def reference_sql(job: str) -> str:
    """Complete DuckDB query for ``job`` over views named after the raw extracts."""
    prelude = _read("clean_star.sql")
    body = _read(f"{job}.sql")
    # RECURSIVE lets a job's own expressions refer to themselves (graph closures).
    return f"WITH RECURSIVE {prelude}{body}" if body.lstrip().startswith(",") else f"WITH RECURSIVE {prelude}\n{body}"


def available_jobs() -> list[str]:
    files = resources.files("storeledger.plans").joinpath("sql").iterdir()
    return sorted(p.name[:-4] for p in files if p.name.endswith(".sql") and p.name != "clean_star.sql")


ORACLE_SQL: dict[str, str] = {job: reference_sql(job) for job in available_jobs()}
