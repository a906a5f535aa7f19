"""Store records from the paged store API.

The API serves one JSON record per store number ``0 .. n-1``. A fetch produces a
response log (``store_index``, ``status``, ``fetched_at``, ``body``); retries and
re-fetches add rows. ``latest_successful`` resolves the log into one record per
store: the body of its latest status-200 response. The fetch itself runs on the
executors through the ``store_api`` Python data source in ``sources.rest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import STORE_RECORD, STORE_RECORD_FIELDS

OK = 200


def latest_successful(log: DataFrame, fail_on_missing: bool = True) -> DataFrame:
    """One row per ``store_index``: ``fetched_at`` and ``body`` of its latest 200 response.

    A store whose every response failed stops the job (or, with
    ``fail_on_missing=False``, is left out). One aggregate pass with map-side
    combine: a store with very many responses does not concentrate work.
    """
    ok = F.col("status") == OK
    latest = log.groupBy("store_index").agg(
        F.max_by(F.when(ok, F.col("body")), F.when(ok, F.col("fetched_at"))).alias("body"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("fetched_at"),
    )
    if fail_on_missing:
        body = F.when(F.col("fetched_at").isNull(),
                      F.raise_error(F.lit("a store number has no successful (200) response")))\
            .otherwise(F.col("body"))
        return latest.select("store_index", "fetched_at", body.alias("body"))
    return latest.filter(F.col("fetched_at").isNotNull()).select("store_index", "fetched_at", "body")


def parse_store_records(records: DataFrame, body: str = "body") -> DataFrame:
    """Decode each JSON body with the declared record schema; every field as text.

    JSON strings are unescaped; numbers keep their text; JSON null or an absent
    field gives NULL.
    """
    parsed = records.withColumn("__rec", F.from_json(F.col(body), STORE_RECORD))
    keep = [c for c in records.columns if c != body]
    return parsed.select(*keep, *[F.col("__rec")[f].alias(f) for f in STORE_RECORD_FIELDS])


def store_record_table(log: DataFrame) -> DataFrame:
    """The text table of store records: one row per store number, fields as text."""
    return parse_store_records(latest_successful(log)).drop("fetched_at")
