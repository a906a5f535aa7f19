"""Fetch one record per store over several runs, asking only for the stores still missing.

Stores are asked in rounds. The answers of a round are written and recorded before the next
begins, so a fetch that is stopped, or fails, keeps them and the next run goes on from there.
The stored answers are the only state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .commits import commit, committed
from .rest import ANSWER_SCHEMA
from .store_api import OK

NAMED = 20  # stores named in an error text


def fetched_records(spark: SparkSession, root: str) -> DataFrame:
    """``(store_index, requests, fetched_at, body)`` of the stores that have answered 200 so far.

    ``requests`` counts all requests made for the store, in every run.
    """
    folders = [f"{root}/{name}" for name in committed(spark, root)]
    answers = (spark.read.schema(ANSWER_SCHEMA).parquet(*folders) if folders
               else spark.createDataFrame([], ANSWER_SCHEMA))
    record = F.max_by(F.when(F.col("status") == OK, F.struct("fetched_at", "body")),
                      F.when(F.col("status") == OK, F.col("fetched_at")))
    return (answers.groupBy("store_index").agg(F.sum("requests").alias("requests"), record.alias("record"))
            .filter("record is not null").select("store_index", "requests", "record.*"))


def fetch_stores(stores: DataFrame, ask: Callable[[DataFrame], DataFrame], root: str, rounds: int = 16,
                 stop_at: float = 1.0) -> DataFrame:
    """Ask for every ``store_index`` of ``stores`` without a record under ``root``; return all records.

    ``ask`` gets the stores of a round and returns one row of ``ANSWER_SCHEMA`` for each: the
    requests it made and the last response. ``rest.web_api`` makes one for the web API. Of a
    round that breaks off nothing is kept. With ``stop_at`` below 1 the fetch ends after the
    round in which that share of the stores is reached. Otherwise stores that still have no
    record at the end stop the job with their numbers, and the next run asks them again.
    """
    spark = stores.sparkSession
    wanted = stores.select(F.col("store_index").cast("long")).dropna().distinct()
    total = wanted.count()
    for part in range(rounds):
        fetched = fetched_records(spark, root)
        if wanted.join(fetched, "store_index", "left_semi").count() >= stop_at * total:
            break
        missing = (wanted.filter(F.pmod(F.xxhash64("store_index"), F.lit(rounds)) == part)
                   .join(fetched, "store_index", "left_anti"))
        name = uuid.uuid4().hex
        ask(missing).write.parquet(f"{root}/{name}")
        commit(spark, root, name)
    records = fetched_records(spark, root)
    if stop_at >= 1:
        left = wanted.join(records, "store_index", "left_anti").orderBy("store_index").limit(NAMED + 1).collect()
        if left:
            raise LookupError("no successful response for store " + ", ".join(str(r.store_index) for r in left[:NAMED])
                              + (" and others" if len(left) > NAMED else ""))
    return records
