"""Tables saved and read by name, in one lasting folder that later runs find.

Every save writes a new folder and is then recorded as a replacement or an addition. A table
is its last replacement with the additions after it, so a stop while saving leaves the table
as it was, and earlier versions stay readable until their retention ends.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root
from .commits import commit, committed, file_system

WRITTEN_HERE: set[str] = set()  # folders that this process has written, and so may remove
MODES = ("replace", "append", "fail")


def tables_root(spark: SparkSession, root: str | None = None) -> str:
    """``root``, or the folder for named tables below the session's shared checkpoint folder."""
    return (root or f"{checkpoint_root(spark)}/storeledger/tables").rstrip("/")


def save_table(df: DataFrame, name: str, if_exists: str = "replace", root: str | None = None,
               check=None, at: dt.datetime | None = None) -> DataFrame:
    """Save ``df`` as table ``name`` and return the table.

    ``if_exists`` is ``replace``, ``append`` (the columns must agree) or ``fail``. ``check`` gets
    the written rows; if it raises an error, the table stays as it was. ``at`` is the time of the
    save in UTC (default: now); it can't lie before that of the last one.
    """
    if if_exists not in MODES:
        raise ValueError(f"if_exists must be one of {MODES}")
    if not re.fullmatch(r"\w+", name):
        raise ValueError(f"{name!r} is no table name: use letters, digits and underscores")
    spark = df.sparkSession
    table = f"{tables_root(spark, root)}/{name}"
    saves = _saves(spark, table)
    at = at or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    if saves and saves[-1][3] > at:
        raise ValueError(f"table {name} has been saved at a later time already")
    if saves and if_exists == "fail":
        raise FileExistsError(f"table {name} exists already")
    if saves and if_exists == "append":
        there = [(f.name, f.dataType) for f in read_table(spark, name, root).schema]
        if there != [(f.name, f.dataType) for f in df.schema]:
            raise ValueError(f"table {name} has other columns than the rows to append")
    folder = uuid.uuid4().hex
    WRITTEN_HERE.add(f"{table}/{folder}")
    df.write.parquet(f"{table}/{folder}")
    if check:
        check(spark.read.parquet(f"{table}/{folder}"))
    number = int(saves[-1][0]) + 1 if saves else 0
    commit(spark, table, f"{number:012d}-{'append' if if_exists == 'append' else 'replace'}-{folder}-{at:{TIME}}")
    return read_table(spark, name, root)


TIME = "%Y%m%dT%H%M%S%f"


def _saves(spark: SparkSession, table: str) -> list[tuple[str, str, str, dt.datetime]]:
    """``(number, mode, folder, time)`` of every save; saves recorded without a time count as the oldest."""
    return [(*parts[:3], dt.datetime.strptime(parts[3], TIME) if len(parts) > 3 else dt.datetime.min)
            for parts in (name.split("-") for name in committed(spark, table))]


def _removed(spark: SparkSession, table: str) -> int:
    """The number of saves at the start of the table's history that have been given up."""
    return max((int(name) for name in committed(spark, f"{table}/_removed")), default=0)


def read_table(spark: SparkSession, name: str, root: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Table ``name`` as last saved, or as it stood at the time ``as_of`` (UTC)."""
    table = f"{tables_root(spark, root)}/{name}"
    saves = _saves(spark, table)
    if not saves:
        raise FileNotFoundError(f"no table {name} has been saved")
    first_kept = _removed(spark, table)
    past = [s for s in saves if as_of is None or s[3] <= as_of]
    first = max([i for i, s in enumerate(past) if s[1] == "replace"], default=0)
    if not past or first < first_kept:
        raise LookupError(f"table {name} can be read as of {saves[first_kept][3]} or later")
    return spark.read.parquet(*[f"{table}/{folder}" for _, _, folder, _ in past[first:]])


def remove_old_versions(spark: SparkSession, name: str, keep_days: int, now: dt.datetime | None = None,
                        root: str | None = None) -> list[str]:
    """Give up versions of table ``name`` that were replaced more than ``keep_days`` days before ``now``.

    They can't be read from then on. Folders written by this process are deleted; those of
    earlier runs are returned, for the owner of the storage to delete. Readers of other versions
    are not disturbed.
    """
    table = f"{tables_root(spark, root)}/{name}"
    saves, before = _saves(spark, table), (now or dt.datetime.now(dt.UTC).replace(tzinfo=None)) - dt.timedelta(days=keep_days)
    first_kept = max([i for i, s in enumerate(saves) if s[1] == "replace" and s[3] < before], default=0)
    if first_kept > _removed(spark, table):
        commit(spark, f"{table}/_removed", f"{first_kept:012d}")  # unreadable first, so no reader meets half a version
    left = []
    for _, _, folder, _ in saves[:first_kept]:
        fs, place = file_system(spark, f"{table}/{folder}")
        if f"{table}/{folder}" in WRITTEN_HERE:
            fs.delete(place, True)
            WRITTEN_HERE.discard(f"{table}/{folder}")
        elif fs.exists(place):
            left.append(f"{table}/{folder}")
    return left
