"""Records of finished writes: one small file per write in the table's ``_committed`` folder.

A write goes to a folder of its own and is recorded when all its rows are there; readers
use only recorded folders. One listing of the records tells what a table holds, however many
writes there were.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as its object."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def commit(spark: SparkSession, root: str, name: str) -> None:
    """Record that the write called ``name`` is complete."""
    fs, place = file_system(spark, f"{root}/_committed/{name}")
    fs.create(place, True).close()


def is_committed(spark: SparkSession, root: str, name: str) -> bool:
    fs, place = file_system(spark, f"{root}/_committed/{name}")
    return fs.exists(place)


def committed(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete writes under ``root``, in order."""
    fs, place = file_system(spark, f"{root}/_committed")
    return sorted(s.getPath().getName() for s in fs.listStatus(place)) if fs.exists(place) else []
