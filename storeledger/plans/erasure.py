"""Erase customers from the stored tables; their sales stay and count as before.

Works on tables saved by name (``sources.named_tables``). Each table that holds personal data
is replaced by one without the customers, and its earlier versions are given up. A run that
was stopped is completed by running it again with the same customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import canonical_uuid
from ..session import scratch_path
from ..sources.commits import file_system
from ..sources.named_tables import read_table, remove_old_versions, save_table

# Where each table names the customer. Rejected rows hold their source row as JSON text.
CUSTOMER_OF = {"orders_table": canonical_uuid, "dim_users": canonical_uuid, "customer_history": canonical_uuid,
               "rejected_rows": lambda row: canonical_uuid(F.get_json_object(row, "$.user_uuid"))}
BLANKED = {"orders_table": ["user_uuid", "card_number"]}  # all other tables lose the whole row


def _marked(table: DataFrame, customer: Column, customers: DataFrame) -> DataFrame:
    """Add ``__erase``, true for rows of one of the ``customers``."""
    return (table.withColumn("__customer", customer)
            .join(customers.withColumn("__erase", F.lit(True)), "__customer", "left").drop("__customer")
            .withColumn("__erase", F.coalesce("__erase", F.lit(False))))


def _stored_list(customers: DataFrame, path: str) -> DataFrame:
    """The customers' ids, written to ``path``: the planner then knows how short the list is, sends
    it to the tables and doesn't shuffle them."""
    customers.select(canonical_uuid("user_uuid").alias("__customer")).dropna().distinct().write.parquet(path)
    return customers.sparkSession.read.parquet(path)


def erase_customers(customers: DataFrame, tables: list[str], root: str | None = None) -> tuple[DataFrame, list[str]]:
    """Erase every ``user_uuid`` of ``customers`` from the named ``tables``.

    Returns ``(table_name, erased, row_count)``, one row per table, and the folders of earlier
    versions that other processes wrote: their data is erased only when the owner of the storage
    deletes them. ``user_uuid`` is compared without regard to case and hyphens; values that are no
    UUID are left out. Tables without personal data are only counted.
    """
    spark = customers.sparkSession
    listed = scratch_path(spark, "customers-to-erase")
    wanted = _stored_list(customers, listed)
    counts, left = [], []
    try:
        for name in tables:
            erased = 0
            if name in CUSTOMER_OF:
                table = read_table(spark, name, root)
                marked = _marked(table, CUSTOMER_OF[name]("row" if name == "rejected_rows" else "user_uuid"), wanted)
                erased = marked.filter("__erase").count()
                if erased:
                    blank = {c: F.when(~F.col("__erase"), F.col(c)) for c in BLANKED.get(name, [])}
                    rest = marked.withColumns(blank) if blank else marked.filter("not __erase")
                    save_table(rest.select(*table.columns), name, root=root)
                left += remove_old_versions(spark, name, 0, root=root)
            counts.append((name, erased, read_table(spark, name, root).count()))
    finally:
        fs, place = file_system(spark, listed)
        fs.delete(place, True)
    return spark.createDataFrame(counts, "table_name string, erased long, row_count long"), left
