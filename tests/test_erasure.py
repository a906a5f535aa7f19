"""Customers erased from stored tables. All ids and names are made up for the test."""

import os

from pyspark.sql import functions as F

from storeledger.plans import erasure
from storeledger.plans.erasure import erase_customers
from storeledger.sources.named_tables import read_table, save_table

A, B, C = (f"{c * 8}-{c * 4}-{c * 4}-{c * 4}-{c * 12}" for c in "abc")


def test_erased_customers_leave_no_trace_but_their_sales(spark, tmp_path):
    root = str(tmp_path)
    tables = {
        "orders_table": ([(A, "11", 1), (A, "11", 1), (B, "22", 2), (None, "33", 3)],
                         "user_uuid string, card_number string, product_quantity int"),
        "dim_users": ([(A, "Ann"), (B, "Bob"), (None, "Cy")], "user_uuid string, first_name string"),
        "customer_history": ([(A, "old"), (A, "new"), (B, "new")], "user_uuid string, company string"),
        "dim_products": ([("P1",)], "product_code string"),
        "rejected_rows": ([("dim_users", f'{{"user_uuid": "{A.upper()}", "first_name": "Ann"}}'), ("dim_products", "{}")],
                          "table_name string, row string"),
    }
    for name, (rows, schema) in tables.items():
        save_table(spark.createDataFrame(rows, schema), name, root=root)
    leaving = spark.createDataFrame([(A.replace("-", "").upper(),), (A,), (C,), (None,), ("no id",)], "user_uuid string")
    for erased in ([2, 1, 2, 0, 1], [0] * 5):  # the second time there is nothing left to do
        counts, left = erase_customers(leaving, list(tables), root)
        assert [tuple(r) for r in counts.collect()] == list(zip(tables, erased, [4, 2, 1, 1, 1], strict=True))
        assert left == []

    def rows(name):
        return sorted(map(tuple, read_table(spark, name, root).collect()), key=str)

    assert rows("orders_table") == sorted([(None, None, 1), (None, None, 1), (B, "22", 2), (None, "33", 3)], key=str)
    assert rows("dim_users") == sorted([(B, "Bob"), (None, "Cy")], key=str)
    assert rows("customer_history") == [(B, "new")] and rows("rejected_rows") == [("dim_products", "{}")]
    files = [os.path.join(folder, f) for folder, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    stored = [r for f in files for r in spark.read.parquet(f).collect()]
    assert stored and not any(A in str(r).lower() or "Ann" in str(r) for r in stored)


def test_a_short_list_picked_from_many_customers_leaves_the_tables_in_place(spark, tmp_folder):
    every = spark.range(2_000_000).select("id", F.format_string("00000000-0000-4000-8000-%012d", "id").alias("user_uuid"))
    listed = erasure._stored_list(every.filter("id % 1000000 = 0"), f"{tmp_folder}/listed")
    marked = erasure._marked(every, F.col("user_uuid"), listed)
    assert "SortMergeJoin" not in marked._jdf.queryExecution().sparkPlan().toString()
    assert marked.filter("__erase").count() == 2


def test_no_list_of_erased_customers_is_left(spark, tmp_folder):
    one = spark.createDataFrame([("00000000-0000-4000-8000-000000000001",)], "user_uuid string")
    save_table(one, "dim_users", root=tmp_folder)
    counts, _ = erasure.erase_customers(one, ["dim_users"], tmp_folder)
    assert [tuple(r) for r in counts.collect()] == [("dim_users", 1, 0)]
    scratch = f"{spark.conf.get('spark.checkpoint.dir')}/storeledger"
    assert not [name for name in os.listdir(scratch) if name.startswith("customers-to-erase")]
