"""Streams over deliveries split into files: restarts and replays give exact results."""

import os

import pytest
from pyspark.sql import functions as F

from storeledger.plans import loads, reports
from storeledger.plans.incremental import append_batch, read_fact_batches
from storeledger.plans.star import build_star
from storeledger.schemas import RAW_ORDERS, STORE_RESPONSES
from storeledger.sources.raw import read_raw
from storeledger.streaming import orders as st
from storeledger.streaming.sale_times import read_sales, sales_with_times

from .conftest import data_dir


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` delivery folders and return their paths."""
    df = df.withColumn("_part", (F.abs(F.xxhash64(*df.columns)) % parts).cast("int"))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"delivery-{p}")
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_into(src, dst):
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src, name), os.path.join(dst, os.path.basename(src) + "-" + name))


@pytest.fixture(scope="module")
def star(spark):
    return build_star(spark, data_dir("sf0.001"))


def test_fact_stream_survives_restart_without_loss_or_double_count(spark, tmp_path, star):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_orders")
    parts = split_into_files(raw, str(tmp_path / "staging"), 4)
    inbox, fact, ckpt = str(tmp_path / "inbox"), str(tmp_path / "fact"), str(tmp_path / "ckpt")
    for p in parts[:2]:
        move_into(p, inbox)
    st.orders_to_fact(st.read_stream(spark, inbox, RAW_ORDERS, max_files_per_trigger=1), fact, ckpt)
    first = st.read_fact(spark, fact).count()
    for p in parts[2:]:
        move_into(p, inbox)
    st.orders_to_fact(st.read_stream(spark, inbox, RAW_ORDERS, max_files_per_trigger=1), fact, ckpt)
    st.orders_to_fact(st.read_stream(spark, inbox, RAW_ORDERS), fact, ckpt)
    got = st.read_fact(spark, fact)
    expected = loads.clean_orders(raw)
    assert 0 < first < raw.count()
    assert got.count() == raw.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_monthly_stream_equals_batch_report_after_restart(spark, tmp_path, star):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_orders")
    parts = split_into_files(raw, str(tmp_path / "staging"), 3)
    inbox, out, ckpt = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    dates = star.dim_date_times
    move_into(parts[0], inbox)
    st.sales_by_month(st.read_stream(spark, inbox, RAW_ORDERS), dates, star.dim_products, out, ckpt)
    for p in parts[1:]:
        move_into(p, inbox)
    st.sales_by_month(st.read_stream(spark, inbox, RAW_ORDERS, max_files_per_trigger=1), dates,
                      star.dim_products, out, ckpt)
    got = {r.month: r.total_sales for r in st.read_result(spark, out, st.MONTHLY_SCHEMA).collect()}
    batch = reports.sales_by_year_month(star).groupBy("month").agg(F.sum("total_sales").alias("t")).collect()
    assert got == {r.month: r.t for r in batch}


def test_store_record_stream_keeps_latest_success(spark, tmp_path):
    log = read_raw(spark, data_dir("sf0.001"), "store_responses")
    parts = split_into_files(log, str(tmp_path / "staging"), 3)
    inbox, out, ckpt = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for p in reversed(parts):
        move_into(p, inbox)
        st.latest_store_records(st.read_stream(spark, inbox, STORE_RESPONSES), out, ckpt)
    got = {r.store_index: (r.fetched_at, r.body) for r in st.read_result(spark, out, st.STORE_RECORD_SCHEMA).collect()}
    from storeledger.sources.store_api import latest_successful
    want = {r.store_index: (r.fetched_at, r.body) for r in latest_successful(log).collect()}
    assert got == want


def test_append_batch_applies_once_and_rewrites_interrupted_batches(spark, tmp_path, star):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_orders")
    fact = str(tmp_path / "fact")
    report = append_batch(raw, fact, "b1", dims=star.tables())
    assert report is not None and set(report.columns) == {"key_column", "key_value", "fact_rows"}
    assert append_batch(raw, fact, "b1", dims=star.tables()) is None
    # A stop part-way leaves a batch folder without its commit marker: not visible, and rewritten.
    os.makedirs(os.path.join(fact, "batch=b2"))
    assert read_fact_batches(spark, fact).count() == raw.count()
    append_batch(raw, fact, "b2")
    assert read_fact_batches(spark, fact).count() == 2 * raw.count()


def test_daily_revenue_stream_counts_late_sales_once_across_restarts(spark, tmp_path, star):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_orders")
    parts = split_into_files(raw, str(tmp_path / "staging"), 3)
    inbox, out, ckpt = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for p in parts:
        move_into(p, inbox)
        st.daily_revenue(st.read_stream(spark, inbox, RAW_ORDERS), star.dim_date_times, star.dim_products, out, ckpt)
    # A replay of the same checkpoint adds nothing.
    st.daily_revenue(st.read_stream(spark, inbox, RAW_ORDERS), star.dim_date_times, star.dim_products, out, ckpt)
    got = {r.sale_date: (r.sales, r.total_sales) for r in st.read_result(spark, out, st.DAILY_SCHEMA).collect()}
    batch = (loads.clean_orders(raw).join(star.dim_date_times.select("date_uuid", "datetime"), "date_uuid")
             .join(star.dim_products.select("product_code", "product_price"), "product_code", "left")
             .filter(F.col("datetime").isNotNull())
             .groupBy(F.to_date("datetime").alias("d"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum((F.col("product_price") * F.col("product_quantity")).cast("decimal(18,2)"))
                  .cast("decimal(38,2)").alias("t")))
    assert got == {r.d: (r.n, r.t) for r in batch.collect()}


def test_sale_times_reach_their_orders_whichever_comes_first(spark, tmp_path):
    ids = [f"{i:08d}-0000-0000-0000-00000000000a" for i in range(4)]  # made up for the test
    inbox, out, ckpt = (str(tmp_path / n) for n in ("inbox", "out", "ckpt"))
    orders_schema, times_schema = "level_0 long, date_uuid string", ("timestamp string, month string, year string, "
                                                                     "day string, time_period string, date_uuid string")
    for name, schema in (("orders", orders_schema), ("times", times_schema)):
        spark.createDataFrame([], schema).write.parquet(f"{inbox}/{name}")

    def deliver(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{inbox}/{name}")
        sales_with_times(st.read_stream(spark, f"{inbox}/orders", orders_schema),
                         st.read_stream(spark, f"{inbox}/times", times_schema), out, ckpt)
        return {r.level_0: (r.date_uuid, r.datetime and r.datetime.hour) for r in read_sales(spark, out).collect()}

    def at(hour, sale):
        return f"{hour}:00:00", "3", "2020", "5", "Morning", sale

    first = [(1, ids[0].upper()), (1, ids[0].upper()), (2, ids[1].replace("-", "")), (3, None), (4, "no id")]
    found = deliver("orders", orders_schema, first)
    assert found == {level: (sale, None) for level, sale in first}
    found = deliver("times", times_schema, [at("09", ids[0]), at("08", ids[0]), at("11", ids[2]), at("99", ids[1])])
    assert found[1] == (ids[0].upper(), 8) and found[2][1] is None
    found = deliver("orders", orders_schema, [(5, ids[2]), (6, ids[0])])
    assert (found[5][1], found[6][1]) == (11, 8)
    found = deliver("times", times_schema, [at("07", ids[0]), at("10", ids[1])])
    assert {level: hour for level, (_, hour) in found.items()} == {1: 7, 2: 10, 3: None, 4: None, 5: 11, 6: 7}


def test_sales_with_times_hold_no_join_state(spark, tmp_path):
    times_schema = "timestamp string, month string, year string, day string, time_period string, date_uuid string"
    sale = "00000001-0000-0000-0000-00000000000a"  # made up for the test
    spark.createDataFrame([(1, sale), (2, "no id")], "level_0 long, date_uuid string").write.parquet(f"{tmp_path}/orders")
    (spark.createDataFrame([("09:00:00", "3", "2020", "5", "Morning", sale)], times_schema)
     .write.parquet(f"{tmp_path}/times"))
    query = sales_with_times(st.read_stream(spark, f"{tmp_path}/orders", "level_0 long, date_uuid string"),
                             st.read_stream(spark, f"{tmp_path}/times", times_schema), f"{tmp_path}/out", f"{tmp_path}/ckpt")
    assert query.recentProgress and not any(p.stateOperators for p in query.recentProgress)
    assert {r.level_0: r.datetime and r.datetime.hour for r in read_sales(spark, f"{tmp_path}/out").collect()} == {1: 9, 2: None}
