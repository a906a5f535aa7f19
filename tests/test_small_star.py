"""The nine business questions and their edge cases on a star small enough to work out by hand."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storeledger import jobs
from storeledger.operators.graph import smallest_in_component
from storeledger.operators.numbering import number_rows
from storeledger.operators.sequence import gaps_to_next
from storeledger.plans import analytics, reports
from storeledger.plans.incremental import append_batch, batch_fingerprint, read_fact_batches
from storeledger.plans.star import Star, enrich_sales
from storeledger.streaming.tables import read_keyed_table, upsert_keyed_batch

from .conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    """Five sales: one at an unknown store, one at an unknown time without a price, and one of a
    product that is listed twice."""
    at = dt.datetime
    return Star(
        orders_table=spark.createDataFrame(
            [("d1", "u1", "c1", "S1", "p1", 2), ("d2", "u1", "c1", "W", "p1", 1), ("d3", "u2", "c1", "S2", "p2", 4),
             ("d1", "u2", "c1", "S9", "p1", 1), ("d9", None, "c1", "S2", "p3", 1)],
            "date_uuid string, user_uuid string, card_number string, store_code string, product_code string, "
            "product_quantity smallint"),
        dim_date_times=spark.createDataFrame(
            [("d1", "1", "2020", at(2020, 1, 1, 10)), ("d2", "1", "2020", at(2020, 1, 1, 12)),
             ("d3", "2", "2020", at(2020, 2, 1, 10))],
            "date_uuid string, month string, year string, datetime timestamp_ntz"),
        dim_users=spark.createDataFrame([("u1", "GB"), ("u2", "DE")], "user_uuid string, country_code string"),
        dim_card_details=spark.createDataFrame([("c1", "Maestro")], "card_number string, card_provider string"),
        dim_store_details=spark.createDataFrame(
            [("S1", "Local", "GB", "Ash", 3), ("S2", "Outlet", "DE", "Bonn", 4), ("W", "Web Portal", "GB", None, 5),
             ("X", None, None, None, 2)],
            "store_code string, store_type string, country_code string, locality string, staff_numbers smallint"),
        dim_products=spark.createDataFrame(
            [("p1", D("10.00"), "Light"), ("p2", D("2.50"), "Heavy"), ("p2", D("2.50"), "Heavy"), ("p3", None, None)],
            "product_code string, product_price decimal(12,2), weight_class string"))


EXPECTED = {
    "stores_by_country": [("GB", 2), ("DE", 1), (None, 0)],
    "stores_by_locality": [("Ash", 1), ("Bonn", 1), (None, 0)],
    "sales_by_month": [(None, None), (D("40.00"), "1"), (D("20.00"), "2")],
    "sales_by_channel": [(1, 1, "Web"), (4, 8, "Offline")],
    "sales_share_by_store_type": [("Local", D("20.00"), D("33.33")), ("Outlet", D("20.00"), D("33.33")),
                                  ("Web Portal", D("10.00"), D("16.67")), (None, D("10.00"), D("16.67"))],
    "sales_by_year_month": [(None, None, None), (D("40.00"), "2020", "1"), (D("20.00"), "2020", "2")],
    "staff_by_country": [(8, "GB"), (4, "DE"), (2, None)],
    "country_sales_by_store_type": [(D("20.00"), "Outlet", "DE")],
    "sale_interval_by_year": [(None, None), ("2020", dt.timedelta(days=10, hours=8))],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_business_questions(star, name):
    assert [tuple(r) for r in reports.BUSINESS_QUESTIONS[name](star).collect()] == EXPECTED[name]


def test_revenue_runs_up_and_grows_over_the_years(spark, star):
    """Two years and three months; one sale has no time and one no price."""
    at = dt.datetime
    times = [("d1", "11", "2019", at(2019, 11, 1)), ("d2", "1", "2020", at(2020, 1, 1)), ("d3", "2", "2020", at(2020, 2, 1))]
    changed = Star(**{**star.tables(), "dim_date_times": spark.createDataFrame(times, star.dim_date_times.schema)})
    # 2019: 2 + 1 of p1 at 10.00. 2020: 1 of p1, then 4 of p2 at 2.50, which is listed twice.
    assert {tuple(r) for r in reports.monthly_running_total(changed).collect()} == {
        (2019, 11, D("30.00"), D("30.00")), (2020, 1, D("10.00"), D("10.00")), (2020, 2, D("20.00"), D("30.00"))}
    assert {tuple(r) for r in reports.revenue_year_over_year(changed).collect()} == {
        (2019, D("30.00"), None, None), (2020, D("30.00"), D("30.00"), 0.0)}


def test_streamed_months_equal_the_report(spark):
    base = data_dir("sf0.001")
    streamed = {r.month: round(r.total_sales, 2) for r in jobs.stream_sales_by_month(spark, base).collect()}
    assert streamed == {r.month: r.total_sales for r in jobs.sales_by_month(spark, base).collect()}


def test_unread_dimensions_change_no_rows(star):
    twice = Star(**{**star.tables(), "dim_users": star.dim_users.union(star.dim_users)})
    whole = enrich_sales(twice).select("date_uuid", "store_code", "revenue")
    part = enrich_sales(twice, reads=("dim_products",)).select("date_uuid", "store_code", "revenue")
    assert part.exceptAll(whole).count() == whole.exceptAll(part).count() == 0 and part.count() == 11
    assert "datetime" not in reports.sales_by_weight_class(star)._jdf.queryExecution().optimizedPlan().toString()


def test_sales_move_with_packed_keys(spark, star):
    """No join of the wide table compares a long key as text."""
    plan = enrich_sales(star)._jdf.queryExecution().optimizedPlan()
    kinds = {}
    while plan.children().size():
        if plan.nodeName() == "Join":
            for column in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(plan.left().output()):
                kinds.setdefault(column.name(), set()).add(column.dataType().simpleString())
        plan = plan.children().head()
    assert kinds["date_uuid"] == kinds["user_uuid"] == kinds["card_number"] == {"binary"}


def test_share_is_rounded_once_and_zero_revenue_is_allowed(spark, star):
    prices = [("p1", D("12344999.90"), "x"), ("p2", D("87655000.10"), "x")]
    sales = [("d1", "u", "c", "S1", "p1", 1), ("d1", "u", "c", "S2", "p2", 1)]
    changed = {**star.tables(), "orders_table": spark.createDataFrame(sales, star.orders_table.schema),
               "dim_products": spark.createDataFrame(prices, star.dim_products.schema)}
    shares = {r.store_type: r.percentage_total for r in reports.sales_share_by_store_type(Star(**changed)).collect()}
    assert shares == {"Local": D("12.34"), "Outlet": D("87.66")}
    changed["dim_products"] = star.dim_products.withColumn("product_price", F.lit(0).cast("decimal(12,2)"))
    assert {r.percentage_total for r in reports.sales_share_by_store_type(Star(**changed)).collect()} == {None}


def test_gaps_keep_events_without_a_time(spark):
    events = spark.sql("SELECT * FROM VALUES ('a', 1), ('a', 4), ('a', NULL) AS t(g, t)")
    assert {tuple(r) for r in gaps_to_next(events, ["g"], "t").collect()} == {("a", 1, 3), ("a", 4, None), ("a", None, None)}


def test_upsert_replaces_the_null_key(spark, tmp_folder):
    schema = "month string, total int"
    upsert_keyed_batch(spark.createDataFrame([(None, 1), ("1", 5)], schema), tmp_folder, 0, ["month"])
    upsert_keyed_batch(spark.createDataFrame([(None, 3)], schema), tmp_folder, 1, ["month"])
    assert sorted(map(tuple, read_keyed_table(spark, tmp_folder, schema).collect()), key=str) == [("1", 5), (None, 3)]


def test_streams_read_a_table_of_part_files(spark, tmp_path):
    for name in ("raw_orders", "raw_date_times", "raw_products", "store_responses"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    fact = jobs.stream_orders_to_fact(spark, str(tmp_path))
    assert fact.count() == spark.read.parquet(str(tmp_path / "raw_orders.parquet")).count() > 0
    channels = jobs.stream_sales_by_channel(spark, str(tmp_path))
    assert {tuple(r) for r in channels.collect()} == {
        tuple(r) for r in jobs.sales_by_channel(spark, data_dir("sf0.001")).collect()}


def test_deliveries_are_known_by_their_rows(spark, star, tmp_path):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet")
    assert batch_fingerprint(raw) == batch_fingerprint(raw.repartition(5)) != batch_fingerprint(raw.limit(9))
    dims, root = star.tables(), str(tmp_path)
    append_batch(raw, root, "b1")  # as if stopped before the report
    assert append_batch(raw, root, "b1", dims).count() > 0
    assert read_fact_batches(spark, root).count() == raw.count()


def test_unknown_store_type_hides_no_failure(spark):
    raw = {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in
           ("raw_orders", "raw_date_times", "raw_users", "raw_cards", "raw_products", "store_responses")}
    body = '{"longitude": "abc", "store_code": "A", "latitude": "1"}'
    raw["store_responses"] = spark.createDataFrame([(1, 200, dt.datetime(2020, 1, 1), body)], raw["store_responses"].schema)
    found = analytics.conform_failures(raw).filter("column_name = 'longitude'").collect()
    assert [r["failures"] for r in found] == [1]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(10_000).select("id", (F.col("id") + 1).alias("next"))
    found = smallest_in_component(chain, "id", "next")
    assert found.count() == 10_001 and found.filter("component <> 0").count() == 0


def test_rows_are_numbered_in_order(spark):
    rows = number_rows(spark.range(0, 1000, 1, 7), "n")
    assert rows.filter("n <> id").count() == 0 and rows.count() == 1000


@pytest.mark.parametrize("pairs_per_task", [4, 4_000_000])
def test_products_bought_together_moves_baskets_and_not_pairs(spark, monkeypatch, pairs_per_task):
    monkeypatch.setattr(analytics, "PAIRS_PER_TASK", pairs_per_task, raising=False)
    sales = [(f"{'Uu'[n % 2]}{n % 13}", f"p{n * n % 17}") for n in range(150)] + [(None, "p1"), ("u1", None), ("u99", "p3")]
    found = analytics.products_bought_together(spark.createDataFrame(sales, "user_uuid string, product_code string"), 3)
    baskets = {}
    for customer, product in sales:
        if customer and product:
            baskets.setdefault(customer.lower(), set()).add(product)
    counts = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a != b)
    expected = {(a, rank, b, n) for a in {a for a, _ in counts} for rank, (n, b) in enumerate(
        sorted(((n, b) for (x, b), n in counts.items() if x == a), key=lambda row: (-row[0], row[1]))[:3], 1)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(product\w*#\d+, (also_bought|other)#", plan)
