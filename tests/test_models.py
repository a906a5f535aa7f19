"""Models on small made-up stars where the right answer is known."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from storeledger.plans import models
from storeledger.plans.customer_return import predict_customer_return
from storeledger.plans.star import Star
from storeledger.schemas import (DIM_CARD_DETAILS, DIM_DATE_TIMES, DIM_PRODUCTS, DIM_STORE_DETAILS, DIM_USERS,
                                 ORDERS_TABLE)


def star_of(spark, orders=(), dates=(), products=(), stores=()):
    return Star(orders_table=spark.createDataFrame(list(orders), ORDERS_TABLE),
                dim_date_times=spark.createDataFrame(list(dates), DIM_DATE_TIMES),
                dim_users=spark.createDataFrame([], DIM_USERS),
                dim_card_details=spark.createDataFrame([], DIM_CARD_DETAILS),
                dim_store_details=spark.createDataFrame(list(stores), DIM_STORE_DETAILS),
                dim_products=spark.createDataFrame(list(products), DIM_PRODUCTS))


def test_clusters_separate_distant_regions(spark):
    rng = random.Random(1)
    centres = [(51.5, -0.1), (52.5, 13.4), (40.7, -74.0)]
    stores = []
    for c, (lat, lon) in enumerate(centres):
        for i in range(15):
            stores.append(("addr", lon + rng.uniform(-0.5, 0.5), "town", f"S{c}-{i}", 10, None, "Local",
                           lat + rng.uniform(-0.5, 0.5), "GB", "Europe"))
    stores.append(("N/A", None, None, "WEB-1", 100, None, "Web Portal", None, "GB", "Europe"))
    out = models.cluster_store_locations(star_of(spark, stores=stores), k=3).collect()
    assert len(out) == 45
    by_region = {}
    for r in out:
        by_region.setdefault(r.store_code.split("-")[0], set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_region.values()) and len({min(c) for c in by_region.values()}) == 3
    assert max(r.distance_km for r in out) < 100


def test_forecast_recovers_trend_and_season(spark):
    orders, dates = [], []
    season = [5, 1, 2, 3, 4, 6, 8, 7, 5, 3, 2, 9]
    for i in range(36):
        year, month = 2018 + i // 12, i % 12 + 1
        units = 10 + i + season[month - 1]
        uid = f"00000000-0000-0000-0000-{i:012d}"
        dates.append(("12:00:00", str(month), str(year), "15", "Midday", uid, dt.datetime(year, month, 15, 12)))
        orders.append((uid, None, None, None, "P", units))
    products = [("thing", Decimal("1.00"), 1.0, "c", "1", None, None, True, "P", "Light")]
    out = models.forecast_monthly_revenue(star_of(spark, orders, dates, products), horizon=6).collect()
    future = [r for r in out if r.kind == "forecast"]
    assert [(r.year, r.month) for r in future] == [(2021, m) for m in range(1, 7)]
    for r in future:
        i = (r.year - 2018) * 12 + r.month - 1
        assert abs(r.forecast - (10 + i + season[r.month - 1])) < 1e-6


def test_forecast_joins_the_sales_only_once(spark):
    sale = "00000000-0000-0000-0000-000000000001"
    dates = [("12:00:00", str(m), "2020", "15", "Midday", sale[:-1] + str(m), dt.datetime(2020, m, 15, 12)) for m in (1, 2, 3)]
    orders = [(date[5], None, None, None, "P", 1) for date in dates]
    products = [("thing", Decimal("1.00"), 1.0, "c", "1", None, None, True, "P", "Light")]
    out = models.forecast_monthly_revenue(star_of(spark, orders, dates, products))
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_removal_score_ranks_held_out_products(spark):
    rng = random.Random(5)
    products, orders = [], []
    for i in range(400):
        removed = rng.random() < 0.3
        code = f"P{i:04d}"
        products.append((code, Decimal("9.99"), 1.0, rng.choice(["a", "b"]), "1",
                         dt.date(2015, 1, 1), None, not removed, code, "Light"))
        # Removed products sell rarely; available ones sell often (planted signal).
        for _ in range(rng.randint(0, 2) if removed else rng.randint(8, 20)):
            orders.append((None, None, None, None, code, 1))
    scored = models.predict_product_removal(star_of(spark, orders=orders, products=products))
    test = scored.filter(F.col("split") == "test").collect()
    assert len(test) > 40
    pos = [r.removal_score for r in test if not r.still_available]
    neg = [r.removal_score for r in test if r.still_available]
    pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert pairs / (len(pos) * len(neg)) > 0.9


def test_customer_return_is_learnt_from_earlier_years_only(spark, tmp_path):
    rng, cutoff, sales = random.Random(3), dt.datetime(2020, 1, 1), []
    for i in range(300):  # a third buys often, the others hardly ever
        for _ in range(30 if i % 3 == 0 else 2):
            sales.append((f"u{i}", dt.datetime(2012, 1, 1) + dt.timedelta(hours=rng.randrange(10 * 365 * 24))))
    sales += [("new", cutoff), ("edge", cutoff - dt.timedelta(seconds=1)), ("edge", dt.datetime(2021, 1, 1))]
    rows = spark.createDataFrame(sales, "user_uuid string, datetime timestamp_ntz")
    whole = predict_customer_return(rows, cutoff, str(tmp_path / "whole")).collect()
    want = {u: (sum(t < cutoff for v, t in sales if v == u),
                any(cutoff <= t < dt.datetime(2021, 1, 1) for v, t in sales if v == u)) for u, _ in sales}
    assert {r.user_uuid: (r.sales, r.returned) for r in whole} == {u: w for u, w in want.items() if w[0]}

    past = predict_customer_return(rows.filter(F.col("datetime") < F.lit("2020-01-01").cast("timestamp_ntz")),
                                   cutoff, str(tmp_path / "past")).collect()
    chance = {r.user_uuid: r.probability for r in whole}
    assert {r.user_uuid: pytest.approx(r.probability, abs=1e-6) for r in past} == chance
    assert not any(r.returned for r in past)
    found = spark.read.parquet(str(tmp_path / "whole" / "held_out_error")).first()
    assert found.customers > 30 and found.error < 0.8 * found.error_of_share
    assert PipelineModel.load(str(tmp_path / "whole" / "model")).stages


def test_customer_return_without_a_past(spark, tmp_path):
    day = dt.datetime(2020, 1, 1)
    rows = spark.createDataFrame([("a", day - dt.timedelta(days=9)), ("a", day)], "user_uuid string, datetime timestamp_ntz")
    found = predict_customer_return(rows, day, str(tmp_path / "new")).collect()
    assert [tuple(r) for r in found] == [("a", 1, True, 0.5)]
    assert predict_customer_return(rows.limit(0), day, str(tmp_path / "none")).count() == 0
