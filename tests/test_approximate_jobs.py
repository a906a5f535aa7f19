"""Jobs without exact SQL, checked against exact or brute-force answers on the sample tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from storeledger import jobs
from storeledger.operators.sketches import heavy_hitters
from storeledger.plans.star import build_star, enrich_sales

from .conftest import data_dir
from .test_operators import union_find_components


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_distinct_customers_within_five_percent(spark, base):
    approx = {(r.year, r.month): r.customers for r in jobs.approx_distinct_customers_by_month(spark, base).collect()}
    wide = enrich_sales(build_star(spark, base)).filter(F.col("datetime").isNotNull() & F.col("user_uuid").isNotNull())
    exact = {(r.y, r.m): r.n for r in wide.groupBy(F.year("datetime").alias("y"), F.month("datetime").alias("m"))
             .agg(F.count_distinct("user_uuid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_group_values_near_the_target_rank(spark, base):
    out = {r.store_type: r for r in jobs.approx_sale_value_quantiles(spark, base).collect()}
    wide = enrich_sales(build_star(spark, base)).filter(F.col("revenue").isNotNull())
    groups = {}
    for r in wide.select("store_type", F.col("revenue").cast("double").alias("v")).collect():
        groups.setdefault(r.store_type, []).append(r.v)
    assert out.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert out[key].sales == n
        for q, got in ((0.5, out[key].p50), (0.9, out[key].p90), (0.99, out[key].p99)):
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_products_meet_their_bounds(spark, base):
    support = 0.002
    got = {r.product_code: r.estimated_sales for r in jobs.approx_top_products(spark, base).collect()}
    fact = build_star(spark, base).orders_table
    n = fact.count()
    exact = Counter({r.product_code: r["count"] for r in fact.groupBy("product_code").count().collect()
                     if r.product_code is not None})
    for code, count in exact.items():
        if count >= support * n:
            assert code in got
        if count < support * n / 2:
            assert code not in got
    assert all(abs(est - exact[code]) <= support * n / 10 for code, est in got.items())


def test_duplicate_customer_groups_match_union_find(spark):
    small = data_dir("sf0.001")
    users = build_star(spark, small).dim_users.filter(F.col("user_uuid").isNotNull()).collect()
    links = []
    for u in users:
        if u.email_address and u.email_address.strip().lower():
            links.append((u.user_uuid, "e:" + u.email_address.strip().lower()))
        phone = "".join(ch for ch in (u.phone_number or "") if ch.isdigit() or ch == "+")
        if phone:
            links.append((u.user_uuid, "p:" + phone))
    nodes = sorted({u.user_uuid for u in users})
    expected = union_find_components(nodes, links)
    got = {r.user_uuid: (r.cluster_id, r.cluster_size) for r in jobs.resolve_duplicate_customers(spark, small).collect()}
    sizes = Counter(expected.values())
    assert got == {u: (c, sizes[c]) for u, c in expected.items()}


def test_late_order_rows_match_block_quartile_fences(spark):
    import datetime as dt
    import os

    import numpy as np
    import pyarrow.parquet as pq

    from storeledger.plans.analytics import late_order_rows
    from storeledger.sources.raw import read_raw
    small = data_dir("sf0.01")
    star = build_star(spark, small)
    raw = read_raw(spark, small, "raw_orders")
    got = Counter((r.level_0, r.date_uuid) for r in late_order_rows(raw, star.dim_date_times, 1000).collect())
    times = {r.date_uuid: r.datetime for r in star.dim_date_times.collect() if r.datetime is not None}
    blocks = {}
    for r in pq.read_table(os.path.join(small, "raw_orders.parquet"), columns=["level_0", "date_uuid"]).to_pylist():
        uuid = r["date_uuid"].lower()
        if uuid in times:
            seconds = (times[uuid] - dt.datetime(1970, 1, 1)).total_seconds()
            blocks.setdefault(r["level_0"] // 1000, []).append((r["level_0"], uuid, seconds))
    expected = Counter()
    for members in blocks.values():
        q1, q3 = np.percentile([m[2] for m in members], [25, 75])
        expected.update((m[0], m[1]) for m in members if m[2] < q1 - 3 * (q3 - q1))
    assert got == expected and sum(expected.values()) > 0


def test_frequent_items_among_more_than_are_tracked(spark):
    """A quarter of a million rare items, beside some on 0.5 to 3 times the wanted share of rows."""
    shares = {f"p{i}": 300 * i for i in range(1, 12)}
    common = [(code,) for code, rows in shares.items() for _ in range(rows)]
    rows = (spark.range(250_000).selectExpr("concat('rare ', id) code")
            .union(spark.createDataFrame(common, "code string")).orderBy(F.xxhash64("code", F.rand(1))))
    n, support = 250_000 + len(common), 0.004
    found = {r.code: r.estimated_count for r in heavy_hitters(rows, "code", support).collect()}
    assert {c for c, k in shares.items() if k >= support * n} <= set(found)
    assert all(abs(k - shares[c]) <= support * n / 10 and shares[c] >= support * n / 2 for c, k in found.items())
    for nothing in (rows.limit(0), rows.limit(3).selectExpr("string(null) code")):
        assert heavy_hitters(nothing, "code").count() == 0
