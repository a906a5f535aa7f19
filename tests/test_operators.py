"""Table operators checked against brute-force versions on small built inputs."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storeledger.operators import quality
from storeledger.operators.graph import connected_components
from storeledger.operators.rows import (drop_sparse_columns, filter_null_text_rows, filter_scrambled_rows,
                                        split_merged_column, union_by_name)
from storeledger.operators.sequence import gaps_to_next, mean_gap
from storeledger.operators.sketches import heavy_hitters


def brute_force_gaps(events):
    by_group = {}
    for g, t in events:
        if t is not None:
            by_group.setdefault(g, []).append(t)
    out = Counter()
    for g, times in by_group.items():
        times.sort()
        for i, t in enumerate(times):
            out[(g, t, None if i == len(times) - 1 else (times[i + 1] - t))] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_gaps_to_next_matches_sorting_with_ties_and_a_hot_instant(spark, seed):
    rng = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    events = [(rng.choice(["2019", "2020", "2021"]), base + dt.timedelta(seconds=rng.randrange(5000)))
              for _ in range(3000)]
    hot = base + dt.timedelta(seconds=777)
    events += [("2020", hot)] * 2500 + [("2021", None)] * 5 + [("2022", base)]
    df = spark.createDataFrame(events, "g string, t timestamp_ntz")
    got = Counter((r.g, r.t, r.next_gap) for r in gaps_to_next(df, ["g"], "t", chunk=300).collect())
    untimed = Counter((g, t, None) for g, t in events if t is None)  # they stay, without a gap
    assert got == brute_force_gaps(events) + untimed


def test_mean_gap_equals_mean_of_consecutive_gaps(spark):
    times = [dt.datetime(2020, 1, 1, 0, 0), dt.datetime(2020, 1, 1, 0, 0), dt.datetime(2020, 1, 1, 1, 0)]
    df = spark.createDataFrame([("a", t) for t in times] + [("b", times[0]), ("c", None)], "k string, t timestamp_ntz")
    got = {r.k: r.m for r in df.groupBy("k").agg(mean_gap("t").alias("m")).collect()}
    assert got == {"a": dt.timedelta(minutes=30), "b": None, "c": None}


def test_heavy_hitters_bounds_on_skewed_counts(spark):
    rng = random.Random(7)
    items = ["hot"] * 20000 + [f"p{i}" for i in range(3000) for _ in range(rng.choice([1, 2, 40, 90]))]
    items += [None] * 500
    rng.shuffle(items)
    support = 0.002
    df = spark.createDataFrame([(x,) for x in items], "code string").repartition(6)
    got = {r.code: r.estimated_count for r in heavy_hitters(df, "code", support).collect()}
    n = len(items)
    exact = Counter(x for x in items if x is not None)
    for code, count in exact.items():
        if count >= support * n:
            assert code in got
        if count < support * n / 2:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= support * n / 10


def union_find_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_link = {}
    for node, link in links:
        by_link.setdefault(link, []).append(node)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"u{i:03d}" for i in range(300)]
    links = [(rng.choice(nodes), f"l{rng.randrange(250)}") for _ in range(260)]
    links += [(f"u{i:03d}", "chain" + str(i // 2)) for i in range(100, 140)]
    links += [(f"u{i:03d}", "chain" + str((i + 1) // 2)) for i in range(100, 140)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links, "node string, link string"), "node", "link")
    assert {r.node: r.component for r in got.collect()} == union_find_components(nodes, links)


def test_row_filters_and_column_profile(spark):
    df = spark.createDataFrame([
        (1, "AB12CD34EF", "0123456789", "ZZZZZZZZZZ", "AAAAAAAAAA", None),
        (2, "AB12CD34EF", "0123456789", "ZZZZZZZZZZ", "aaaaaaaaaa", None),
        (3, "NULL", "NULL", "x", "y", None),
        (4, "NULL", None, "x", "y", "v"),
        (5, None, None, None, None, None),
    ], "index long, a string, b string, c string, d string, e string")
    kept = filter_null_text_rows(filter_scrambled_rows(df))
    assert sorted(r["index"] for r in kept.collect()) == [2, 4, 5]
    assert drop_sparse_columns(df, 2, protect=["a"]).columns == ["index", "a", "b", "c", "d"]
    merged = spark.createDataFrame([("1", "2", "3 04/25"), ("5", "6", None), ("7", "8", "9")], "x string, y string, m string")
    assert [tuple(r) for r in split_merged_column(merged, "m", ("x", "y")).collect()] == [
        ("3", "04/25"), ("5", "6"), ("9", None)]
    stacked = union_by_name(spark.createDataFrame([("1",)], "a string"), spark.createDataFrame([("2", "3")], "b string, a string"))
    assert sorted(tuple(r) for r in stacked.collect()) == [("1", None), ("3", "2")]


def test_key_checks(spark):
    dim = spark.createDataFrame([("k1",), ("k1",), ("k2",), (None,)], "key string")
    fact = spark.createDataFrame([("k1",), ("k3",), ("k3",), (None,)], "key string")
    pk = quality.check_primary_key({"d": dim}, {"d": "key"}).collect()
    assert sorted((r.key_value, r.row_count) for r in pk if r.key_value) == [("k1", 2)]
    assert [r.row_count for r in pk if r.key_value is None] == [1]
    fk = quality.check_foreign_key({"f": fact, "d": dim}, "f", {"key": "d"}).collect()
    assert [(r.key_value, r.fact_rows) for r in fk] == [("k3", 2)]
    bounds = quality.check_max_length_counts(
        {"d": spark.createDataFrame([("ab",), ("ab  ",), ("abc",), ("üü",), (None,)], "c string")}, [("d", "c", 2)])
    assert bounds.first().too_long == 1


def test_failure_counts_single_pass(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,)], "v string")
    out = quality.failure_counts(df, "t", {"v": F.col("v").isNotNull() & F.col("v").try_cast("int").isNull()})
    assert [tuple(r) for r in out.collect()] == [("t", "v", 1)]


def test_pairs_within_radius_match_all_pairs_near_poles_and_date_line(spark):
    import math
    from storeledger.operators.spatial import pairs_within
    rng = random.Random(9)
    pts = []
    for i in range(400):
        region = rng.choice([(51.5, -0.1), (89.7, 40.0), (-12.0, 179.95), (-12.0, -179.95), (0.0, 0.0)])
        pts.append((f"p{i:03d}", region[0] + rng.uniform(-0.3, 0.3),
                    ((region[1] + rng.uniform(-0.3, 0.3) + 180) % 360) - 180))
    radius = 20.0

    def dist(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))
    expected = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and dist(a, b) <= radius}
    df = spark.createDataFrame(pts, "k string, lat double, lon double")
    got = {(r.key_a, r.key_b) for r in pairs_within(df, "k", "lat", "lon", radius).collect()}
    assert got == expected and len(expected) > 100
