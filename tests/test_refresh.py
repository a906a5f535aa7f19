"""Refreshed stars, running reports, stored key counts and table versions."""

import datetime as dt

import pytest

from storeledger.operators.quality import key_violation_counts
from storeledger.plans import refresh, reports, star
from storeledger.plans.loads import clean_orders
from storeledger.schemas import FOREIGN_KEYS, RAW_SOURCES
from storeledger.sources.named_tables import read_table, remove_old_versions, save_table
from storeledger.sources.raw import read_raw

from .conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return {name: read_raw(spark, data_dir("sf0.001"), name) for name in RAW_SOURCES}


def test_only_tables_of_changed_sources_are_written(spark, raw, tmp_path, monkeypatch):
    root = str(tmp_path)
    refresh.refresh_star(raw, root)
    other = {**raw, "raw_products": raw["raw_products"].filter("unnamed_0 > 9")}
    monkeypatch.setattr(refresh, "commit", lambda *_: 1 / 0)  # a stop just before the build is complete
    with pytest.raises(ZeroDivisionError):
        refresh.refresh_star(other, root)
    monkeypatch.undo()
    assert refresh.read_refreshed_star(spark, root).dim_products.count() == 60
    tables = refresh.refresh_star({n: df.repartition(3) for n, df in other.items()}, root).collect()
    assert [t.table_name for t in tables if t.rewritten] == ["dim_products"]
    assert refresh.read_refreshed_star(spark, root).dim_products.count() < 60


def test_keys_are_checked_without_a_join(spark):
    sales = [("a", "x"), ("a", None), ("c", "y"), ("c", "y"), (None, "z")]
    tables = {"orders_table": spark.createDataFrame([(a, a, a, b, b) for a, b in sales], ", ".join(
        f"{key} string" for key in FOREIGN_KEYS))}
    for key, table in FOREIGN_KEYS.items():
        tables[table] = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("x",)], f"{key} string")
    counts = key_violation_counts(tables)
    assert "Join" not in counts._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.table_name, r.check_name, r.key_column): r.violations for r in counts.collect()}
    expected = {(table, "primary_key", key): 3 for key, table in FOREIGN_KEYS.items()}
    orphans = dict(zip(FOREIGN_KEYS, (2, 2, 2, 3, 3), strict=True))
    assert found == expected | {("orders_table", "foreign_key", key): n for key, n in orphans.items()}


def test_a_value_moved_to_another_column_is_a_change(spark):
    one, two = (spark.createDataFrame([row], "a string, b string") for row in (("x", None), (None, "x")))
    assert refresh.content_fingerprint(one) != refresh.content_fingerprint(two)


def test_reports_over_a_stored_star_start_no_job_while_planned(spark, tmp_path):
    built = star.build_star(spark, data_dir("sf0.001"))
    twice = star.Star(**{**built.tables(), "dim_users": built.dim_users.union(built.dim_users.limit(50))})
    stored = star.read_star(spark, star.write_star(twice, str(tmp_path), "one"))
    spark.sparkContext.setJobGroup("planning", "reports being planned")
    planned = [reports.sales_by_weight_class(stored), reports.sales_by_category(stored)]
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setJobGroup("results", "")
    for found, report in zip(planned, (reports.sales_by_weight_class, reports.sales_by_category), strict=True):
        assert sorted(map(str, found.collect())) == sorted(map(str, report(twice).collect()))


def test_versions_are_readable_until_their_retention_ends(spark, tmp_path):
    root, day = str(tmp_path), [dt.datetime(2023, 1, d) for d in range(1, 8)]
    for i in range(5):
        save_table(spark.range(i, i + 1), "t", "append" if i == 1 else "replace", root, at=day[i])
    assert [r.id for r in read_table(spark, "t", root, as_of=day[1]).orderBy("id").collect()] == [0, 1]
    assert remove_old_versions(spark, "t", 1, day[4], root) == []
    with pytest.raises(LookupError, match="table t .* 2023-01-03"):
        read_table(spark, "t", root, as_of=day[1])
    assert read_table(spark, "t", root, as_of=day[2]).first().id == 2  # replaced on the fourth, just a day before
    assert read_table(spark, "t", root).first().id == 4
    assert len([p for p in (tmp_path / "t").iterdir() if not p.name.startswith("_")]) == 3
    with pytest.raises(ValueError, match="later time"):
        save_table(spark.range(1), "t", root=root, at=day[0])
