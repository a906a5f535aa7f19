"""Results do not depend on the join strategy, on skew handling, or on partitioning;
star builds publish only when valid."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from storeledger import jobs
from storeledger.plans import reports
from storeledger.plans.star import Star, build_star, is_complete_build, read_star, write_star
from storeledger.testing import multiset

from .conftest import data_dir


def rows(df):
    return multiset([tuple(r) for r in df.collect()])


@pytest.fixture
def no_broadcast(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
            "spark.sql.shuffle.partitions": "5"}
    old = {k: spark.conf.get(k, None) for k in keys}
    yield lambda: [spark.conf.set(k, v) for k, v in keys.items()]
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["sales_by_month", "sales_by_card_provider", "sale_interval_by_store",
                                  "check_foreign_key", "store_rank_in_country"])
def test_sort_merge_and_skew_split_paths_agree_with_broadcast(spark, no_broadcast, name):
    base = data_dir("sf0.001")
    expected = rows(getattr(jobs, name)(spark, base))
    no_broadcast()
    df = getattr(jobs, name)(spark, base)
    got = rows(df)
    assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
    assert got == expected


def test_hot_store_holding_a_third_of_sales(spark, no_broadcast):
    star = build_star(spark, data_dir("sf0.001"))
    fact = star.orders_table
    n = fact.count()
    hot = fact.limit(1).select("store_code").first().store_code
    # Copy the fact so that one store carries a third of all rows.
    extra = fact.limit(n // 2).withColumn("store_code", F.lit(hot))
    skewed = Star(orders_table=fact.unionByName(extra), dim_date_times=star.dim_date_times,
                  dim_users=star.dim_users, dim_card_details=star.dim_card_details,
                  dim_store_details=star.dim_store_details, dim_products=star.dim_products)
    expected = rows(reports.store_revenue_per_staff(skewed))
    no_broadcast()
    assert rows(reports.store_revenue_per_staff(skewed)) == expected


def test_results_do_not_depend_on_input_partitioning(spark):
    star = build_star(spark, data_dir("sf0.001"))
    spread = Star(**{k: v.repartition(7) for k, v in star.tables().items()})
    assert rows(reports.sales_share_by_store_type(spread)) == rows(reports.sales_share_by_store_type(star))
    assert rows(reports.sale_interval_by_year(spread)) == rows(reports.sale_interval_by_year(star))


def test_invalid_build_is_not_published_and_published_ones_are_kept(spark, tmp_path):
    star = build_star(spark, data_dir("sf0.001"))
    root = str(tmp_path)
    target = write_star(star, root, "b1")
    assert is_complete_build(spark, target)
    first = {k: rows(v) for k, v in read_star(spark, target).tables().items()}
    with pytest.raises(FileExistsError):
        write_star(star, root, "b1")
    assert {k: rows(v) for k, v in read_star(spark, target).tables().items()} == first
    tables = star.tables()
    tables["dim_users"] = tables["dim_users"].withColumn("country_code", F.lit("GBR"))
    with pytest.raises(ValueError):
        write_star(Star(**tables), root, "b2")
    assert not is_complete_build(spark, os.path.join(root, "build=b2"))


def test_conversion_failure_stops_the_build(spark, tmp_path):
    star = build_star(spark, data_dir("sf0.001"))
    tables = star.tables()
    tables["orders_table"] = tables["orders_table"].withColumn(
        "product_quantity", F.raise_error(F.lit("orders_table.product_quantity: out of smallint range")))
    with pytest.raises(PySparkException):
        write_star(Star(**tables), str(tmp_path), "b3")
    assert not is_complete_build(spark, os.path.join(str(tmp_path), "build=b3"))


def test_answers_are_written_from_one_published_build(spark, tmp_path):
    base = data_dir("sf0.001")
    out = str(tmp_path / "answers")
    index = {r.report: r for r in jobs.answer_business_questions(spark, base, out).collect()}
    assert sorted(index) == sorted(reports.BUSINESS_QUESTIONS)
    assert is_complete_build(spark, os.path.join(out, "build=current"))
    star = build_star(spark, base)
    for name, fn in reports.BUSINESS_QUESTIONS.items():
        written = spark.read.parquet(index[name].path)
        assert rows(written) == rows(fn(star)) and index[name].rows == written.count()
    marker = os.path.join(out, "build=current", "_BUILD_OK")
    stamp = os.path.getmtime(marker)
    jobs.answer_business_questions(spark, base, out)
    assert os.path.getmtime(marker) == stamp
