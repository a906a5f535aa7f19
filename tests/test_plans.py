"""Plan shape: native expressions only, pruned scans, pushed filters, whole fact kept."""

import pytest

from storeledger import jobs
from storeledger.plans import reports
from storeledger.plans.star import build_star, enrich_sales

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["load_orders_table", "load_dim_users", "load_dim_card_details",
                                  "load_dim_store_details", "load_dim_products", "load_dim_date_times"])
def test_cleaners_have_no_python_evaluation(spark, name):
    star = build_star(spark, data_dir("sf0.001"))
    table = {"load_orders_table": "orders_table"}.get(name, name.replace("load_", ""))
    plan = physical(getattr(star, table))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", sorted(reports.BUSINESS_QUESTIONS))
def test_business_questions_have_no_python_evaluation(spark, name):
    plan = physical(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_fact_scan_reads_only_needed_columns(spark):
    plan = physical(jobs.sales_by_channel(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "raw_orders.parquet" in line]
    assert scans and all("ReadSchema: struct<store_code:string,product_quantity:bigint>" in s for s in scans)


def test_row_filters_reach_the_scan(spark):
    plan = physical(build_star(spark, data_dir("sf0.001")).dim_date_times)
    assert "PushedFilters: [Or(Not(EqualNullSafe(timestamp,NULL)),Not(EqualNullSafe(month,NULL)))]" in plan


def test_enrich_keeps_every_sale(spark):
    star = build_star(spark, data_dir("sf0.001"))
    # Keep one row per key in each dimension so that no join can multiply a sale.
    from storeledger.plans.star import Star
    unique = Star(orders_table=star.orders_table,
                  dim_date_times=star.dim_date_times.dropDuplicates(["date_uuid"]),
                  dim_users=star.dim_users.dropDuplicates(["user_uuid"]),
                  dim_card_details=star.dim_card_details.dropDuplicates(["card_number"]),
                  dim_store_details=star.dim_store_details.dropDuplicates(["store_code"]),
                  dim_products=star.dim_products.dropDuplicates(["product_code"]))
    assert enrich_sales(unique).count() == star.orders_table.count()


def test_reports_total_the_same_revenue(spark):
    star = build_star(spark, data_dir("sf0.001"))
    by_month = sum(r.total_sales or 0 for r in reports.sales_by_year_month(star).collect())
    by_row = sum(r.total_sales or 0 for r in star.orders_table.join(
        star.dim_products.select("product_code", "product_price"), "product_code", "left")
        .selectExpr("CAST(product_price * product_quantity AS DECIMAL(18,2)) AS total_sales").collect())
    assert by_month == by_row


def test_wide_table_year_filter_prunes_partitions(spark, tmp_path):
    from storeledger.plans.star import read_enriched_sales, write_enriched_sales
    star = build_star(spark, data_dir("sf0.001"))
    path = str(tmp_path / "wide")
    write_enriched_sales(enrich_sales(star), path)
    one_year = read_enriched_sales(spark, path, years=[2001])
    plan = physical(one_year)
    assert "PartitionFilters: [isnotnull(sale_year" in plan and "sale_year#" in plan
    assert one_year.count() == enrich_sales(star).filter("year(datetime) = 2001").count()
