"""The command-line runner writes a job's result where asked."""

from storeledger.__main__ import job_names, main

from .conftest import data_dir


def test_runner_writes_a_job_result(spark, tmp_path):
    assert "sales_by_month" in job_names() and "_over_star" not in job_names()
    out = str(tmp_path / "staff")
    assert main(["staff_by_country", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 3
