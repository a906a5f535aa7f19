"""Every job with reference SQL agrees with it (DuckDB over the same raw tables)."""

import pytest

from storeledger import jobs
from storeledger.oracles import available_jobs, reference_sql
from storeledger.testing import compare

from .conftest import data_dir


def job_function(name):
    return getattr(jobs, name)


@pytest.mark.parametrize("name", available_jobs())
def test_job_matches_reference_sql(spark, name):
    base = data_dir("sf0.001")
    problems = compare(job_function(name)(spark, base), reference_sql(name), base)
    assert not problems, problems
