"""Tests that every job with a reference SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.jobs import discover_jobs
from orderloom.sql import has_sql
from tests.support import assert_same_table, query_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(filter(has_sql, JOBS))
ORDERED_JOBS = {
    "monthly_sales_trend",
    "top_products",
    "top_customers",
    "sales_by_country",
    "month_over_month_growth",
    "deal_size_analysis",
    "product_line_performance",
    "stream_monthly_sales_trend",
    "stream_top_customers",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures for the selected cases, run concurrently because one job leaves cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_job(job_name, dataset):
        return JOBS[job_name](spark, data_dirs[dataset]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["odd", "sf0.01", "empty"])
def test_job_matches_reference_sql(results, data_dirs, name, data):
    expected = query_sql(data_dirs[data], name)
    assert_same_table(
        results[name, data].result(), expected, ordered=name in ORDERED_JOBS
    )
    assert expected.num_rows > 0 or data == "empty"
