"""Tests that compare each job expressible in SQL with its reference query run in DuckDB."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rowtide.jobs import all_jobs, expected_sql
from tests.compare import assert_matches_sql

JOBS = all_jobs()
STATEMENTS = expected_sql()


def compare_with_statement(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, ledger_dir, request) -> dict[str, Future]:
    """Run the selected jobs' comparisons concurrently, since one small job can't saturate the cores."""
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(compare_with_statement, spark, name, ledger_dir)
            for name in sorted(job_names)
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "normalize_datetime",
        "normalize_time_of_day",
        "version_at_time",
        "log_retention",
        "stream_commit_lag",
    ],
)
def test_result_is_independent_of_time_zone_and_ansi_mode(
    spark, awkward_dir, configure, name
):
    configure("spark.sql.session.timeZone", "America/New_York")
    configure("spark.sql.ansi.enabled", "false")
    compare_with_statement(spark, name, awkward_dir)
