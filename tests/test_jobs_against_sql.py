"""Tests that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_rows_equal, run_sql
from wardlake.plans.registry import all_jobs
from wardlake.plans.sql import list_sql_jobs, get_job_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir, scattered, awkward_dir):
    """Map each selected test case to a future. Cases run concurrently, since one alone leaves most cores idle."""
    jobs = all_jobs()
    datasets = {"realistic": (spark, data_dir), "awkward": (scattered, awkward_dir)}

    def run_case(job: str, tables: str):
        session, input_dir = datasets[tables]
        return jobs[job](session, input_dir).toArrow(), run_sql(
            input_dir, get_job_sql(job)
        )

    cases = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(5) as pool:
        yield {
            case.name: pool.submit(run_case, **case.callspec.params) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(results, request, job, tables):
    actual, expected = results[request.node.name].result()
    assert expected.num_rows > 0, f"The {tables} tables give {job} nothing to find."
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)
