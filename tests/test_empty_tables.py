"""Test that per-rule, per-column and per-entity reports are still produced for empty tables."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, run_sql
from wardlake.plans.registry import all_jobs
from wardlake.plans.sql import get_job_sql


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for path in (data_root / "sf0.001").glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "table_specs" else table.slice(0, 0),
            folder / path.name,
        )
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        "column_profile",
        "expectation_counts",
        "key_constraints",
        "silver_by_spec",
        "stage_by_spec",
    ],
)
def test_reports_zero_counts_for_empty_tables(spark, empty_dir, job):
    expected = run_sql(empty_dir, get_job_sql(job))
    assert expected.num_rows > 0
    assert_rows_equal(all_jobs()[job](spark, empty_dir), expected)
