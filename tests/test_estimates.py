"""Test that estimates and samples match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal, is_near_expected, records, save_tables
from wardlake.plans import deliveries, estimates
from wardlake.sources.datasets import read_stage
from wardlake.specs import STAGED_ENTITIES

ID_COLUMNS = {
    "transactions": "claims_transaction_id",
    "claims": "claim_id",
    "patients": "patient_id",
}


@pytest.fixture(scope="module", params=["awkward", "large"])
def ledger(request, spark, awkward_dir, tmp_path_factory) -> tuple[str, list[dict]]:
    """Return a data directory and its ledger rows. The large ledger's cardinality far exceeds sketch capacity."""
    folder = awkward_dir
    if request.param == "large":
        df = spark.range(120_000).selectExpr(
            "timestamp_seconds(1719700000 + id * 2) AS ingest_time",
            "string(id) AS claims_transaction_id",
            "string(id % 50000) AS claim_id",
            "if(id % 3 = 0, 'hot', string(id)) AS patient_id",
            "if(id % 100 = 0, 'one percent', if(id % 201 = 1, 'too few', string(id))) AS provider_id",
            "string(id % 100) AS place_of_service",
            "if(id % 10 = 0, NULL, 'code') AS procedure_code",
            "'CHARGE' AS type",
            "cast(hash(id) / 100 AS decimal(18,2)) AS amount",
        )
        folder = save_tables(
            tmp_path_factory.mktemp("large"), claims_transactions_stage=df
        )
    return folder, records(read_stage(spark, folder, "claims_transactions"))


def test_estimates_distinct_keys_per_period_and_date_range(spark, lake, ledger):
    folder, rows = ledger
    by_period = defaultdict(list)
    for row in rows:
        for period in (
            f"{row['ingest_time']:%Y-%m-%d}",
            f"{row['ingest_time']:%Y-%m}",
            "all",
        ):
            by_period[period].append(row)
    result = {
        row.pop("period"): row
        for row in records(estimates.approx_distinct_keys(spark, folder, lake.root.uri))
    }
    assert result.keys() == by_period.keys()
    for period, period_rows in by_period.items():
        assert result[period]["row_count"] == len(period_rows)
        for name, column in ID_COLUMNS.items():
            assert result[period][name] == pytest.approx(
                len({row[column] for row in period_rows} - {None}), 0.05, 2
            )
    (july,) = records(estimates.distinct_keys_between(lake, "2024-07-01", "2024-07-31"))
    assert july == pytest.approx(result["2024-07"], 0.02)


def test_quantiles_are_observed_values_within_rank_error(spark, ledger):
    folder, rows = ledger
    amounts = defaultdict(list)
    for row in rows:
        if row["type"] == "CHARGE" and row["amount"] is not None:
            amounts[row["procedure_code"]].append(row["amount"])
    result = estimates.approx_amount_quantiles(spark, folder).collect()
    assert {group.procedure_code for group in result} == amounts.keys()
    for group in result:
        values, size = sorted(amounts[group.procedure_code]), group.charge_count
        assert (size, group.min_amount, group.max_amount) == (
            len(values),
            values[0],
            values[-1],
        )
        for estimate, quantile in (
            (group.p01, 0.01),
            (group.p50, 0.5),
            (group.p99, 0.99),
        ):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * size) <= 0.005 * size + 1 for rank in ranks
            )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, ledger):
    folder, rows = ledger
    columns = ("patient_id", "place_of_service", "provider_id", "procedure_code")
    counts = Counter(
        (name, row[name]) for row in rows for name in columns if row[name] is not None
    )
    result = {
        (name, value): estimate
        for name, value, estimate in estimates.approx_hot_keys(spark, folder).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(rows)
    } <= result.keys()
    for key, estimate in result.items():
        assert abs(estimate - counts[key]) <= 0.005 * len(rows) <= counts[key]


def test_patient_sample_includes_all_linked_rows_and_contains_smaller_samples(
    spark, data_dir, lake
):
    sample = deliveries.linked_patient_sample(
        spark, data_dir, lake.root.uri, fraction=0.5
    ).collect()
    sampled_ids = {row.patient_id for row in sample}
    all_ids = {
        row.patient_id for row in read_stage(spark, data_dir, "patients").collect()
    } - {None}
    assert sampled_ids < all_ids and is_near_expected(
        len(sampled_ids), len(all_ids), 0.5
    )
    for position, entity in enumerate(STAGED_ENTITIES, start=1):
        expected_df = read_stage(spark, data_dir, entity).filter(
            col("patient_id").isin(sampled_ids)
        )
        assert_rows_equal(lake.read(f"{entity}_stage"), expected_df)
        assert_rows_equal(
            expected_df.groupBy("patient_id").count(),
            [(row[0], row[position]) for row in sample if row[position]],
        )
    assert (
        set()
        < {
            row.patient_id
            for row in deliveries.linked_patient_sample(spark, data_dir).collect()
        }
        < sampled_ids
    )
