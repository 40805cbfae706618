"""Test fault injection. All records are synthetic and intentionally corrupted."""

import csv
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_if, desc, get, isnull, lit

from tests.helpers import assert_rows_equal, is_near_expected, records
from wardlake.plans import deliveries
from wardlake.production import faults
from wardlake.sources.datasets import read_lines_archive, read_stage
from wardlake.specs import bundled_spec


def test_nulls_are_injected_independently_into_target_columns_only(spark, data_dir):
    id_columns = ["patient_id", "encounter_id"]
    before = {
        row["row_id"]: row for row in records(read_stage(spark, data_dir, "conditions"))
    }
    after = records(deliveries.inject_nulls(spark, data_dir))
    assert sorted(row["row_id"] for row in after) == sorted(before)
    for row in after:
        changed = {
            (name, value)
            for name, value in row.items()
            if value != before[row["row_id"]][name]
        }
        assert changed <= {(name, None) for name in id_columns}
    for columns in (id_columns[:1], id_columns[1:], id_columns):
        eligible_rows = [
            row
            for row in after
            if all(before[row["row_id"]][name] is not None for name in columns)
        ]
        null_count = sum(
            all(row[name] is None for name in columns) for row in eligible_rows
        )
        assert is_near_expected(null_count, len(eligible_rows), 0.05 ** len(columns))


def test_negates_expected_fraction_of_payments(spark, data_dir):
    rows = records(deliveries.inject_negatives(spark, data_dir))
    negated_rows = [row for row in rows if row["payments"] != row["original_payments"]]
    assert all(row["payments"] == -row["original_payments"] for row in negated_rows)
    assert is_near_expected(
        len(negated_rows), sum(bool(row["original_payments"]) for row in rows), 0.05
    )


@pytest.mark.parametrize("inject", [faults.inject_nulls, faults.inject_negatives])
def test_faults_depend_on_seed_not_partitioning(spark, inject):
    df = spark.range(1, 500).withColumn("x", col("id"))
    assert_rows_equal(
        inject(df.repartition(7), ["x"], ["id"]),
        inject(df.orderBy(desc("id")), ["x"], ["id"]),
    )
    assert (
        not inject(df, ["x"], ["id"])
        .subtract(inject(df, ["x"], ["id"], seed=1))
        .isEmpty()
    )
    assert_rows_equal(inject(df, ["x"], ["id"], fraction=0), df)
    assert inject(df, ["x"], ["id"], fraction=1).filter("x = id").isEmpty()


def test_typed_rows_are_corrupted_at_per_file_fault_rate(spark):
    df = spark.range(20_000).selectExpr(
        "string(id) AS encounter_id", "'p' AS patient_id", "1d AS payer_coverage"
    )
    corrupted = faults.corrupt_table(df, bundled_spec("encounters"), "run")
    rate, *fault_counts = corrupted.agg(
        faults.fault_rate(lit("run"), lit("encounters")),
        count_if(isnull("patient_id")),
        count_if(col("payer_coverage") == -1),
    ).first()
    assert all(is_near_expected(count, 20_000, rate) for count in fault_counts)


def test_corrupt_lines_preserves_text_of_unaffected_fields(spark):
    expected_variants = {
        '"a,""b""",p,1.50': {
            '"a,""b""",,1.50',
            '"a,""b""",p,-1.50',
            '"a,""b""",,-1.50',
        },
        '"a","","-7"': {'"a","","7"'},
        "a,,0.00": set(),
        "a,,n/a": set(),
        "a,p,1,too long": set(),
        "X,PATIENT,PAYER_COVERAGE": set(),
    }
    samples = lit(list(expected_variants)[::-1])
    original = get(samples, ((col("line_no") - 1) % len(expected_variants)).cast("int"))
    file_columns = {
        "file_path": lit("f"),
        "run_name": lit("r"),
        "entity": lit("encounters"),
    }
    lines = (
        spark.range(1, 600_000)
        .toDF("line_no")
        .withColumns({**file_columns, "value": original, "given": original})
    )
    changed = (
        faults.corrupt_lines(lines)
        .filter("value != given")
        .select("given", "value")
        .distinct()
    )
    assert_rows_equal(
        changed,
        [
            (line, variant)
            for line, variants in expected_variants.items()
            for variant in variants
        ],
    )


def test_unmarked_runs_are_corrupted_per_fault_plan_at_expected_rates(spark, data_dir):
    listed_paths = set(
        pq.read_table(f"{data_dir}/file_listing.parquet")["file_path"].to_pylist()
    )
    archive = records(read_lines_archive(spark, data_dir))
    source = {
        (row["run_name"], row["entity"], row["line_no"]): row["value"]
        for row in archive
    }
    result = deliveries.corrupt_unmarked_runs(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(source)
    eligible_counts = Counter()
    changed_counts = Counter()
    for run, entity, line_no, targeted, rate, value in result:
        is_marked = (
            f"raw/output/csv/{run}/data_quality_output/SUCCESS.txt" in listed_paths
        )
        assert targeted == (entity in faults.FAULT_PLAN and not is_marked)
        assert 0.01 <= rate <= 0.05 if targeted else rate is None
        header, before, after = csv.reader(
            [source[run, entity, 1], source[run, entity, line_no], value]
        )
        if not targeted or before == header or len(before) != len(header):
            assert value == source[run, entity, line_no]
            continue
        plan = faults.FAULT_PLAN[entity]
        for name, old, new in zip(header, before, after, strict=True):
            corrupted = (
                ""
                if name in plan.blank
                else f"-{old}".removeprefix("--") if name in plan.negate else old
            )
            assert new in (old, corrupted)
            eligible_counts[run, entity, name, rate] += (
                corrupted != old and old.strip("-0.") != ""
            )
            changed_counts[run, entity, name, rate] += new != old
    assert all(
        is_near_expected(changed_counts[key], count, key[-1])
        for key, count in eligible_counts.items()
    )
    assert is_near_expected(
        changed_counts.total(),
        sum(count * key[-1] for key, count in eligible_counts.items()),
        1,
    )


def test_landed_files_are_complete_and_changed_only_if_corrupted(spark, data_dir):
    listed_paths = set(
        pq.read_table(f"{data_dir}/file_listing.parquet")["file_path"].to_pylist()
    )
    line_counts = Counter(
        (row["run_name"], row["entity"])
        for row in records(read_lines_archive(spark, data_dir))
    )
    expected = {
        (run, entity): (
            entity in faults.FAULT_PLAN
            and f"raw/output/csv/{run}/data_quality_output/SUCCESS.txt"
            not in listed_paths,
            line_count,
        )
        for (run, entity), line_count in line_counts.items()
        if f"landing/{entity}/{run}_{entity}.csv" not in listed_paths
    }
    landed = deliveries.corrupt_and_land_runs(spark, data_dir).collect()
    assert {
        (file.run_name, file.entity): (file.corrupted, file.line_count)
        for file in landed
    } == expected
    assert all(
        file.changed_lines <= file.corrupted * (0.15 * file.line_count + 5)
        for file in landed
    )
    assert sum(file.changed_lines for file in landed) > 0
