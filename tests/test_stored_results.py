"""Tests for persisted job outputs and how reruns affect them."""

import json

import pytest

from tests.helpers import (
    assert_rows_equal,
    make_dataframe,
    run_sql,
    save_tables,
    staged,
)
from wardlake.operators.expectations import (
    Action,
    ExpectationError,
    Rule,
    build_rule_counters,
)
from wardlake.plans import integrity, quality, streams, upserts
from wardlake.plans.sql import get_job_sql
from wardlake.sources.checked_writes import append_checked
from wardlake.sources.datasets import read_current, read_stage
from wardlake.specs import bundled_spec
from wardlake.streaming import event_log
from wardlake.streaming.silver import SilverLoad


@pytest.mark.parametrize(
    "job",
    [
        quality.quality_log,
        quality.expect_fail_gate,
        quality.expect_all_tagging,
        upserts.medications_merge,
        upserts.encounters_quarantine,
    ],
)
def test_rerun_into_same_output_dir_is_idempotent(spark, awkward_dir, lake, job):
    first_result = job(spark, awkward_dir, lake.root.uri).toArrow()
    assert_rows_equal(job(spark, awkward_dir, lake.root.uri), first_result)


def test_expectation_counts_passes_rows_through_unchanged(spark, awkward_dir, lake):
    quality.expectation_counts(spark, awkward_dir, lake.root.uri)
    assert_rows_equal(
        lake.read("encounters_checked"), read_stage(spark, awkward_dir, "encounters")
    )


def test_failed_expectation_reports_rule_and_leaves_table_unchanged(spark, lake):
    table = lake.table("numbers")
    rules = [Rule("small", "id < 3", Action.FAIL)]
    append_checked(table, spark.range(2), rules)
    with pytest.raises(ExpectationError, match="small"):
        append_checked(table, spark.range(4), rules)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_cascade_quarantine_leaves_no_orphans_and_loses_no_rows(
    spark, awkward_dir, lake
):
    integrity.cascade_quarantine(spark, awkward_dir, lake.root.uri)
    encounters_df = lake.read("encounters_linked")
    assert encounters_df.join(
        lake.read("patients_linked"), "patient_id", "left_anti"
    ).isEmpty()
    for entity, fk_col in integrity.ENCOUNTER_LINKS.items():
        valid_df = lake.read(f"{entity}_linked")
        quarantined_df = lake.read(f"{entity}_link_quarantine")
        assert (
            valid_df.select(fk_col, "patient_id")
            .subtract(encounters_df.select("encounter_id", "patient_id"))
            .isEmpty()
        )
        current_df = read_current(spark, awkward_dir, entity)
        assert_rows_equal(
            valid_df.union(quarantined_df.select(valid_df.columns)),
            current_df.select(valid_df.columns),
        )


def test_quarantine_repair_upserts_by_original_file_time_and_is_idempotent(spark, lake):
    rows = [
        {
            "encounter_id": "newer",
            "patient_id": "p",
            "description": "loses",
            "file_time": "2024-06-01",
        },
        {"encounter_id": "newer", "description": "wins", "file_time": "2024-06-02"},
        {
            "encounter_id": "older",
            "patient_id": "p",
            "description": "wins",
            "file_time": "2024-06-02",
        },
        {"encounter_id": "older", "description": "loses", "file_time": "2024-06-01"},
        *({"encounter_id": name} for name in ("ambiguous", "unknown", None)),
    ]
    id_pairs = [
        ("newer", "p"),
        ("older", "p"),
        ("ambiguous", "p"),
        ("ambiguous", "P"),
        ("unknown", None),
        (None, "p"),
    ]
    lookup_df = make_dataframe(
        spark, id_pairs, "encounter_id string, patient_id string"
    )
    load = SilverLoad(
        lake, bundled_spec("encounters"), staged(spark, "encounters", *rows), ["row_id"]
    ).update()
    expected = [
        ("newer", "repaired"),
        ("older", "repaired"),
        ("ambiguous", "ambiguous"),
        ("unknown", "unknown"),
    ]
    for _ in range(2):
        assert_rows_equal(
            integrity.repair_quarantine(load, load.rows, lookup_df).select(
                "encounter_id", "status"
            ),
            expected,
        )
        assert_rows_equal(
            lake.read("encounters").select("patient_id", "description"),
            [("p", "wins")] * 2,
        )
    assert_rows_equal(
        lake.read("encounters_repairs").select("encounter_id", "status"), expected
    )
    assert lake.read("encounters_quarantine").count() == 5


def test_backfill_is_skipped_only_for_duplicate_label(spark, lake):
    for index, label in enumerate([None, None, "named", "named"]):
        df = staged(
            spark,
            "encounters",
            {"encounter_id": f"e{min(index, 2)}", "patient_id": "p"},
            {},
        )
        SilverLoad(lake, bundled_spec("encounters"), df).update(label=label)
    assert (
        lake.read("encounters").count()
        == lake.read("encounters_quarantine").count()
        == 3
    )


def test_clustered_appends_write_all_rows_in_sorted_order(scattered, awkward_dir):
    rows = sorted(
        streams.append_clustered(scattered, awkward_dir).collect(),
        key=lambda row: row[-2:],
    )
    assert sorted(row.row_id for row in rows) == list(range(600))
    assert (
        len({row.data_file for row in rows})
        == len({(row.data_file, row.append_no) for row in rows})
        > 3
    )
    sort_keys = [
        (
            row.append_no,
            *((value is not None, value) for value in (row.patient_id, row.from_date)),
        )
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and {row.append_no for row in rows} == {
        1,
        2,
        3,
    }


def test_multi_file_table_is_streamed_in_place(spark, awkward_dir, lake, tmp_path):
    input_dir = save_tables(
        tmp_path,
        conditions_stage=read_stage(spark, awkward_dir, "conditions").repartition(15),
    )
    result_df = upserts.silver_restart_after_stop(
        spark, input_dir, lake.root.uri, stop_after="silver"
    )
    assert_rows_equal(
        result_df, run_sql(input_dir, get_job_sql("silver_restart_after_stop"))
    )
    assert lake.read("flow_events").count() == 3
    assert "_replay" not in lake.root.names()


@pytest.mark.parametrize(
    "rules", [[], [Rule("small", "id < 3", Action.DROP), Rule("even", "id % 2 = 0")]]
)
def test_batch_and_historical_update_log_identical_details(spark, lake, rules):
    counts_df = spark.range(5).agg(*build_rule_counters(rules))
    event_log.log_batch(lake, "numbers", "batch", counts_df.first().asDict(), rules)
    update_df = counts_df.selectExpr(
        "*", "'update' AS event_id", "now() AS event_time", "'u' AS update_id"
    )
    event_log.log_new_events(
        lake, event_log.build_progress_events(update_df, "numbers", rules)
    )
    first_details, second_details = (
        json.loads(event.details) for event in lake.read("flow_events").collect()
    )
    assert first_details == second_details


def test_streaming_job_picks_up_new_appends(spark, lake, tmp_path):
    for codes in ("ab", "bc"):
        lake.table("conditions_stage").append(
            staged(spark, "conditions", *({"condition_code": c} for c in codes))
        )
        distinct_df = streams.stream_drop_resent_rows(
            spark, lake.root.uri, str(tmp_path / "output")
        )
    assert_rows_equal(distinct_df.select("condition_code"), [("a",), ("b",), ("c",)])
