"""Tests for ingestion that maps fields by position, using real landing files with synthetic records."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_rows_equal,
    at,
    write_landing_file,
    records,
    snapshot_files,
)
from wardlake.operators.expectations import ExpectationError
from wardlake.operators.lines import parse_lines
from wardlake.plans.events import rule_outcomes
from wardlake.plans.upserts import PlannedStop
from wardlake.sources.landing import entity_folder, stream_lines
from wardlake.specs import STAGED_ENTITIES, SpecError, parse_spec
from wardlake.streaming.bronze import ingest_entities
from wardlake.streaming.silver import SilverLoad
from wardlake.streaming.updates import daily_update, load_files_to_silver
from wardlake.streaming.withdrawals import withdraw_files

VISITS_SPEC = {
    "name": "visits",
    "ddl": {"schema": "id STRING, patient STRING, cost DECIMAL(18,2)"},
    "expectations": {
        "warn": [{"description": "cost_negative", "constraint": "cost >= 0"}],
        "drop": [{"description": "patient_null", "constraint": "patient IS NOT NULL"}],
    },
    "pkeys": "id",
    "sequence_by": "file_metadata.file_modification_time",
    "stored_as": "SCD TYPE 1",
}
OLDER_FILE = (
    "run1",
    ["Id,patient,cost", "e1,p1,10.50", "e2,p2,20.00", "e3,,30.00"],
    "2020-01-01",
)
NEWER_FILE = (
    "run2",
    ["Id,patient,cost", "e1,p1,12.00", "e2,,25.00", "e4,p4,-5.00"],
    "2024-01-01",
)
EXPECTED_CURRENT = [
    ("e1", "p1", Decimal(12)),
    ("e2", "p2", Decimal(20)),
    ("e4", "p4", Decimal(-5)),
]
EXPECTED_REJECTED = [("e3", "run1_visits.csv"), ("e2", "run2_visits.csv")]


def update(lake, landing, spec=VISITS_SPEC, **options):
    return daily_update(
        lake.spark,
        str(landing),
        lake.root.uri,
        "visits",
        None,
        [spec],
        "visits",
        **options,
    )


def quarantined(lake):
    return lake.read("visits_quarantine").select("id", "file_metadata.file_name")


@pytest.mark.parametrize(
    "files",
    [(OLDER_FILE, NEWER_FILE), (NEWER_FILE, OLDER_FILE)],
    ids=["in order", "years late"],
)
def test_daily_update_is_idempotent_and_independent_of_arrival_order(
    lake, landing, files
):
    for file in files:
        write_landing_file(landing, "visits", *file)
        update(lake, landing)
    update(lake, landing)
    assert lake.read("visits_bronze").count() == 6
    assert lake.read("visits_stage").select("row_id").distinct().count() == 6
    assert_rows_equal(lake.read("visits"), EXPECTED_CURRENT)
    assert_rows_equal(quarantined(lake), EXPECTED_REJECTED)
    events_df = lake.read("flow_events")
    assert_rows_equal(
        events_df.groupBy("flow_name").count(),
        [("visits_bronze", 2), ("visits_stage", 2), ("visits", 2)],
    )
    assert_rows_equal(
        rule_outcomes(events_df)
        .groupBy("rule_name")
        .sum("output_records", "dropped_records", "failed_records"),
        [("cost_negative", 4, 2, 1), ("patient_null", 4, 2, 2)],
    )


def test_full_refresh_drops_expired_files_from_all_layers_and_incremental_updates_resume(
    lake, landing
):
    expired_file = write_landing_file(landing, "visits", *OLDER_FILE)
    write_landing_file(landing, "visits", *NEWER_FILE)
    update(lake, landing)
    expired_file.unlink()
    assert_rows_equal(update(lake, landing).read("visits"), EXPECTED_CURRENT)
    update(lake, landing, full_refresh=True)
    write_landing_file(landing, "visits", "run3", ["Id,patient,cost", "e5,p5,1"])
    update(lake, landing)
    assert_rows_equal(lake.read("visits").select("id"), [("e1",), ("e4",), ("e5",)])
    assert_rows_equal(quarantined(lake), EXPECTED_REJECTED[1:])


def test_single_table_refresh_applies_new_rules_to_upstream_rows_without_source_files(
    lake, landing, tmp_path
):
    for file in (OLDER_FILE, NEWER_FILE):
        write_landing_file(tmp_path / "expired", "visits", *file)
    update(lake, tmp_path / "expired")
    upstream_snapshots = [
        snapshot_files(lake.root / name) for name in ("visits_bronze", "visits_stage")
    ]
    updated_spec = VISITS_SPEC | {
        "expectations": {
            "drop": [{"description": "cost_negative", "constraint": "cost >= 0"}]
        }
    }
    update(lake, landing, updated_spec, full_refresh="visits")
    assert_rows_equal(
        lake.read("visits").select("id", "cost"), [("e1", 12), ("e2", 25), ("e3", 30)]
    )
    assert_rows_equal(quarantined(lake), [("e4", "run2_visits.csv")])
    assert [
        snapshot_files(lake.root / name) for name in ("visits_bronze", "visits_stage")
    ] == upstream_snapshots
    write_landing_file(landing, "visits", "run3", ["Id,patient,cost", "e5,p5,-1"])
    assert_rows_equal(
        quarantined(update(lake, landing, updated_spec)).select("id"),
        [("e4",), ("e5",)],
    )
    with pytest.raises(SpecError, match="vists"):
        update(lake, landing, full_refresh=["vists"])


def test_file_withdrawal_restores_overwritten_rows_and_persists_after_full_refresh(
    lake, landing
):
    write_landing_file(landing, "visits", *OLDER_FILE)
    bad_file = write_landing_file(landing, "visits", *NEWER_FILE)
    update(lake, landing)
    expected = [("e1", Decimal("10.5")), ("e2", 20)]
    for _ in range(2):
        withdraw_files(lake, "visits", [f"file:{bad_file}"], parse_spec(VISITS_SPEC))
        assert_rows_equal(lake.read("visits").select("id", "cost"), expected)
    assert_rows_equal(
        update(lake, landing, full_refresh=True).read("visits").select("id", "cost"),
        expected,
    )
    assert lake.read("visits_stage").count() == 6


def test_all_stored_columns_of_bundled_entities_have_comments(spark, lake, landing):
    landing.mkdir()
    daily_update(spark, str(landing), lake.root.uri, STAGED_ENTITIES)
    columns = [column for name in lake.names() for column in lake.read(name).schema]
    assert len(columns) > 150 and all(
        column.metadata.get("comment") for column in columns
    )


def test_bronze_stores_raw_lines_with_provenance(lake, landing):
    lines = ["Id,a", "ID,stays", "", "x", "x", "START,b", " Id,stays"]
    file = write_landing_file(
        landing / "daily", "payers", "run", lines, "2024-03-09T10:15"
    )
    (file.parent / "run.lock").write_text("not a CSV file")
    tables = ingest_entities(
        lake, str(landing), " payers , devices,", sub_path="daily/"
    )
    rows = records(tables["payers"].read())
    assert [row["value"] for row in rows] == ["ID,stays", "", "x", "x", " Id,stays"]
    size = file.stat().st_size
    assert list(rows[0]["file_metadata"].values()) == [
        f"file:{file}",
        file.name,
        size,
        0,
        size,
        at("2024-03-09T10:15"),
    ]
    assert rows[0]["ingest_time"] is not None
    assert lake.table("payers_bronze").definition.properties == {"quality": "bronze"}
    assert tables["devices"].read().count() == 0


def test_entity_folder_is_optional_but_landing_root_must_exist(lake, landing):
    with pytest.raises(FileNotFoundError):
        update(lake, landing)
    landing.mkdir()
    assert update(lake, landing).read("visits").isEmpty()
    assert list(landing.iterdir()) == []
    write_landing_file(landing, "visits", *OLDER_FILE)
    assert update(lake, landing).read("visits").count() == 2
    with pytest.raises(FileNotFoundError):
        update(lake, landing / "mistyped", full_refresh=True)
    assert (
        lake.table("visits_bronze").generation
        == update(lake, landing).table("visits").generation
        == 0
    )


def test_bronze_rows_are_clustered_by_file(lake, landing):
    for i in range(20):
        write_landing_file(landing, "payers", f"run{i:02d}", ["x"] * (i + 1))
    data_files = (
        ingest_entities(lake, str(landing), "payers", sub_path="")["payers"]
        .read()
        .inputFiles()
    )
    for file in data_files:
        paths = [
            metadata["file_path"]
            for metadata in pq.read_table(file)["file_metadata"].to_pylist()
        ]
        assert paths == sorted(paths)


@pytest.mark.parametrize("last_output", ["quarantine", "silver", "log"])
def test_failure_between_writes_causes_no_data_loss_or_duplicates(
    spark, lake, landing, last_output
):
    spec = parse_spec(VISITS_SPEC)
    write_landing_file(landing, "visits", *OLDER_FILE)
    stream_df = parse_lines(
        stream_lines(entity_folder(spark, str(landing), "visits")), spec.schema
    )
    initial_df = SilverLoad(lake, spec, stream_df).update().table.read()

    def inject_failure(output: str) -> None:
        if output == last_output:
            raise PlannedStop

    write_landing_file(landing, "visits", *NEWER_FILE)
    with pytest.raises(PlannedStop):
        SilverLoad(lake, spec, stream_df).update(after_write=inject_failure)
    assert_rows_equal(
        lake.read("visits"),
        initial_df if last_output == "quarantine" else EXPECTED_CURRENT,
    )
    replayed_outputs = []
    SilverLoad(lake, spec, stream_df).update(after_write=replayed_outputs.append)
    assert replayed_outputs == ["quarantine", "silver", "log"]
    assert_rows_equal(lake.read("visits"), EXPECTED_CURRENT)
    assert_rows_equal(quarantined(lake), EXPECTED_REJECTED)
    progress_events = [
        json.loads(event["details"])["flow_progress"]
        for event in records(lake.read("flow_events"))
    ]
    assert [event["data_quality"]["dropped_records"] for event in progress_events] == [
        1,
        1,
    ]


def test_fail_rule_aborts_update_before_any_write(lake, landing):
    rules = VISITS_SPEC["expectations"] | {
        "fail": [{"description": "no_refunds", "constraint": "cost >= 0"}]
    }
    write_landing_file(landing, "visits", *NEWER_FILE)
    with pytest.raises(ExpectationError, match="no_refunds"):
        load_files_to_silver(
            lake, str(landing), [VISITS_SPEC | {"expectations": rules}]
        )
    assert not any(
        lake.table(name).is_written()
        for name in ("visits", "visits_quarantine", "flow_events")
    )


def test_invalid_spec_aborts_all_loads_before_any_read(lake, landing):
    write_landing_file(landing, "visits", *NEWER_FILE)
    with pytest.raises(SpecError):
        load_files_to_silver(
            lake,
            str(landing),
            [VISITS_SPEC, VISITS_SPEC | {"name": "other", "pkeys": "unknown"}],
        )
    assert lake.names() == []


def test_scd2_spec_preserves_history(lake, landing):
    for file in (NEWER_FILE, OLDER_FILE, ("run3", NEWER_FILE[1], "2024-06-01")):
        write_landing_file(landing, "visits", *file)
        load_files_to_silver(
            lake, str(landing), [VISITS_SPEC | {"stored_as": "SCD TYPE 2"}]
        )
    assert_rows_equal(
        lake.read("visits").filter("id = 'e1'"),
        [
            ("e1", "p1", Decimal("10.5"), at("2020-01-01"), at("2024-01-01")),
            ("e1", "p1", 12, at("2024-01-01"), None),
        ],
    )


def test_always_true_drop_rule_still_reports_metrics(lake, landing):
    write_landing_file(landing, "visits", *OLDER_FILE)
    rules = {"drop": [{"description": "always", "constraint": "true"}]}
    load_files_to_silver(lake, str(landing), [VISITS_SPEC | {"expectations": rules}])
    assert_rows_equal(
        rule_outcomes(lake.read("flow_events")).select(
            "passed_records", "failed_records"
        ),
        [(3, 0)],
    )
