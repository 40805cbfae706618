"""Tests for generating, exporting, corrupting and landing runs. All records are synthetic."""

import csv
import json
from collections import Counter
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_rows_equal,
    at,
    records,
    run_sql,
    save_tables,
    staged,
    snapshot_files,
    write_file,
)
from wardlake.plans import deliveries, loads
from wardlake.plans.sql import get_job_sql
from wardlake.plans.upserts import PlannedStop
from wardlake.production import export, runs
from wardlake.production.generator import draw_patient_count, generate_tables
from wardlake.production.listings import folder_inventory
from wardlake.sources import files
from wardlake.sources.datasets import read_table
from wardlake.sources.landing import UnreadableFilesError
from wardlake.sources.storage import Location
from wardlake.specs import STAGED_ENTITIES, bundled_spec
from wardlake.streaming.updates import load_runs_to_silver

VISIT_LINES = [
    "Id,PATIENT,PAYER_COVERAGE",
    *(f"e{number},p,1.5" for number in range(500)),
]
SUCCESS_MARKER = "data_quality_output/SUCCESS.txt"


def test_prepare_runs_is_idempotent_after_interruption(
    volume, tmp_path, landing, monkeypatch
):
    raw_dir = tmp_path / "raw/output/csv"
    corrupted_dir = tmp_path / "corrupted/output/csv"
    for name in (
        "new/encounters.csv",
        "new/payers.csv",
        "new/payers.v2.csv",
        "old/encounters.csv",
        f"old/{SUCCESS_MARKER}",
    ):
        write_file(raw_dir / name, [*VISIT_LINES, name], "2024-03-09")
    write_file(raw_dir / "new/claims.csv", [])
    raw_snapshot = snapshot_files(raw_dir)

    def raise_planned_stop(*args):
        raise PlannedStop

    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(files, "copy_files", raise_planned_stop)
        runs.prepare_runs(volume, create_landing_zone=True)
    first_attempt = (corrupted_dir / "new/encounters.csv").read_bytes()
    assert (
        not (corrupted_dir / "new" / SUCCESS_MARKER).exists() and not landing.exists()
    )

    rates_df, landed_df = runs.prepare_runs(volume, create_landing_zone=True)
    assert_rows_equal(
        rates_df.select("run_name", "entity"),
        [("new", "encounters"), ("new", "claims")],
    )
    assert_rows_equal(
        landed_df.groupBy("action").count(), [("copied", 4), ("skipped", 1)]
    )
    assert (landing / "encounters/new_encounters.csv").read_bytes() == first_attempt
    assert first_attempt != (raw_dir / "new/encounters.csv").read_bytes()
    assert (landing / "encounters/new_encounters.csv").stat().st_mtime == at(
        "2024-03-09"
    ).timestamp()
    for run, entity in (("old", "encounters"), ("new", "payers"), ("new", "claims")):
        assert (landing / f"{entity}/{run}_{entity}.csv").read_bytes() == (
            raw_dir / f"{run}/{entity}.csv"
        ).read_bytes()
    assert snapshot_files(raw_dir) == raw_snapshot

    full_snapshot = snapshot_files(tmp_path)
    rates_df, landed_df = runs.prepare_runs(volume, create_landing_zone=True)
    assert rates_df.isEmpty() and landed_df.filter("action = 'copied'").isEmpty()
    assert snapshot_files(tmp_path) == full_snapshot


def test_large_file_in_underscore_prefixed_run_is_corrupted_and_fully_landed(
    spark, tmp_path, landing
):
    lines_df = spark.range(1, 120_002).selectExpr(
        "'_r2' AS run_name",
        "explode(array('encounters', 'payers')) AS entity",
        "id AS line_no",
        "timestamp_seconds(0) AS file_time",
        f"if(id = 1, '{VISIT_LINES[0]}', concat('e', id, ',p,1.5')) AS value",
    )
    input_dir = save_tables(
        tmp_path / "input",
        csv_lines=lines_df,
        file_listing=spark.sql("SELECT 'other' AS file_path"),
    )
    landed = {
        file.entity: file
        for file in deliveries.corrupt_and_land_runs(
            spark, input_dir, str(tmp_path)
        ).collect()
    }
    expected = "".join(
        f"{line}\n"
        for line in [
            VISIT_LINES[0],
            *(f"e{number},p,1.5" for number in range(2, 120_002)),
        ]
    )
    assert (landing / "payers/_r2_payers.csv").read_bytes() == expected.encode()
    with (landing / "encounters/_r2_encounters.csv").open() as file:
        rows = list(csv.DictReader(file))
    assert [row["Id"] for row in rows] == [f"e{number}" for number in range(2, 120_002)]
    corrupted_count = sum(
        (row["PATIENT"], row["PAYER_COVERAGE"]) != ("p", "1.5") for row in rows
    )
    assert (
        landed["encounters"][3:] == (True, 120_001, corrupted_count)
        and corrupted_count > 1000
    )
    assert landed["payers"][3:] == (False, 120_001, 0)
    assert_rows_equal(
        folder_inventory(spark, str(tmp_path)).select("run_name"), [("_r2",)] * 2
    )


def test_silver_load_supports_hadoop_filesystems_and_raises_on_unreadable_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.ward.link./data", tmp_path.as_uri())
    roots = [f"viewfs://ward/data/{name}" for name in ("volume", "arrivals", "lake")]
    header = bundled_spec("claims").header
    specs = [bundled_spec("claims")]
    write_file(
        tmp_path / "volume/raw/output/csv/r1/claims.csv",
        [header, *(f"c{n},p,d,e,,OPEN" for n in range(500))],
    )
    for _ in range(2):
        lake = load_runs_to_silver(session, *roots, specs=specs)
    assert (
        0 < lake.read("claims_quarantine").count() == 500 - lake.read("claims").count()
    )
    write_file(tmp_path / "volume/raw/output/csv/_r2/claims.csv", [header])
    with pytest.raises(UnreadableFilesError, match="_r2_claims.csv"):
        load_runs_to_silver(session, *roots, inject_bad_data=False, specs=specs)


def test_row_counts_reconcile_for_every_run_file(spark, data_dir):
    report = loads.run_folders_to_silver(spark, data_dir).toArrow()
    source_counts_sql = f"""SELECT run_name, entity, count(*) FILTER (NOT regexp_matches(value, '^(Id|ID|START),'))
        FROM csv_lines WHERE entity IN {STAGED_ENTITIES} GROUP BY ALL"""
    assert_rows_equal(
        report.select(["run_name", "entity", "staged_rows"]),
        run_sql(data_dir, source_counts_sql),
    )
    baseline_counts = run_sql(data_dir, get_job_sql("silver_by_spec")).select(
        ["entity", "quarantined_rows"]
    )
    assert_rows_equal(
        report.group_by("entity").aggregate([("rejected_before", "sum")]),
        baseline_counts,
    )
    affected_entities = {
        row["entity"]
        for row in report.to_pylist()
        if row["quarantined_rows"] != row["rejected_before"]
    }
    assert affected_entities == {"encounters", "conditions"}


def test_corruption_and_landing_can_be_disabled(volume, tmp_path, landing):
    source = write_file(tmp_path / "raw/output/csv/run/encounters.csv", VISIT_LINES)
    assert runs.prepare_runs(volume, inject_bad_data=False) == (None, None)
    runs.prepare_runs(volume, inject_bad_data=False, create_landing_zone=True)
    assert (
        landing / "encounters/run_encounters.csv"
    ).read_bytes() == source.read_bytes()


def test_export_round_trips_and_is_idempotent(scattered, tmp_path):
    volume = Location(scattered, str(tmp_path))
    spec = bundled_spec("encounters")
    values = {
        "encounter_id": "#1",
        "encounter_start_date": at("2024-11-03T09:30:00.000001"),
        "description": ' "a", \\ é ',
        "base_encounter_cost": Decimal("-0.01"),
        "total_claim_cost": 1e-7,
        "payer_coverage": float("nan"),
    }
    df = staged(scattered, "encounters", values, {}).select(*spec.schema.names)
    assert export.write_run(volume, "first", [(spec, df.repartition(2))])
    assert export.write_run(volume, "empty", [(spec, df.limit(0))])
    assert not export.write_run(volume, "first", [(spec, df)])
    assert_rows_equal(export.read_run(volume, "first", spec), df)
    parts = list(tmp_path.glob("raw/output/csv/*/encounters.csv/part-*"))
    assert len(parts) >= 2 and all(
        part.read_text("utf-8").startswith(f"{spec.header}\n") for part in parts
    )


def test_patient_count_is_within_bounds():
    assert {draw_patient_count(seed, 3, 5) for seed in range(50)} == {3, 4, 5}
    with pytest.raises(ValueError):
        draw_patient_count(0, 5, 3)


def test_generated_rows_are_deterministic_per_seed(spark):
    def generate_patients(seed: int):
        ((spec, df),) = generate_tables(spark, [bundled_spec("patients")], seed, 20, 20)
        assert df.schema.simpleString() == spec.schema.simpleString()
        return df

    assert_rows_equal(generate_patients(1), generate_patients(1))
    assert generate_patients(1).join(generate_patients(2), "patient_id").isEmpty()


def test_generated_run_has_referential_integrity_and_unique_keys(
    spark, data_dir, tmp_path
):
    specs_only_dir = save_tables(
        tmp_path, table_specs=read_table(spark, data_dir, "table_specs")
    )
    rows = records(deliveries.generate_linked_run(spark, specs_only_dir))
    patient_ids = {row["patient_id"] for row in rows if row["entity"] == "patients"}
    encounter_keys = {
        (row["patient_id"], row["encounter_id"])
        for row in rows
        if row["entity"] == "encounters"
    }
    assert len(patient_ids) == draw_patient_count(42, 1, 1000)
    assert {patient_id for patient_id, _ in encounter_keys} == patient_ids
    assert {
        (row["patient_id"], row["encounter_id"])
        for row in rows
        if row["entity"] != "patients"
    } == encounter_keys
    key_counts = Counter(
        (
            row["entity"],
            *map(json.loads(row["record"]).get, bundled_spec(row["entity"]).keys),
        )
        for row in rows
    )
    assert {key[0] for key in key_counts} == set(STAGED_ENTITIES)
    assert all(count == 1 and None not in key for key, count in key_counts.items())
