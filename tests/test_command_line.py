"""Test the CLI end to end, from data generation to reports."""

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal, write_landing_file, write_file
from wardlake.cli import main
from wardlake.plans import events, inventory, ledger, raw_files
from wardlake.sources.tables import Lake
from wardlake.specs.documents import read_bundled_document


def test_generate_prepare_update_and_report(spark, tmp_path, landing, lake):
    volume = str(tmp_path)
    root = lake.root.uri
    report = str(tmp_path / "report")
    main(
        [
            "generate",
            volume,
            "--run-name",
            "first",
            "--min-records",
            "80",
            "--max-records",
            "80",
        ]
    )
    main(["prepare", volume, "--create-landing-zone"])
    main(["update", str(landing), root, "--silver", "patients, encounters"])
    main(["run", "fault_rates_by_file", root, "--save", report])

    assert lake.read("patients").count() == 80
    rejected_count = lake.read("encounters_quarantine").count()
    assert (
        0
        < rejected_count
        == lake.read("encounters_stage").count() - lake.read("encounters").count()
    )
    assert [
        0 < row.fault_rate < 0.1 for row in spark.read.parquet(report).collect()
    ] == [True] * 6
    summary = events.flow_update_summary(spark, root).filter("flow_name = 'encounters'")
    assert_rows_equal(
        summary.select("final_status", "dropped_records"),
        [("COMPLETED", rejected_count)],
    )
    balances = ledger.charge_balance_check(spark, root)
    assert_rows_equal(
        balances.select("agrees", col("paid") < 0).distinct(),
        [(True, False), (False, True)],
    )
    assert_rows_equal(
        ledger.transfer_pairing(spark, root).select("status").distinct(), [("paired",)]
    )

    write_file(
        tmp_path / "specs/encounters.json",
        [read_bundled_document("encounters_by_header")],
    )
    main(
        [
            "refresh",
            str(landing),
            str(tmp_path / "by_header"),
            "--specs",
            str(tmp_path / "specs"),
        ]
    )
    by_header = Lake(spark, str(tmp_path / "by_header")).read("encounters")
    common_columns = (
        "encounter_id",
        "encounter_start_date",
        "patient_id",
        "payer_coverage",
    )
    assert_rows_equal(
        by_header.select(*common_columns),
        lake.read("encounters_stage").select(*common_columns),
    )


def test_archive_reflects_landed_state_of_runs(spark, tmp_path, lake):
    volume, root = str(tmp_path), lake.root.uri
    main(
        [
            "generate",
            volume,
            "--run-name",
            "born faulty",
            "--max-records",
            "5",
            "--inject-bad-data",
        ]
    )
    write_file(
        tmp_path / "raw/output/csv/sound/encounters.csv", ["Id,PATIENT", *["e,p"] * 500]
    )
    main(["prepare", volume, "--create-landing-zone"])
    write_file(tmp_path / "raw/output/csv/waiting/encounters.csv", ["Id,PATIENT"])
    main(["archive", volume, root, "--with-lines"])

    assert [run.name for run in (tmp_path / "corrupted/output/csv").iterdir()] == [
        "sound"
    ]
    assert_rows_equal(
        inventory.pending_files(spark, root).drop("file_path"),
        [("waiting", "encounters", True, True, 1)],
    )
    assert_rows_equal(
        inventory.run_completeness(spark, root).select("size_mismatches"), [(0,)] * 3
    )
    drift = raw_files.header_drift(spark, root).groupBy("run_name", "status").count()
    assert_rows_equal(drift, [("born faulty", "same", 5), ("sound", "changed", 1)])


def test_malformed_file_exits_with_filename_in_error(lake, landing):
    write_landing_file(landing, "visits", "cut", ["ID,COST", "e1"])
    with pytest.raises(SystemExit, match="cut_visits.csv"):
        main(["refresh", str(landing), lake.root.uri, "--table", "visits"])
