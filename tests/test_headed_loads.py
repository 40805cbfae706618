"""Tests for header-based ingestion, using real landing files with synthetic records and errors."""

from datetime import date

import pytest

from tests.helpers import assert_rows_equal, write_landing_file
from wardlake.plans.events import rule_outcomes
from wardlake.sources.tables import Lake
from wardlake.specs import parse_spec
from wardlake.streaming import headed
from wardlake.streaming.evolving import get_header_columns, ingest_evolving

PROVENANCE_COLUMNS = ("file_metadata", "ingest_time")


def test_schema_is_inferred_once_and_later_type_mismatches_are_rescued(lake, landing):
    write_landing_file(
        landing,
        "visits",
        "a",
        ["Id, day ,COST", "e1, 2024-03-09 ,10", "", "Id, day ,COST", "e2,,-3"],
    )
    headed.ingest_strict(lake, str(landing), "visits")
    write_landing_file(landing, "visits", "b", ["ID,DAY,COST", "e3,soon,1.5"])
    bronze_df = (
        headed.ingest_strict(lake, str(landing), "visits")
        .read()
        .drop(*PROVENANCE_COLUMNS)
    )
    assert (
        bronze_df.schema.simpleString()
        == "struct<ID:string,DAY:date,COST:bigint,_rescued_data:string>"
    )
    assert_rows_equal(
        bronze_df,
        [
            ("e1", date(2024, 3, 9), 10, None),
            ("e2", None, -3, None),
            ("e3", None, None, '{"DAY":"soon","COST":"1.5"}'),
        ],
    )


@pytest.mark.parametrize("remedy", ["take away", "set aside"])
def test_bad_files_fail_ingestion_until_removed_or_quarantined(lake, landing, remedy):
    write_landing_file(landing, "visits", "good", ["ID,COST", "e1,1"])
    bad_files = [
        write_landing_file(landing, "visits", "wide", ["ID,COST", "e2,2", "e3,3,3"]),
        write_landing_file(landing, "visits", "odd", ["COST,ID"]),
    ]
    with pytest.raises(
        headed.BadFilesError,
        match=r"odd_visits.csv \(bad_header\), .*wide_visits.csv \(malformed\)",
    ):
        headed.ingest_strict(lake, str(landing), "visits")
    assert not any(lake.table(name).is_written() for name in lake.names())
    for file in bad_files if remedy == "take away" else ():
        file.unlink()
    for _ in range(2):
        bronze_table = headed.ingest_strict(
            lake, str(landing), "visits", set_aside_bad_files=remedy == "set aside"
        )
    assert_rows_equal(bronze_table.read().select("ID"), [("e1",)])


def test_bad_files_error_points_to_complete_listing(spark, lake, landing):
    bad_files = [
        write_landing_file(landing, "visits", f"run{i}", ["ID,COST", "e1"])
        for i in range(25)
    ]
    with pytest.raises(headed.BadFilesError, match="25 file") as exc_info:
        headed.ingest_strict(lake, str(landing), "visits")
    assert str(exc_info.value).endswith(exc_info.value.listing)
    assert_rows_equal(
        spark.read.parquet(exc_info.value.listing).select("file"),
        [(f"file:{file}",) for file in bad_files],
    )


def test_file_split_across_partitions_is_validated_as_a_whole(spark, lake, landing):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10")
    for run_name, last_line in (("sound", "e3,3"), ("cut", "e3")):
        write_landing_file(
            landing, "visits", run_name, ["ID,COST", "e1,1", "e2,2", last_line]
        )
    bronze_table = headed.ingest_strict(
        Lake(session, lake.root.uri), str(landing), "visits", set_aside_bad_files=True
    )
    assert_rows_equal(bronze_table.read().select("COST"), [(1,), (2,), (3,)])
    assert_rows_equal(
        lake.read("visits_bronze_files").select("status", "data_lines"),
        [("loaded", 3), ("malformed", 3)],
    )


def test_append_conformed_is_idempotent_and_supports_full_refresh(lake, landing):
    spec = parse_spec(
        {
            "name": "visits",
            "ddl": {
                "specification": "id STRING, patient STRING, CONSTRAINT named EXPECT (patient IS NOT NULL)"
            },
            "as_select": "KEY as id\n,WHO as patient",
            "pkeys": "KEY",
            "sequence_by": "file_metadata.file_modification_time",
            "stored_as": "SCD TYPE 1",
        }
    )
    write_landing_file(landing, "visits", "a", ["KEY,WHO", "007,", "007,p1"])
    headed.ingest_for_spec(lake, str(landing), spec)
    for full_refresh in (False, False, True):
        assert_rows_equal(
            headed.append_conformed(lake, spec, full_refresh).read(),
            [("007", None), ("007", "p1")],
        )
    assert_rows_equal(
        rule_outcomes(lake.read("flow_events")).select(
            "dropped_records", "failed_records"
        ),
        [(0, 1), (0, 1)],
    )


def test_schema_evolves_as_headers_change(lake, landing):
    write_landing_file(landing, "notes", "a", ["A,B", "1, 2 ", "too short"])
    ingest_evolving(lake, str(landing), "notes")
    write_landing_file(landing, "notes", "b", ["c.d,a,A,ingest_time", "3,4,5,6"])
    for _ in range(2):
        bronze_table = ingest_evolving(lake, str(landing), "notes")
    assert get_header_columns(bronze_table) == {
        "A": "A",
        "B": "B",
        "A#2": "A",
        "C.D": "C.D",
        "INGEST_TIME#1": "INGEST_TIME",
    }
    assert_rows_equal(
        bronze_table.read().drop(*PROVENANCE_COLUMNS),
        [("1", "2", None, None, None), ("4", None, "5", "3", "6")],
    )
    quarantined_df = lake.read("notes_bronze_set_aside").select(
        "file_metadata.file_name", "value"
    )
    assert_rows_equal(quarantined_df, [("a_notes.csv", "too short")])


def test_headerless_file_is_quarantined_and_very_wide_file_is_loaded(lake, landing):
    write_landing_file(
        landing, "notes", "headless", ["2024-03-09,007,cough", "2024-03-10,008,fever"]
    )
    write_landing_file(
        landing,
        "notes",
        "wide",
        [",".join(f"C{i}" for i in range(2001)), "," * 2000 + "last"],
    )
    bronze_table = ingest_evolving(lake, str(landing), "notes")
    assert len(get_header_columns(bronze_table)) == 2001
    assert_rows_equal(bronze_table.read().select("C2000"), [("last",)])
    assert_rows_equal(
        lake.read("notes_bronze_set_aside").select("file_metadata.file_name"),
        [("headless_notes.csv",)] * 2,
    )
