"""Tests for table storage and scratch space."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from tests.helpers import assert_rows_equal, get_executed_plan, make_dataframe
from wardlake.sources import buckets, tables
from wardlake.sources.catalog import register_lake
from wardlake.sources.scratch import materialize
from wardlake.sources.storage import Location
from wardlake.sources.tables import Definition, Lake

TABLE_SCHEMA = "key string, value string, sequence int"


@pytest.fixture
def frame(spark):
    return lambda *rows: make_dataframe(spark, list(rows), TABLE_SCHEMA).coalesce(1)


@pytest.fixture
def keyed(lake):
    definition = Definition(
        StructType.fromDDL(TABLE_SCHEMA),
        "It's keyed.",
        {"quality": "silver"},
        ["key"],
        ["sequence"],
        ["sequence"],
    )
    return lake.table("keyed").define(definition)


def test_append_is_idempotent_per_label(lake, spark):
    for _ in range(2):
        lake.table("numbers").append(spark.range(2), "first")
    lake.table("numbers").append(spark.range(1), "second")
    assert_rows_equal(lake.read("numbers"), [(0,), (0,), (1,)])


def test_failed_write_commits_no_rows(lake, spark):
    table = lake.table("numbers")
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("no")).alias("id")
    )
    with pytest.raises(Exception, match="no"):
        table.append(failing_df, "batch")
    assert_rows_equal(table.read(), [])
    table.append(spark.range(1), "batch")
    assert_rows_equal(table.read(), [(0,)])


def test_overwrite_preserves_reader_snapshot(lake, spark):
    before_df = lake.store("numbers", spark.range(2))
    after_df = lake.store("numbers", before_df.select((col("id") + 10).alias("id")))
    assert_rows_equal(before_df, [(0,), (1,)])
    assert_rows_equal(
        lake.store("numbers", after_df.selectExpr("string(id) AS id")),
        [("10",), ("11",)],
    )
    assert_rows_equal(after_df, [(10,), (11,)])


def test_merge_keeps_latest_row_per_key_and_hides_sequence_column(lake, keyed, frame):
    keyed.merge(frame(("a", "first", 5), (None, "no key", None), ("c", "alone", 1)))
    keyed.merge(
        frame(("a", "late", 4), (None, None, 1), ("b", "old", 1), ("b", "new", 2)),
        "second",
    )
    assert_rows_equal(
        lake.read("keyed"), [("a", "first"), (None, None), ("b", "new"), ("c", "alone")]
    )


def generate_rows(spark, count: int, sequence: int = 5):
    return spark.range(count).selectExpr(
        "string(id) AS key", "md5(string(id)) AS value", f"{sequence} AS sequence"
    )


@pytest.mark.parametrize("few_rows", [10, 10_000], ids=["large table", "small table"])
def test_merge_rewrites_only_affected_buckets(
    spark, keyed, frame, monkeypatch, few_rows
):
    monkeypatch.setattr(tables, "FEW_ROWS", few_rows)
    keyed.merge(generate_rows(spark, 2000))
    keyed.merge(frame(("1", "newer", 6)))
    assert sorted(keyed.version().holders.values()) == [1, 1, 1, 2]
    assert len(keyed.obsolete_folders()) == 1
    input_files = keyed.stored_rows_for(frame(("1", None, None))).inputFiles()
    assert (
        len(
            {Path(file).parent for file in input_files if buckets.BUCKET_COLUMN in file}
        )
        == 1
    )
    keyed.merge(frame(("2", "older", 4), (None, "new", 1)))
    assert keyed.read().count() == 2001
    assert_rows_equal(
        keyed.read().filter("length(value) < 32"), [("1", "newer"), (None, "new")]
    )


def test_large_merge_shuffles_only_key_and_sequence_columns(
    spark, keyed, frame, monkeypatch, shuffled_columns
):
    monkeypatch.setattr(tables, "FEW_ROWS", 10)
    keyed.merge(generate_rows(spark, 200))
    batch_df = frame(
        ("1", "newer", 6),
        ("1", "newer", 6),
        ("2", "older", 4),
        ("3", "undated", None),
        (None, "new", None),
    )
    for _ in range(2):
        keyed.merge(batch_df)
    assert "key" in shuffled_columns and "value" not in shuffled_columns
    unchanged_df = generate_rows(spark, 200).filter("key != '1'")
    assert_rows_equal(
        keyed.stored_rows(),
        unchanged_df.union(frame(("1", "newer", 6), (None, "new", None))),
    )


def test_write_to_many_buckets_does_not_shuffle_existing_rows(
    spark, keyed, frame, monkeypatch, shuffled_columns
):
    monkeypatch.setattr(tables, "FEW_ROWS", 10)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 25)
    keyed.merge(generate_rows(spark, 100))
    shuffled_columns.clear()
    keyed.revise(
        frame(("1", None, None)),
        lambda existing_df: existing_df.selectExpr("key", "sequence + 1 AS sequence"),
    )
    assert keyed.version().buckets == 8
    assert "key" in shuffled_columns and "value" not in shuffled_columns
    assert_rows_equal(
        keyed.stored_rows(),
        generate_rows(spark, 100).filter("key != '1'").union(frame(("1", None, 6))),
    )
    assert_rows_equal(
        keyed.stored_rows_for(frame(("7", None, None))),
        generate_rows(spark, 100).filter("key = '7'"),
    )


def test_merged_table_is_read_with_plain_scan_from_python_and_sql(spark, lake, keyed):
    for sequence in range(9):
        keyed.merge(
            spark.sql(
                f"SELECT 'k{sequence % 2}' AS key, 'v{sequence}' AS value, {sequence} AS sequence"
            )
        )
    register_lake(lake, "scanned")
    for df in (lake.read("keyed"), spark.table("scanned.keyed")):
        assert_rows_equal(df, [("k0", "v8"), ("k1", "v7")])
        plan = get_executed_plan(df.filter("value = 'v8'"))
        assert (
            "Exchange" not in plan
            and "Window" not in plan
            and "EqualTo(value,v8)" in plan
        )


def test_buckets_split_on_table_growth_but_not_on_updates(spark, keyed, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 25)
    for sequence in range(3):
        keyed.merge(generate_rows(spark, 50, sequence))
    assert keyed.version().buckets == 4
    keyed.merge(generate_rows(spark, 300, 1))
    assert keyed.version().buckets == 16
    assert_rows_equal(
        keyed.stored_rows().groupBy("sequence").count(), [(2, 50), (1, 250)]
    )


def test_concurrent_write_conflict_rejects_later_commit(lake, keyed, frame):
    def simulate_concurrent_write(existing_df):
        lake.table("keyed").merge(frame(("a", "first", 1)))
        return frame(("b", "second", 1))

    with pytest.raises(RuntimeError, match="Another job"):
        keyed.revise(frame(("b", None, None)), simulate_concurrent_write)
    assert_rows_equal(keyed.read(), [("a", "first")])


def test_streaming_source_table_cannot_be_overwritten(lake, spark):
    table = lake.table("bronze")
    table.append(spark.range(2))
    with pytest.raises(ValueError, match="cannot be replaced"):
        table.replace(table.read())
    lake.store("replaced", spark.range(2))
    with pytest.raises(ValueError, match="cannot be streamed"):
        lake.table("replaced").stream()


def test_append_avoids_directory_listing(lake, spark, monkeypatch):
    table = lake.table("log")
    table.append(spark.range(1))
    monkeypatch.delattr(Location, "names")
    table.append(spark.range(1), "batch")
    table.append_record({"id": 7}, "record")
    assert_rows_equal(table.read(), [(0,), (0,), (7,)])


def test_clustered_append_range_partitions_files_and_splits_skewed_key(
    scattered, tmp_path
):
    df = scattered.range(600).selectExpr(
        "id", "named_struct('path', if(id % 2 = 0, 'hot', string(id % 7))) AS file"
    )
    Lake(scattered, str(tmp_path)).table("lines").append(df, cluster_by="file.path")
    table = Lake(scattered, str(tmp_path)).table("lines")
    keys_per_file = [
        [struct["path"] for struct in pq.read_table(file)["file"].to_pylist()]
        for file in sorted(table.read().inputFiles())
    ]
    cluster_keys = [key for keys in keys_per_file for key in keys]
    assert table.definition.cluster_by == ["file.path"]
    assert cluster_keys == sorted(cluster_keys) and len(cluster_keys) == 600
    assert max(map(len, keys_per_file)) < 300


def test_non_empty_table_allows_only_additive_schema_changes(lake, keyed, frame):
    keyed.merge(frame(("a", "x", 1)))
    keyed.define(
        replace(
            keyed.definition, schema=StructType.fromDDL(f"{TABLE_SCHEMA}, added int")
        )
    )
    assert_rows_equal(lake.read("keyed"), [("a", "x", None)])
    with pytest.raises(ValueError, match="full refresh"):
        keyed.define(replace(keyed.definition, keys=["value"]))
    with pytest.raises(ValueError, match="other"):
        keyed.append(frame().withColumn("other", lit(1)))


def test_tables_are_registered_in_catalog_with_comments_and_properties(
    spark, lake, keyed, frame
):
    for sequence, value in enumerate(["old", "new"]):
        keyed.merge(frame(("a", value, sequence)))
        lake.store("replaced", spark.range(sequence + 1))
        lake.table("appended").define(
            Definition(StructType.fromDDL("id bigint COMMENT 'Counts.'"))
        )
        register_lake(lake, "ward")
        lake.table("appended").append(spark.range(1))
    for name in lake.names():
        assert_rows_equal(spark.table(f"ward.{name}"), lake.read(name))
    assert_rows_equal(
        spark.sql("DESCRIBE ward.appended"), [("id", "bigint", "Counts.")]
    )
    assert spark.catalog.getTable("ward.keyed").description == "It's keyed."
    assert_rows_equal(
        spark.sql("SHOW TBLPROPERTIES ward.keyed ('quality')"), [("quality", "silver")]
    )


def test_register_lake_does_not_overwrite_unrelated_tables(spark, lake, keyed):
    spark.sql("CREATE DATABASE shared")
    spark.sql("CREATE VIEW shared.keyed AS SELECT 1 AS theirs")
    with pytest.raises(ValueError, match="does not belong"):
        register_lake(lake, "shared")
    assert_rows_equal(spark.table("shared.keyed"), [(1,)])


def test_rejects_path_traversal_and_unknown_table_names(lake):
    with pytest.raises(ValueError):
        lake.table("../elsewhere")
    with pytest.raises(LookupError):
        lake.read("missing")


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", tmp_path.as_uri())
    files = materialize(session.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file:")).resolve().is_relative_to(tmp_path)
        for file in files
    )
