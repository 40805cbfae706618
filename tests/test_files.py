"""Test file listing, line numbering, and writing and copying to exact file names."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, when

from tests.helpers import assert_rows_equal, at, make_dataframe, write_file
from wardlake.production.listings import folder_inventory
from wardlake.sources import file_tasks, files, replay
from wardlake.sources.storage import Location
from wardlake.sources.stores import store_for_uri, store_for_folder

LINES = ["Id,name", "", "é,明", "x" * 70_000, *(f"{number},a" for number in range(30))]
CONTENT = "".join(f"{line}\n" for line in LINES).encode()
MODIFIED_AT = at("2024-03-09T10:15")


def make_line_rows(file_path: str) -> list[tuple]:
    return [
        (file_path, line_no, MODIFIED_AT, line)
        for line_no, line in enumerate(LINES, start=1)
    ]


def make_lines_df(spark, rows):
    return make_dataframe(
        spark,
        rows,
        "file_path string, line_no bigint, file_time timestamp, value string",
    )


def list_logical_files(root: Location):
    return files.group_parts_by_file(files.list_parts(root))


@pytest.mark.parametrize("lines_per_part", [1000, 7])
def test_lines_round_trip_through_single_plain_file(
    spark, volume, tmp_path, lines_per_part
):
    name = "_a b/[é]+50%.csv"
    files.write_files(
        make_lines_df(spark, make_line_rows(name)[::-1]), volume, lines_per_part
    )
    assert (tmp_path / name).read_bytes() == CONTENT
    assert [path.name for path in tmp_path.iterdir()] == ["_a b"]
    assert_rows_equal(
        files.read_numbered_lines(list_logical_files(volume), volume, 35_040),
        make_line_rows(name),
    )


def test_does_not_overwrite_existing_file(spark, volume, tmp_path):
    write_file(tmp_path / "x.csv", ["earlier"])
    files.write_files(make_lines_df(spark, make_line_rows("x.csv")), volume)
    assert (tmp_path / "x.csv").read_bytes() == b"earlier\n"


def test_rejects_path_traversal(spark, volume, tmp_path):
    with pytest.raises(PythonException, match="not a path below"):
        files.write_files(
            make_lines_df(spark, make_line_rows("../x.csv")), volume / "inner"
        )
    assert not (tmp_path / "x.csv").exists()


@pytest.mark.parametrize(
    "content",
    [b"", CONTENT, b"a\r\nno final line break"],
    ids=["empty", "long", "unfinished"],
)
def test_copy_preserves_content_and_mtime(volume, tmp_path, content):
    source = write_file(tmp_path / "from/x.csv", [])
    source.write_bytes(content)
    counts = files.copy_files(
        list_logical_files(volume).withColumn("file_path", lit("y.csv")),
        volume,
        volume / "to",
    )
    copy = tmp_path / "to/y.csv"
    assert copy.read_bytes() == content
    assert copy.stat().st_mtime == pytest.approx(source.stat().st_mtime, abs=1e-5)
    assert_rows_equal(counts, [("y.csv", len(content.splitlines()), len(content))])


def test_large_file_is_copied_and_counted_in_byte_ranges(volume, tmp_path, monkeypatch):
    (tmp_path / "x.csv").write_bytes(CONTENT * 3)
    original_join_parts = file_tasks.join_parts

    def join_parts_with_size_check(store, staging_dir, batches):
        for batch in batches:
            assert all(
                store.open(part).size() < 2 * len(CONTENT)
                for part in batch["sources"][0].as_py()
            )
            yield from original_join_parts(store, staging_dir, iter([batch]))

    monkeypatch.setattr(file_tasks, "join_parts", join_parts_with_size_check)
    counts = files.copy_files(
        list_logical_files(volume).withColumn("file_path", lit("y.csv")),
        volume,
        volume,
        20_000,
    )
    assert (tmp_path / "y.csv").read_bytes() == CONTENT * 3
    assert_rows_equal(counts, [("y.csv", 3 * len(LINES), 3 * len(CONTENT))])


def test_inserts_missing_newline_between_parts(volume, tmp_path):
    for part_index, content in enumerate([b"Id\na", b"Id\n", b"Id\nb", b"Id\n"]):
        write_file(tmp_path / f"x.csv/part-{part_index}.csv", []).write_bytes(content)
    files_df = list_logical_files(volume)
    copied = files.copy_files(
        files_df.withColumn("file_path", lit("copied.csv")), volume, volume
    )
    files.rewrite_files(
        files_df.withColumn("file_path", lit("rewritten.csv")),
        volume,
        lambda lines: lines,
    )
    assert (
        (tmp_path / "copied.csv").read_text()
        == (tmp_path / "rewritten.csv").read_text()
        == "Id\na\nb"
    )
    assert_rows_equal(copied, [("copied.csv", 3, 6)])


def test_merges_part_files_with_single_header(volume, tmp_path):
    for part_index, lines in enumerate([[], ["Id", "a"], ["Id"], ["Id", "b"], ["c"]]):
        write_file(tmp_path / f"x.csv/part-{part_index}.csv", lines)
    files_df = list_logical_files(volume)
    files.copy_files(
        files_df.withColumn("file_path", lit("copied.csv")), volume, volume
    )
    files.rewrite_files(
        files_df.withColumn("file_path", lit("rewritten.csv")),
        volume,
        lambda lines: lines,
    )
    assert (
        (tmp_path / "copied.csv").read_text()
        == (tmp_path / "rewritten.csv").read_text()
        == "Id\na\nb\nc\n"
    )


def test_multipart_rewrite_preserves_unmodified_bytes(volume, tmp_path):
    (tmp_path / "x.csv").write_bytes(b"a\r\n\xff not UTF-8\n" + CONTENT + b"a")

    def transform(lines):
        return lines.withColumn(
            "value", when(col("value") == "a", "bb").otherwise(col("value"))
        )

    counts = files.rewrite_files(
        list_logical_files(volume).withColumn("file_path", lit("y.csv")),
        volume,
        transform,
        20_000,
    )
    expected = b"bb\r\n\xff not UTF-8\n" + CONTENT + b"bb"
    assert (tmp_path / "y.csv").read_bytes() == expected
    assert_rows_equal(counts, [("y.csv", len(LINES) + 3, len(expected), 2)])


def test_folder_inventory_includes_empty_and_multipart_files(spark, tmp_path):
    run = "2024_12_05T02_33_20Z"
    ignored_files = [
        "A.CSV",
        "x.csv.tmp",
        "old/x.csv",
        "data_quality_output/SUCCESS.txt",
        "big.csv/_SUCCESS",
    ]
    for name in [
        "résumé notes.v2.csv",
        "big.csv/part-0.csv",
        "big.csv/part-1.csv",
        *ignored_files,
    ]:
        write_file(tmp_path / "raw/output/csv" / run / name, ["ab"])
    write_file(tmp_path / "raw/output/csv" / run / "empty.csv", [])
    run_time = at("2024-12-05T02:33:20")
    assert_rows_equal(
        folder_inventory(spark, str(tmp_path)).select(
            "run_time", "landing_path", "file_size", "modified_at"
        ),
        [
            (run_time, f"landing/{entity}/{run}_{entity}.csv", size, at("2024-06-01"))
            for entity, size in (("résumé notes", 3), ("big", 6), ("empty", 0))
        ],
    )


def test_task_retries_after_publish_are_idempotent(volume, tmp_path):
    task_args = store_for_folder(volume), "_drafts"
    common_fields = {"file_path": "x.csv", "micros": 0, "is_changed": False}
    lines = pa.RecordBatch.from_pylist(
        [common_fields | {"part": i // 2, "text": f"{i}\n"} for i in range(3)]
    )
    for _ in range(2):
        next(file_tasks.write_parts(*task_args, iter([lines])))
        parts = pa.Table.from_batches(
            file_tasks.write_parts(*task_args, iter([lines[:1], lines[1:]]))
        ).to_pylist()
        file_batch = pa.RecordBatch.from_pylist(
            [parts[0] | {"sources": [part["source"] for part in parts]}]
        )
        list(file_tasks.join_parts(*task_args, iter([file_batch, file_batch])))
        assert (tmp_path / "x.csv").read_text() == "0\n1\n2\n"
        assert [part["line_count"] for part in parts] == [2, 1]


def test_replay_falls_back_to_hadoop_to_set_mtime(spark, lake, monkeypatch):
    monkeypatch.setattr(file_tasks.Store, "keeps_times", False)
    archive = make_lines_df(spark, make_line_rows("")).withColumns(
        {"run_name": lit("r"), "entity": lit("x")}
    )
    (landing,) = replay.replay_landing(archive, lake, deliveries=1)
    assert (
        Path(landing.removeprefix("file:"), "x/r_x.csv").stat().st_mtime
        == MODIFIED_AT.timestamp()
    )


def test_cloud_stores_use_session_hadoop_config():
    # These are dummy credentials for testing.
    hadoop_conf = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.ward.access.key": "for this bucket",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.endpoint": "store.example",
        "fs.azure.account.key.clinic.dfs.example": "key",
    }

    def get_settings(prefix: str) -> dict[str, str]:
        return {
            name.removeprefix(prefix): value
            for name, value in hadoop_conf.items()
            if name.startswith(prefix)
        }

    s3, azure = (
        store_for_uri(uri, get_settings)
        for uri in ("s3a://ward/a b", "abfss://ward@clinic.dfs.example/a b")
    )
    assert s3.path("x.csv") == azure.path("x.csv") == "ward/a b/x.csv"
    expected = {
        "access_key": "for this bucket",
        "secret_key": "secret",
        "endpoint_override": "store.example",
    }
    assert s3.connect.keywords == expected | {"scheme": "https"}
    assert (azure.connect.args, azure.connect.keywords) == (
        ("clinic",),
        {"account_key": "key"},
    )
    assert store_for_uri("other://host:1/a", get_settings).connect.keywords == {
        "extra_conf": hadoop_conf
    }
