"""Test reading and writing WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import coalesce, col, lit, when

from tests.helpers import assert_rows_equal, at, make_dataframe, records, run_sql
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from wardlake.llm import jobs
from wardlake.llm.binary_files import AtomicPartFile, coalesce_ranges
from wardlake.llm.warc import WarcArchive, write_warc
from wardlake.sources.stores import store_for_folder

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def to_pages(docs):
    url = when(col("doc_id") != 2, "http://example.org/é b\r\nWARC-Type: forged")
    return docs.withColumn("url", url).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(odd_docs, tmp_path):
    pages = to_pages(odd_docs)
    archive = write_warc(pages, str(tmp_path))
    assert_rows_equal(
        archive.read_pages(), pages.select("page_id", "url", coalesce("html", lit("")))
    )
    warc_records = records(archive.read_records())
    assert len({record["record_id"] for record in warc_records}) == len(EDGE_CASE_ROWS)
    assert sorted(record["payload_digest"] for record in warc_records) == sorted(
        digest(html) for _, html in EDGE_CASE_ROWS
    )
    revisits = [
        (record["page_id"], record["refers_to"], record["payload_bytes"])
        for record in warc_records
        if record["record_type"] == "revisit"
    ]
    assert sorted(revisits, key=str) == [
        (1, 2, 0),
        (7, 7, 14),
        (None, 2, 0),
        (None, 7, 14),
    ]


def test_empty_input_produces_empty_archive(no_docs, tmp_path):
    assert write_warc(to_pages(no_docs), str(tmp_path)).read_pages().isEmpty()


def test_files_conform_to_warc_spec_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(["é", "é", "longer", "longer"])
    ]
    archive = write_warc(
        make_dataframe(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        3,
        at("2024-03-09"),
        file_bytes=1,
    )
    target_or_type_by_page = {}
    for entry in records(archive.index()):
        content = (tmp_path / "records" / entry["file"]).read_bytes()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        header, body = gzip.decompress(
            content[entry["offset"] :][: entry["length"]]
        ).split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"(\S+): ([^\r]*)", header.decode()))
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            entry["url"],
            "2024-03-09T00:00:00Z",
        )
        assert (
            fields["WARC-Payload-Digest"] == f"sha1:{digest(rows[entry['page_id']][2])}"
        )
        target_or_type_by_page[entry["page_id"]] = fields.get(
            "WARC-Refers-To-Target-URI", fields["WARC-Type"]
        )
    assert target_or_type_by_page == {
        0: "response",
        1: "response",
        2: "http://example.org/3",
        3: "response",
    }


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    rows = [
        (page_id, f"u{page_id}", generate_text(page_id, 50)) for page_id in range(6)
    ]
    index = write_warc(
        make_dataframe(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    ).index()
    corrupt_entry = index.filter("page_id = 3").first()
    with (tmp_path / "records" / corrupt_entry.file).open("r+b") as file:
        file.seek(corrupt_entry.offset + 50)
        file.write(bytes(20))
    archive = WarcArchive.open(spark, str(tmp_path))
    assert_rows_equal(
        archive.read_pages(index.filter("url != 'u3'")), rows[:3] + rows[4:]
    )
    with pytest.raises(PythonException):
        archive.read_records().collect()


def test_coalesces_nearby_ranges_within_gap_and_size_limits():
    byte_ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 500), (540, 1)]
    reads = coalesce_ranges(
        ({"offset": offset, "length": length} for offset, length in byte_ranges),
        max_gap=5,
        max_read=100,
    )
    assert [(start, end, len(group)) for start, end, group in reads] == [
        (0, 30, 3),
        (36, 40, 1),
        (40, 540, 1),
        (540, 541, 1),
    ]


def test_publish_is_idempotent_and_does_not_overwrite_other_files(volume, tmp_path):
    for content in (b"same", b"same", b"other"):
        file = AtomicPartFile(store_for_folder(volume))
        file.append(content)
        file.publish("part", ".bin")
    assert sorted(path.read_bytes() for path in tmp_path.iterdir()) == [
        b"other",
        b"same",
    ]


def test_round_trip_job_reports_metadata_for_every_page(spark, data_dir):
    pages = run_sql(
        data_dir, "SELECT *, max(page_id) OVER (PARTITION BY html) AS last FROM pages"
    ).to_pylist()
    expected = [
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        + (
            ("response", None)
            if page["last"] == page["page_id"]
            else ("revisit", page["last"])
        )
        for page in pages
    ]
    assert_rows_equal(jobs.warc_round_trip(spark, data_dir).drop("url"), expected)
