"""Read and write indexed WARC 1.1 archives (ISO 28500).

The writer stores each record's file, offset, length, URL and payload digest in a Parquet index.
To read, filter the index; the selected records are fetched by sorted byte range, coalescing nearby reads.

Null payloads are stored as empty, and payloads are never truncated. Null ids and URLs round-trip
as null. Among pages with identical payloads, including duplicate rows, exactly one becomes the response
record. Other columns are ignored, and empty input produces an empty index and no WARC files.
"""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.functions import draws
from wardlake.llm.binary_files import (
    MAX_GAP_BYTES,
    AtomicPartFile,
    partition_by_file_range,
    read_ranges,
)
from wardlake.llm.rows import (
    build_row_key,
    filter_kept_documents,
    materialize_with_row_ids,
)
from wardlake.llm.tasks import (
    Batches,
    rows_to_batches,
    limit_arrow_batch_size,
    iter_rows,
)
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources.file_tasks import Store
from wardlake.sources.scratch import materialize
from wardlake.sources.storage import Location
from wardlake.sources.stores import store_for_folder

MAX_FILE_BYTES = 1 << 30
MAX_RECORDS_PER_FILE = 50_000

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "refers_to": pa.int64(),
    "refers_to_record": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORDS_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"


@dataclass(frozen=True)
class WarcArchive:
    """A folder with gzipped WARC files in `records` and their Parquet `index`."""

    folder: Location

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "WarcArchive":
        return cls(Location(spark, path))

    def index(self) -> DataFrame:
        return self.folder.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            (self.folder / "index").uri
        )

    def read_records(
        self, selected: DataFrame | None = None, max_gap: int = MAX_GAP_BYTES
    ) -> DataFrame:
        """Read records for the selected index rows (all by default). A mismatch with the index fails the job.

        Revisit records have a null `payload` but carry the size and digest of the original payload.
        """
        entries = (self.index() if selected is None else selected).select(
            *INDEX_SCHEMA.names
        )
        read_partition = partial(
            _read_records, store_for_folder(self.folder / "records"), max_gap
        )
        return partition_by_file_range(entries).mapInArrow(
            read_partition, from_arrow_schema(RECORDS_SCHEMA)
        )

    def read_pages(self, selected: DataFrame | None = None) -> DataFrame:
        """Read `page_id`, `url` and `html` for the selected index rows (all by default). Each payload is read once."""
        entries = self.index() if selected is None else selected
        pages = entries.select(
            "page_id",
            "url",
            coalesce("refers_to_record", "record_id").alias("record_id"),
        )
        responses = self.read_records(
            self.index().join(
                pages.select("record_id").distinct(), "record_id", "left_semi"
            )
        )
        payloads = responses.select(
            "record_id", col("payload").cast("string").alias("html")
        )
        return lookup(pages, payloads.hint("merge"), ["record_id"]).drop("record_id")


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = MAX_FILE_BYTES,
) -> WarcArchive:
    """Write (page_id, url, html) rows to a new archive folder, one record per row.

    Payloads of at least `min_revisit_bytes` are deduplicated: the highest id is the response, the rest are revisits.
    """
    archive = WarcArchive.open(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    limit_arrow_batch_size(pages.sparkSession)
    records = _plan_records(pages, min_revisit_bytes, f"{archive.folder} {date}")
    write_partition = partial(
        _write_files, store_for_folder(archive.folder / "records"), date, file_bytes
    )
    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        (archive.folder / "index").uri
    )
    return archive


def _plan_records(
    pages: DataFrame, min_revisit_bytes: int, capture_id: str
) -> DataFrame:
    """Build response rows with payloads and revisit rows that reference them. Groups digests, not full payloads."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    row_key = build_row_key("page_id", "url", "payload")
    content_hash = sha2("payload", 256)
    metadata_columns = [
        "url",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("sha1"),
    ]
    large_pages = pages.where(length("payload") >= min_revisit_bytes)
    digests = materialize_with_row_ids(
        large_pages.select(*row_key, *metadata_columns, content_hash.alias("content"))
    )
    original = F.max(struct("doc_id", "url", "row")).alias("original")
    groups = digests.groupBy("content").agg(original, count("*").alias("pages"))
    duplicates = lookup(
        digests,
        broadcast_if_small(materialize(groups.where("pages > 1"))),
        ["content"],
        "inner",
    )
    duplicates = duplicates.withColumn("kept", col("row") == col("original.row"))
    responses = filter_kept_documents(pages, row_key, duplicates).select(
        "page_id",
        *metadata_columns,
        "payload",
        draws.uuid(0, capture_id, "page_id", "url", content_hash).alias("record_id"),
    )
    revisits = duplicates.where("NOT kept").select(
        col("doc_id").alias("page_id"),
        "url",
        "payload_bytes",
        "sha1",
        draws.uuid(0, capture_id, "row").alias("record_id"),
        col("original.doc_id").alias("refers_to"),
        col("original.url").alias("refers_to_url"),
        draws.uuid(0, capture_id, "original.doc_id", "original.url", "content").alias(
            "refers_to_record"
        ),
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _encode_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def _build_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    return zlib.compress(
        _build_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR,
        wbits=_GZIP_WBITS,
    )


def _build_warcinfo_record(first_record_id: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, first_record_id).urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: wardlake\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(entry: dict, payload: bytes, date: str) -> bytes:
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": f"<urn:uuid:{entry['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(entry["url"]),
        "WARC-Payload-Digest": f"sha1:{entry['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": entry["page_id"],
    }
    if entry["record_type"] == "revisit":
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:uuid:{entry['refers_to_record']}>",
            "WARC-Refers-To-Target-URI": _encode_uri(entry["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": entry["refers_to"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": entry["payload_bytes"],
    }
    return _build_gzip_member(
        fields, _build_header("HTTP/1.1 200 OK", http_headers) + payload
    )


def _write_files(
    folder: Store, date: str, file_bytes: int, batches: Batches
) -> Batches:
    """Write a partition's records, yielding each file's index rows once the file is complete."""
    rows = iter_rows(batches)
    for file_number, first_row in enumerate(rows):
        file, entries = AtomicPartFile(folder), []
        file.append(_build_warcinfo_record(first_row["record_id"], date))
        for entry in chain([first_row], rows):
            entry["record_type"] = (
                "revisit" if entry["refers_to_record"] else "response"
            )
            entry["payload_digest"] = base64.b32encode(
                bytes.fromhex(entry.pop("sha1"))
            ).decode()
            record = _build_page_record(entry, entry.pop("payload") or b"", date)
            entries.append(
                entry | {"offset": file.append(record), "length": len(record)}
            )
            if file.size >= file_bytes or len(entries) >= MAX_RECORDS_PER_FILE:
                break
        file_name = file.publish(
            f"part-{TaskContext.get().partitionId():05d}-{file_number:03d}", ".warc.gz"
        )
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": file_name} for entry in entries], INDEX_SCHEMA
        )


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(member: bytes) -> dict:
    fields, body = _split_header(zlib.decompress(member, _GZIP_WBITS))
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    page_ids = {
        name: int(fields[name])
        for name in ("Page-ID", "Refers-To-Page-ID")
        if name in fields
    }
    record_ids = {
        name: value[len("<urn:uuid:") : -1]
        for name, value in fields.items()
        if value.startswith("<urn:uuid:")
    }
    record = {
        "page_id": page_ids.get("Page-ID"),
        "record_type": fields["WARC-Type"],
        "record_id": record_ids["WARC-Record-ID"],
    }
    if record["record_type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return record | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    return record | {
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "refers_to_record": record_ids["WARC-Refers-To"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def _read_records(folder: Store, max_gap: int, batches: Batches) -> Batches:
    def iter_records() -> Iterator[dict]:
        for entry, member in read_ranges(folder, iter_rows(batches), max_gap):
            record = _parse_record(member)
            if any(
                record[name] != entry[name] for name in ("record_id", "payload_digest")
            ):
                raise ValueError(
                    f"The record at byte {entry['offset']} of {entry['file']} is not the indexed one."
                )
            yield record | {"url": entry["url"]}

    return rows_to_batches(iter_records(), RECORDS_SCHEMA, "payload")
