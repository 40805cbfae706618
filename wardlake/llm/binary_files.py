"""Idempotent binary file writes and byte-range reads for use inside Spark tasks."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from wardlake.sources.file_tasks import Store

MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20


class AtomicPartFile:
    """A part file that `publish` commits atomically, under a name ending in its content hash.

    A retried task can therefore only overwrite a file with identical content.
    """

    def __init__(self, store: Store):
        self._folder = store
        self._draft = f"_draft-{uuid4().hex}"
        self._sink = store.create(self._draft)
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> int:
        """Append the bytes and return their offset in the file."""
        self._sink.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content)

    def publish(self, prefix: str, extension: str) -> str:
        self._sink.close()
        name = f"{prefix}-{self._digest.hexdigest()[:16]}{extension}"
        self._folder.move(self._draft, name)
        return name


def partition_by_file_range(entries: DataFrame) -> DataFrame:
    """Repartition rows by `file` and `offset` range, and sort each partition by file and offset."""
    offset_bucket = floor(col("offset") / MAX_READ_BYTES)
    # An explicit partition count prevents AQE coalescing: the rows are small, but each one triggers a lot of I/O.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries.repartition(
        num_partitions, "file", offset_bucket
    ).sortWithinPartitions("file", "offset")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[tuple[int, int, list[dict]]]:
    """Coalesce a file's sorted entries into (start, end, entries) reads with no gap larger than `max_gap` bytes."""
    start, end, group = 0, 0, []
    for entry in entries:
        entry_start = entry["offset"]
        entry_end = entry["offset"] + entry["length"]
        if group and (entry_start - end > max_gap or entry_end - start > max_read):
            yield start, end, group
            group = []
        start, end = (start, max(end, entry_end)) if group else (entry_start, entry_end)
        group.append(entry)
    if group:
        yield start, end, group


def read_ranges(
    store: Store, entries: Iterable[dict], max_gap: int = MAX_GAP_BYTES
) -> Iterator[tuple[dict, bytes]]:
    """Yield each sorted (file, offset, length) entry with its bytes. Nearby ranges are fetched in one read."""
    for name, file_entries in groupby(entries, itemgetter("file")):
        with store.open(name) as source:
            for start, end, group in coalesce_ranges(
                file_entries, max_gap, MAX_READ_BYTES
            ):
                content = source.read_at(end - start, start)
                if len(content) != end - start:
                    raise ValueError(f"{name} is shorter than its index says.")
                for entry in group:
                    yield entry, content[
                        entry["offset"]
                        - start : entry["offset"]
                        - start
                        + entry["length"]
                    ]
