"""Executor-side `mapInArrow` functions for `wardlake.sources.files`.

They are idempotent, because Spark retries tasks after losing an executor. Content is written to a
unique temp file and renamed when complete, and existing target files are not overwritten.
"""

import hashlib
import itertools
import os
import posixpath
import re
import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

COUNT_COLUMNS = ("line_count", "byte_count", "changed_lines")
LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "micros": pa.int64(),
    }
)
WRITE_RESULT_SCHEMA = pa.schema(
    {"file_path": pa.string()} | dict.fromkeys(COUNT_COLUMNS, pa.int64())
)
TEMP_PART_SCHEMA = pa.schema(
    [
        *WRITE_RESULT_SCHEMA,
        ("part", pa.int64()),
        ("source", pa.string()),
        ("micros", pa.int64()),
    ]
)
RANGE_COLUMNS = ("first_source", "source", "start", "end")

# Temp, marker and checksum files created by this library and Spark's writers. Listings exclude only these.
_INTERNAL_FILE_PATTERN = re.compile(
    r"_draft-[0-9a-f]{32}|_temporary|_SUCCESS|\..+\.crc"
)

_BUFFER_BYTES = 4 << 20
_PROBE_BYTES = 64 << 10
_LINES_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Store:
    """A folder, represented by an Arrow file system factory and a base path."""

    connect: Callable[[], fs.FileSystem]
    base: str

    @cached_property
    def files(self) -> fs.FileSystem:
        return self.connect()

    @property
    def keeps_times(self) -> bool:
        """Whether tasks can set modification times, which requires a mounted file system."""
        return self.connect is fs.LocalFileSystem

    def path(self, relative_path: str) -> str:
        if {"", ".", ".."} & set(relative_path.split("/")):
            raise ValueError(f"{relative_path!r} is not a path below {self.base}.")
        return f"{self.base}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        return (
            self.files.get_file_info(self.path(relative_path)).type
            != fs.FileType.NotFound
        )

    def open(self, relative_path: str) -> pa.NativeFile:
        return self.files.open_input_file(self.path(relative_path))

    def create(self, relative_path: str) -> pa.NativeFile:
        self.files.create_dir(posixpath.dirname(self.path(relative_path)))
        return self.files.open_output_stream(
            self.path(relative_path), compression=None, buffer_size=1 << 20
        )

    def move(self, source: str, target: str, micros: int | None = None) -> None:
        if micros is not None and self.keeps_times:
            os.utime(self.path(source), ns=(micros * 1000,) * 2)
        self.files.create_dir(posixpath.dirname(self.path(target)))
        self.files.move(self.path(source), self.path(target))


def list_folders(store: Store, recursive: bool, batches: Batches) -> Batches:
    """Expand each folder row into the folder's entries. File rows pass through unchanged."""
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(LISTING_SCHEMA)
        for folder in batch.filter(batch["is_folder"])["path"].to_pylist():
            selector = fs.FileSelector(
                posixpath.join(store.base, folder),
                allow_not_found=True,
                recursive=recursive,
            )
            entries = (
                {
                    "path": posixpath.relpath(info.path, store.base),
                    "is_folder": not info.is_file,
                    "size": info.size,
                    "micros": (info.mtime_ns or 0) // 1000,
                }
                for info in store.files.get_file_info(selector)
            )
            visible_entries = [
                entry
                for entry in entries
                if not any(
                    map(_INTERNAL_FILE_PATTERN.fullmatch, entry["path"].split("/"))
                )
            ]
            yield pa.RecordBatch.from_pylist(visible_entries, LISTING_SCHEMA)


def _next_line_start(source: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line start at or after `offset`, or the file size if there is none."""
    while 0 < offset < source.size():
        newline_index = source.read_at(_PROBE_BYTES, offset - 1).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index
        offset += _PROBE_BYTES
    return min(offset, source.size())


def _read_first_line(store: Store, name: str) -> bytes:
    with store.open(name) as source:
        return source.read_at(_next_line_start(source, 1), 0)


def _read_line_chunks(
    store: Store, first_source: str, source: str, start: int = 0, end: int = 1 << 62
) -> Iterator[bytes]:
    """Yield chunks of the lines that start in a byte range, skipping a header repeated from `first_source`."""
    if (
        not start
        and source != first_source
        and _read_first_line(store, source) == _read_first_line(store, first_source)
    ):
        start = 1
    with store.open(source) as file:
        offset, end = _next_line_start(file, start), _next_line_start(file, end)
        while offset < end:
            chunk_end = min(_next_line_start(file, offset + _BUFFER_BYTES), end)
            yield file.read_at(chunk_end - offset, offset)
            offset = chunk_end


def read_ranges(store: Store, batches: Batches) -> Batches:
    """Expand each byte range into one row per line.

    `RANGE_COLUMNS` are replaced by the line's `index` in the range and its `text`, including the line break.
    """
    for batch in batches:
        passthrough = batch.drop_columns(RANGE_COLUMNS)
        for row_index, byte_range in enumerate(batch.select(RANGE_COLUMNS).to_pylist()):
            line_index = 0
            for chunk in _read_line_chunks(store, **byte_range):
                newline_positions = np.flatnonzero(
                    np.frombuffer(chunk, np.uint8)[:-1] == ord("\n")
                )
                offsets = pa.py_buffer(
                    np.concatenate([[0], newline_positions + 1, [len(chunk)]]).astype(
                        np.int32
                    )
                )
                lines = pa.Array.from_buffers(
                    pa.binary(),
                    len(newline_positions) + 1,
                    [None, offsets, pa.py_buffer(chunk)],
                )
                for start in range(0, len(lines), _LINES_PER_BATCH):
                    batch_lines = lines[start : start + _LINES_PER_BATCH]
                    repeated_rows = passthrough.take(
                        np.full(len(batch_lines), row_index)
                    )
                    indexed_rows = repeated_rows.append_column(
                        "index", pa.array(line_index + np.arange(len(batch_lines)))
                    )
                    yield indexed_rows.append_column("text", batch_lines)
                    line_index += len(batch_lines)


def _write_temp_file(store: Store, drafts: str, chunks: Iterable) -> str:
    temp_path = f"{drafts}/{uuid4().hex}"
    with store.create(temp_path) as sink:
        sink.writelines(chunks)
    return temp_path


def _concat_adjacent_lines(batches: Batches) -> Iterator[tuple[dict, pa.Buffer]]:
    """Concatenate and count the adjacent lines of each part, without converting them to Python objects."""
    for batch in filter(len, batches):
        is_new_part = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file_path", "part")
            )
        )
        boundaries = [
            0,
            *(index + 1 for index in pc.indices_nonzero(is_new_part).to_pylist()),
            len(batch),
        ]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, batch["text"].cast(pa.binary())), b""
        )
        parts = (
            batch.select(["file_path", "part", "micros"])
            .take(boundaries[:-1])
            .to_pylist()
        )
        for part, text, (start, end) in zip(
            parts, texts, itertools.pairwise(boundaries), strict=True
        ):
            counts = (
                end - start,
                text.as_buffer().size,
                batch["is_changed"][start:end].true_count,
            )
            yield part | dict(zip(COUNT_COLUMNS, counts, strict=True)), text.as_buffer()


def write_parts(store: Store, drafts: str, batches: Batches) -> Batches:
    """Write (file_path, part, micros, text, is_changed) rows to temp part files. Each part's rows must be adjacent."""
    chunks_by_part = itertools.groupby(
        _concat_adjacent_lines(batches),
        lambda chunk: (chunk[0]["file_path"], chunk[0]["part"]),
    )
    for (file_path, part_number), chunks in chunks_by_part:
        temp_path, totals = f"{drafts}/{uuid4().hex}", dict.fromkeys(COUNT_COLUMNS, 0)
        with store.create(temp_path) as sink:
            for part, text in chunks:
                sink.write(text)
                totals = part | {
                    name: totals[name] + part[name] for name in COUNT_COLUMNS
                }
        part_path = (
            f"{drafts}/{hashlib.sha256(file_path.encode()).hexdigest()}-{part_number}"
        )
        store.move(temp_path, part_path)
        yield pa.RecordBatch.from_pylist(
            [totals | {"source": part_path}], TEMP_PART_SCHEMA
        )


def _iter_with_counts(chunks: Iterable[bytes], counts: dict) -> Iterator[bytes]:
    for chunk in chunks:
        counts["line_count"] += chunk.count(b"\n", 0, -1) + 1
        counts["byte_count"] += len(chunk)
        yield chunk


def copy_ranges(origin: Store, store: Store, drafts: str, batches: Batches) -> Batches:
    """Copy each byte range's lines to a temp part file, counting lines and bytes. Empty files have a null `source`."""
    for batch in batches:
        parts = [part | dict.fromkeys(COUNT_COLUMNS, 0) for part in batch.to_pylist()]
        for part in parts:
            chunks = (
                _read_line_chunks(origin, *(part[name] for name in RANGE_COLUMNS))
                if part["source"]
                else ()
            )
            part["source"] = _write_temp_file(
                store, drafts, _iter_with_counts(chunks, part)
            )
        yield pa.RecordBatch.from_pylist(parts, TEMP_PART_SCHEMA)


def _get_part_separators(store: Store, parts: Sequence[str]) -> dict[str, bytes]:
    """Map each non-empty part to the separator to append so that the next part starts on a new line."""
    separators = {}
    for part in reversed(parts):
        with store.open(part) as file:
            if size := file.size():
                separators[part] = (
                    b"\n" if separators and file.read_at(1, size - 1) != b"\n" else b""
                )
    return dict(reversed(separators.items()))


def _concatenate(store: Store, drafts: str, separators: Mapping[str, bytes]) -> str:
    """Concatenate parts and their separators into a temp file, trying an in-kernel copy on mounted file systems."""
    if store.connect is not fs.LocalFileSystem:
        part_chunks = (
            itertools.chain(_read_line_chunks(store, part, part), [separator])
            for part, separator in separators.items()
        )
        return _write_temp_file(
            store, drafts, itertools.chain.from_iterable(part_chunks)
        )
    temp_path = f"{drafts}/{uuid4().hex}"
    with open(store.path(temp_path), "wb") as sink:
        for part, separator in separators.items():
            with open(store.path(part), "rb", buffering=0) as source:
                with suppress(AttributeError, OSError):
                    while os.copy_file_range(source.fileno(), sink.fileno(), 1 << 30):
                        pass
                # The fallback resumes where copy_file_range stopped, so a persistent error is raised here.
                shutil.copyfileobj(source, sink, _BUFFER_BYTES)
            sink.write(separator)
            sink.flush()
    return temp_path


def join_parts(store: Store, drafts: str, batches: Batches) -> Batches:
    """Concatenate each file's staged `sources` in order and commit the result as a single file at `file_path`."""
    for batch in batches:
        files = batch.to_pylist()
        for file in files:
            first_part, *other_parts = file["sources"]
            separators = (
                _get_part_separators(store, file["sources"]) if other_parts else {}
            )
            file["byte_count"] += sum(map(len, separators.values()))
            if not store.exists(file["file_path"]):
                store.move(
                    (
                        _concatenate(store, drafts, separators)
                        if other_parts
                        else first_part
                    ),
                    file["file_path"],
                    file["micros"],
                )
        yield pa.RecordBatch.from_pylist(files, WRITE_RESULT_SCHEMA)
