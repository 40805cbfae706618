"""Read and write bit-packed token ids, using the minimum bit width for the vocabulary.

A file is a sequence of blocks. Each block holds the ids of whole documents, least significant bit first,
padded to a byte boundary. The Parquet index records each document's file, the byte offset of its block and
its position in that block, so any range of ids can be fetched and unpacked without reading the rest.

Documents are sorted by ascending id, nulls last, with ties broken deterministically by text hash.
Null text is treated as empty and yields only the end id. Texts are never truncated. Other
columns are ignored, and empty input produces an empty index and no token files.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.llm.binary_files import (
    AtomicPartFile,
    partition_by_file_range,
    read_ranges,
)
from wardlake.llm.rows import text_or_empty
from wardlake.llm.tasks import (
    Batches,
    rows_to_batches,
    limit_arrow_batch_size,
    cache_per_worker,
    iter_rows,
    iter_text_blocks,
)
from wardlake.llm.tokens import TOKEN_IDS_TYPE, DocumentEncoder, Vocabulary, checksum
from wardlake.sources.file_tasks import Store
from wardlake.sources.scratch import materialize
from wardlake.sources.storage import Location
from wardlake.sources.stores import store_for_folder

MAX_FILE_BYTES = 1 << 30
MAX_DOCUMENTS_PER_FILE = 1 << 20

_LOCATIONS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "n_tokens", "ids_crc32", "start", "block_offset", "in_block"],
        pa.int64(),
    )
    | {"file": pa.string()}
)
DOCUMENTS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
    | {"token_ids": TOKEN_IDS_TYPE}
)

# Must be a multiple of 8 so that each batch of ids ends on a byte boundary.
_IDS_PER_BATCH = 1 << 16


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids using `bits` bits each (1 to 31)."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
        raise ValueError(
            f"Ids from {ids.min()} to {ids.max()} do not fit into {bits} bits."
        )
    id_batches = (
        ids[start : start + _IDS_PER_BATCH].astype("<u4")
        for start in range(0, len(ids), _IDS_PER_BATCH)
    )
    bit_batches = (
        np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 32)[:, :bits]
        for batch in id_batches
    )
    return b"".join(
        np.packbits(batch, bitorder="little").tobytes() for batch in bit_batches
    )


def unpack_ids(packed: bytes, bits: int, count: int, first_bit: int = 0) -> np.ndarray:
    """Unpack `count` ids starting at `first_bit`. Each is extracted from an 8-byte window at its first byte."""
    windows = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=1)
    bit_offsets = first_bit + bits * np.arange(count)
    return (windows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bits) - 1).astype(
        np.int32
    )


@dataclass(frozen=True)
class TokenFiles:
    """A folder with packed ids in `tokens` and their Parquet `index`."""

    folder: Location

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenFiles":
        return cls(Location(spark, path))

    def index(self) -> DataFrame:
        """Read the index, with one row per document. `start` is the document's token offset in the corpus."""
        return self.folder.spark.read.parquet((self.folder / "index").uri)

    def read_documents(self, selected: DataFrame | None = None) -> DataFrame:
        """Read `token_ids` for the selected index rows (all by default). A checksum mismatch fails the job."""
        return self._read(self.index() if selected is None else selected)

    def read_span(self, start: int, count: int) -> DataFrame:
        """Read `count` ids from corpus offset `start`, returning one row per overlapping document."""
        clipped_start = greatest("start", lit(start))
        clipped = {
            "start": clipped_start,
            "in_block": col("in_block") + clipped_start - col("start"),
            "n_tokens": least(col("start") + col("n_tokens"), lit(start + count))
            - clipped_start,
            "ids_crc32": lit(None).cast("bigint"),
        }
        return self._read(
            self.index()
            .where(col("start") < start + count)
            .withColumns(clipped)
            .where("n_tokens > 0")
        )

    def _read(self, entries: DataFrame) -> DataFrame:
        def bits_to_bytes(bits: Column) -> Column:
            return shiftright(bits, 3)

        bit_offset = col("in_block") * col("bits")
        ranges = entries.select(
            *_LOCATIONS_SCHEMA.names,
            "bits",
            (bit_offset % 8).alias("first_bit"),
            (col("block_offset") + bits_to_bytes(bit_offset)).alias("offset"),
            bits_to_bytes(bit_offset % 8 + col("n_tokens") * col("bits") + 7).alias(
                "length"
            ),
        )
        read_partition = partial(_read_ids, store_for_folder(self.folder / "tokens"))
        return partition_by_file_range(ranges).mapInArrow(
            read_partition, from_arrow_schema(DOCUMENTS_SCHEMA)
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    file_bytes: int = MAX_FILE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenFiles:
    """Tokenize documents and write their token ids to a new folder, range-partitioned by document id."""
    files = TokenFiles.open(docs.sparkSession, path)
    if (files.folder / "index").exists():
        raise FileExistsError(f"{files.folder} holds token files already.")
    bits = max(vocabulary.greatest_id().bit_length(), 1)
    limit_arrow_batch_size(docs.sparkSession)
    encoder = cache_per_worker(
        docs.sparkSession,
        partial(DocumentEncoder, vocabulary.definition, vocabulary.end_id),
    )
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    write_partition = partial(
        _write_files,
        store_for_folder(files.folder / "tokens"),
        encoder,
        bits,
        file_bytes,
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    locations = materialize(
        sorted_texts.mapInArrow(write_partition, from_arrow_schema(_LOCATIONS_SCHEMA))
    )
    tokens_per_file = locations.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy(lit(0)).orderBy("file"))
    # Small enough to broadcast: one row per file, and each file holds all or much of a task's output.
    file_offsets = broadcast(
        tokens_per_file.select("file", (running_total - col("size")).alias("before"))
    )
    index = locations.join(file_offsets, "file").withColumns(
        {"start": col("start") + col("before"), "bits": lit(bits)}
    )
    index.select(*_LOCATIONS_SCHEMA.names, "bits").write.parquet(
        (files.folder / "index").uri
    )
    return files


def _write_files(
    folder: Store, encoder, bits: int, file_bytes: int, batches: Batches
) -> Batches:
    """Write a partition to files whose names sort in document order. The yielded `start` is relative to the file."""
    blocks = (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    )
    for file_number, first_block in enumerate(blocks):
        file = AtomicPartFile(folder)
        locations = []
        num_tokens = 0
        num_docs = 0
        for block in chain([first_block], blocks):
            ids, offsets = encoder()(block["text"].cast(pa.string()))
            checksums = [
                checksum(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ]
            block_offset = np.full(len(block), file.append(pack_ids(ids, bits)))
            # Copy the ids, because a slice would keep the whole batch of texts in memory.
            doc_ids = pa.concat_arrays([block["doc_id"]])
            locations.append(
                [
                    doc_ids,
                    np.diff(offsets),
                    checksums,
                    num_tokens + offsets[:-1],
                    block_offset,
                    offsets[:-1],
                ]
            )
            num_tokens = num_tokens + len(ids)
            num_docs = num_docs + len(block)
            if file.size >= file_bytes or num_docs >= MAX_DOCUMENTS_PER_FILE:
                break
        file_name = file.publish(
            f"part-{TaskContext.get().partitionId():08d}-{file_number:05d}",
            f".{bits}bit",
        )
        for columns in locations:
            yield pa.record_batch(
                [*columns, pa.repeat(file_name, len(columns[0]))],
                schema=_LOCATIONS_SCHEMA,
            )


def _read_ids(folder: Store, batches: Batches) -> Batches:
    def iter_documents() -> Iterator[dict]:
        for entry, packed in read_ranges(folder, iter_rows(batches)):
            ids = unpack_ids(
                packed, entry["bits"], entry["n_tokens"], entry["first_bit"]
            )
            actual_checksum = checksum(ids)
            if entry["ids_crc32"] not in (None, actual_checksum):
                raise ValueError(
                    f"The ids of document {entry['doc_id']} in {entry['file']} are damaged."
                )
            yield entry | {"token_ids": ids, "ids_crc32": actual_checksum}

    return rows_to_batches(iter_documents(), DOCUMENTS_SCHEMA, "token_ids")
