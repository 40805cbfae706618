"""Apply vectorized Python functions to a text column in size-bounded blocks."""

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wardlake.llm.rows import text_or_empty

BLOCK_BYTES = 4 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_CHUNK = 256
_ROW_BYTES = 512

Batches = Iterator[pa.RecordBatch]
TextFunction = Callable[[pa.StringArray], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size just below `BLOCK_BYTES`, unless a size is already configured.

    Both the JVM and Python hold several copies of each batch, and Spark's default is 64 MiB.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_BATCH_BYTES_KEY, str(BLOCK_BYTES * 15 // 16)),
    )


def release_memory() -> None:
    """Return unused memory to the OS. Reused workers would otherwise retain each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker(spark: SparkSession, factory: Callable) -> Callable:
    """Return a getter that calls `factory` once per Python worker and caches the result for later tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create():
        cache = broadcast.value
        if "value" not in cache:
            gc.collect()
            release_memory()
            cache["value"] = cloudpickle.loads(cache["recipe"])()
        return cache["value"]

    return get_or_create


def iter_blocks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `max_size`. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Apply `iter_blocks` to the texts' byte lengths, and release unused Arrow memory after the last block."""
    yield from iter_blocks(pc.binary_length(texts).to_numpy(), max_bytes)
    pa.default_memory_pool().release_unused()


def map_texts(
    spark: SparkSession,
    factory: Callable[[], TextFunction],
    text: Column | str,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply the function built by `factory` to a text column as an Arrow UDF. Nulls are passed as empty strings."""
    limit_arrow_batch_size(spark)
    get_function = cache_per_worker(spark, factory)

    @arrow_udf(return_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts, block_bytes):
                yield get_function()(texts[block].cast(pa.string()))

    return map_blocks(text_or_empty(text))


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, converting in small chunks to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_column: str
) -> Batches:
    """Group rows into size-bounded record batches, estimating row size from the length of `payload_column`."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row.get(payload_column, ())) + _ROW_BYTES
        if size >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
