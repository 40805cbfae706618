"""Find exact duplicate texts with a tree merge over sorted runs of their digests.

Each input chunk becomes a sorted run. At each level, `fan_in` neighbouring partitions exchange runs:
each takes one slice of their digest range and merges all entries in that slice. At every level a run
therefore covers more of the input but a narrower digest range, so it never grows. With a `fan_in`
of 2 this is the binomial exchange known as recursive halving. Every merge keeps one entry per text,
so even the largest duplicate group shuffles only one entry per run.

Null text is treated as empty, and texts are hashed in full regardless of length. Null ids sort last,
and exactly one of several identical rows is kept. Other columns are ignored, whatever their names.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.llm.arrays import raw_bytes, run_starts
from wardlake.llm.rows import (
    build_row_key,
    filter_kept_documents,
    materialize_with_row_ids,
    text_or_empty,
)
from wardlake.llm.tasks import Batches
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources.scratch import materialize

MERGE_FAN_IN = 8
ROWS_PER_RUN = 1 << 18

# Big-endian, so that a bytewise sort groups entries by digest with the row to keep first in each group.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S32"),
        ("witness", ">i8"),
        ("demerit", ">u8"),
        ("lacks_id", "u1"),
        ("id", ">u8"),
        ("text_key", ">i8"),
        ("row", ">i8"),
        ("copies", ">i8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)
_RUNS_SCHEMA = pa.schema(
    {"team": pa.int64(), "digest_range": pa.int64(), "run": pa.binary()}
)
_GROUPS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "keep_id": pa.int64(),
        "keep_row": pa.int64(),
        "group_size": pa.int64(),
    }
)


def remove_whitespace(text: Column | str) -> Column:
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _to_sortable_uint64(values: pa.Array) -> np.ndarray:
    return values.fill_null(0).to_numpy().view(np.uint64) ^ _SIGN_BIT


def _merge_sorted_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs, keeping the top-ranked entry per digest and summing its `copies`.

    The stable sort detects and merges the runs. A second, independent hash checks for digest collisions.
    """
    merged = np.sort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    starts = run_starts(merged["digest"])
    deduplicated = merged[starts]
    if (
        deduplicated["witness"]
        != merged["witness"][np.append(starts[1:], len(merged)) - 1]
    ).any():
        raise ValueError("Two different texts have the same SHA-256 digest.")
    deduplicated["copies"] = np.add.reduceat(merged["copies"], starts)
    return deduplicated


def _partition_run(
    run: np.ndarray, team: int, level: int, fan_in: int
) -> pa.RecordBatch:
    """Split a run by digest range into the partitions of the next merge level, given by `level`."""
    digest_range = run["digest"].astype("S8").view(">u8") // np.uint64(
        -(-(1 << 64) // fan_in**level)
    )
    starts = run_starts(digest_range)
    parts = [part.tobytes() for part in np.split(run, starts[1:])]
    return pa.record_batch(
        [[team // fan_in] * len(parts), digest_range[starts].tolist(), parts],
        schema=_RUNS_SCHEMA,
    )


def _build_initial_runs(fan_in: int, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["digest"] = raw_bytes(batch["digest"].cast(pa.binary()))[0].view("S32")
        entries["demerit"], entries["id"] = ~_to_sortable_uint64(
            batch["merit"]
        ), _to_sortable_uint64(batch["doc_id"])
        entries["lacks_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        for name in ("witness", "text_key", "row"):
            entries[name] = batch[name].to_numpy()
        bucket_ids = batch["team"].to_numpy()
        for bucket_id in np.unique(bucket_ids).tolist():
            yield _partition_run(
                _merge_sorted_runs(entries[bucket_ids == bucket_id]),
                bucket_id,
                1,
                fan_in,
            )


def _merge_partition_runs(received: pa.Table) -> np.ndarray:
    return _merge_sorted_runs(
        np.frombuffer(b"".join(received["run"].to_pylist()), _ENTRY_DTYPE)
    )


def _merge_level(runs: DataFrame, next_level: int, fan_in: int) -> DataFrame:
    def merge_and_partition(received: pa.Table) -> pa.Table:
        return pa.table(
            _partition_run(
                _merge_partition_runs(received),
                received["team"][0].as_py(),
                next_level,
                fan_in,
            )
        )

    return runs.groupBy("team", "digest_range").applyInArrow(
        merge_and_partition, runs.schema
    )


def _find_duplicate_groups(received: pa.Table) -> pa.Table:
    merged = _merge_partition_runs(received)
    groups = merged[merged["copies"] > 1]
    digests = pa.array(groups["digest"].copy().view("V32").tolist(), pa.binary())
    keep_id = pa.array(
        (groups["id"] ^ _SIGN_BIT).view(np.int64), mask=groups["lacks_id"] > 0
    )
    int_columns = (groups[name].astype(np.int64) for name in ("row", "copies"))
    return pa.table([digests, keep_id, *int_columns], schema=_GROUPS_SCHEMA)


def _merge_tree(digests: DataFrame, fan_in: int) -> DataFrame:
    """Return each duplicated digest with its row count and the row to keep."""
    chunk_id = call_function("div", col("row"), lit(ROWS_PER_RUN))
    num_buckets = max(digests.select(chunk_id).distinct().count(), 1)
    bucketed = digests.withColumn("team", pmod(xxhash64(chunk_id), lit(num_buckets)))
    runs = bucketed.mapInArrow(
        partial(_build_initial_runs, fan_in), from_arrow_schema(_RUNS_SCHEMA)
    )
    level = 1
    while fan_in**level < num_buckets:
        level += 1
        runs = _merge_level(runs, level, fan_in)
    return runs.groupBy("digest_range").applyInArrow(
        _find_duplicate_groups, from_arrow_schema(_GROUPS_SCHEMA)
    )


def find_exact_duplicates(
    docs: DataFrame,
    dedup_key: Column | None = None,
    priority: Column | None = None,
    fan_in: int = MERGE_FAN_IN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document: doc_id, keep_id, group_size, kept, text_sha256 and text_key.

    Documents are duplicates if they share a `dedup_key`, which defaults to their text. Each group keeps
    the document with the highest integer `priority`, with ties broken by the smallest id.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan_in of 2 or more.")
    row_key = build_row_key(id_column, text_column)
    content = text_or_empty(text_column if dedup_key is None else dedup_key).alias(
        "content"
    )
    contents = docs.select(
        *row_key,
        content,
        (lit(0) if priority is None else priority).cast("bigint").alias("merit"),
    )
    hash_columns = {
        "digest": unhex(sha2("content", 256)),
        "witness": xxhash64("content"),
    }
    digests = materialize_with_row_ids(
        contents.withColumns(hash_columns).drop("content")
    )
    is_unique = col("group_size").isNull()
    return lookup(
        digests,
        broadcast_if_small(materialize(_merge_tree(digests, fan_in))),
        ["digest"],
    ).select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("keep_row"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    dedup_key: Column | None = None,
    priority: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, returning the rows that `find_exact_duplicates` keeps with their columns unchanged."""
    dedup_results = find_exact_duplicates(
        docs, dedup_key, priority, id_column=id_column, text_column=text_column
    )
    return filter_kept_documents(
        docs,
        build_row_key(id_column, text_column),
        dedup_results.where("group_size > 1"),
    )
