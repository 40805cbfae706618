"""Split a corpus into equal-sized shards, stratified by source.

Rows are shuffled and ranked within their source, then sorted by their fractional rank in that source.
Any contiguous range of that order, including every shard and shard prefix, preserves the source
proportions. Both rankings use evenly sized range partitions, so a large source does not cause skew.

Null is treated as its own source. Rows with null or duplicate ids are ordered by their other columns, and
each duplicate row gets its own slot. With fewer rows than shards, some shards are empty.
`shard` and `slot` overwrite existing columns of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, struct, xxhash64

from wardlake.llm.rows import materialize_with_row_ids, flatten_struct
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.operators.ordered import number_rows
from wardlake.sources.scratch import materialize


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _interleave(keys: DataFrame) -> DataFrame:
    """Return the 1-based `position` of each (row, source, draw, tie) in the interleaved order."""
    ranked = number_rows(keys, ["source", "draw", "tie", "row"], "rank")
    source_stats = materialize(
        ranked.groupBy("source").agg(
            F.min("rank").alias("first"), count("*").alias("rows")
        )
    )
    fraction = (col("rank") - col("first") + 0.5) / col("rows")
    with_stats = lookup(ranked, broadcast_if_small(source_stats), ["source"])
    return number_rows(
        with_stats.select("row", fraction.alias("fraction"), "draw", "rank"),
        ["fraction", "draw", "rank"],
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add 0-based `shard` and `slot` (position in the shard) columns. Shard sizes differ by at most one row.

    Only the keys are sorted, but full rows are materialized once, so drop unneeded columns first.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = materialize_with_row_ids(
        docs.select(
            struct("*").alias("doc"),
            col(source_column).cast("string").alias("source"),
            xxhash64(lit(seed), id_column).alias("draw"),
            xxhash64(lit(seed), struct("*").cast("string")).alias("tie"),
        )
    )
    num_rows = max(keyed.count(), 1)
    row_index = col("position") - 1
    shard = _integer_divide(row_index * num_shards, num_rows)
    slot = row_index - _integer_divide(shard * num_rows + num_shards - 1, num_shards)
    with_position = keyed.select("row", "doc").join(
        _interleave(keyed.drop("doc")).select("row", "position"), "row"
    )
    return flatten_struct(
        with_position, "doc", {"shard": shard.cast("int"), "slot": slot}
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
