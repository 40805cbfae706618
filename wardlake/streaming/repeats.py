"""Deduplicate a stream across batches, no matter how late duplicates arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from wardlake.operators.frames import cached
from wardlake.sources.tables import Definition, Lake, Table
from wardlake.streaming.flow import Flow

_NUM_SALT_BUCKETS = 256


def drain_deduplicated(
    flow: Flow, stream: DataFrame, batch_handler: Callable[[DataFrame, str], None]
) -> None:
    """Run `Flow.drain` with duplicate rows removed within and across batches.

    A single `dropDuplicates` would shuffle every copy of a row to one task. To avoid that skew, a salted
    pass removes most duplicates before the final deduplication. No watermark is set, since duplicates
    can arrive arbitrarily late.
    """
    partially_deduplicated = (
        stream.withColumn("_salt", spark_partition_id() % _NUM_SALT_BUCKETS)
        .dropDuplicates()
        .drop("_salt")
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            # Force evaluation so that state is committed, even if a replay has nothing left to write.
            batch.count()
            batch_handler(batch, label)

    flow.drain(partially_deduplicated.dropDuplicates(), process_batch)


def append_distinct(
    lake: Lake, name: str, stream: DataFrame, full_refresh: bool = False
) -> Table:
    """Append the first occurrence of each distinct row in the stream to a table."""
    flow = Flow(lake, name, full_refresh)
    table = flow.table().define(Definition(stream.schema))
    drain_deduplicated(flow, stream, table.append)
    return table
