"""Configure Structured Streaming readers for file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from wardlake.session import clone_session_with_defaults

# By default Spark skips files over a week older than the newest one seen, which would drop late-arriving files.
_MAX_FILE_AGE = "365000d"

# Split a large backlog into micro-batches so that a restart reprocesses at most one batch.
_MAX_BATCH_BYTES = 512 << 30

_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

_SETTINGS = {
    # The default 4 MiB open cost overweights small files, leaving too few tasks for the large ones.
    "spark.sql.files.openCostInBytes": "256k",
    # State with no TTL outgrows the heap, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Codegen for parsing wide rows can produce a method too large to JIT-compile, so it has to be split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Batch output is partitioned by outcome; concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Allow adaptive query execution to coalesce and split the partitions of cached batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader tuned for file ingestion, without modifying the caller's session."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    # Cap file listing parallelism; otherwise Spark launches one task per new file just to get its size.
    settings = _SETTINGS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    if spark.sparkContext.master.startswith("local"):
        # State store partitions are never coalesced at runtime, and the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = parallelism
        # On a local filesystem, the default manager spawns several shell commands per checkpoint file.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _CHECKPOINT_FILE_MANAGER
        )
    return clone_session_with_defaults(spark, settings).readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=_MAX_BATCH_BYTES
    )
