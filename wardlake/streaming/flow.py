"""A flow groups a streaming query with its checkpoint and output tables."""

from collections.abc import Callable, Mapping, Sequence
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from wardlake.operators.expectations import Rule
from wardlake.sources.checked_writes import append_checked
from wardlake.sources.tables import Lake, Table
from wardlake.streaming import event_log

# PySpark starts its callback server on first use, which is not thread-safe.
_CALLBACK_SETUP_LOCK = Lock()

_BATCH_SEPARATOR = ".batch"


def previous_batch_label(label: str) -> str | None:
    """Return the label of the flow's previous batch, or None for the first batch."""
    prefix, batch_id = label.rsplit(_BATCH_SEPARATOR, 1)
    return f"{prefix}{_BATCH_SEPARATOR}{int(batch_id) - 1}" if int(batch_id) else None


class Flow:
    """A streaming query whose checkpoint and output tables belong to a numbered generation.

    A full refresh starts a new, empty generation, which resets the checkpoint and tables atomically
    without deleting data. The new generation number is the highest in the lake, so downstream flows
    detect that their `source` table was refreshed and rebuild as well.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        full_refresh: bool = False,
        source: Table | None = None,
    ):
        self.lake, self.name = lake, name
        checkpoint_root = lake.root / "_progress"
        checkpoints = [
            (flow_name, int(generation))
            for flow_name, generation in (
                entry.rsplit(".v", 1) for entry in checkpoint_root.names()
            )
        ]
        if full_refresh:
            self.generation = (
                max((generation for _, generation in checkpoints), default=0) + 1
            )
        else:
            current_generation = max(
                (
                    generation
                    for flow_name, generation in checkpoints
                    if flow_name == name
                ),
                default=0,
            )
            self.generation = max(
                current_generation, source.generation if source else 0
            )
        self.progress = checkpoint_root / f"{name}.v{self.generation}"
        self.progress.make_folder()

    def table(self, suffix: str = "") -> Table:
        """Return the flow's main table, or an auxiliary table with a suffix such as `_quarantine`."""
        return self.lake.table(self.name + suffix, self.generation)

    def drain(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call `process_batch(batch_df, label)` on each micro-batch until all available data is processed.

        An incomplete batch is replayed with the same label, so writes that use the label happen
        exactly once. Exceptions from `process_batch` are re-raised unwrapped.
        """
        errors = []

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                process_batch(
                    batch_df,
                    f"{self.name}.v{self.generation}{_BATCH_SEPARATOR}{batch_id}",
                )
            except Exception as error:
                errors.append(error)
                raise

        with _CALLBACK_SETUP_LOCK:
            writer = stream_df.writeStream.foreachBatch(handle_batch)
        query = (
            writer.option("checkpointLocation", self.progress.uri)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        finally:
            query.stop()

    def log(
        self, label: str, counts: Mapping[str, int], rules: Sequence[Rule] = ()
    ) -> None:
        """Record a batch's `expectations.build_rule_counters` counts in the lake's event log, once per label."""
        event_log.log_batch(self.lake, self.name, label, counts, rules)

    def append_and_log(
        self,
        table: Table,
        batch_df: DataFrame,
        label: str,
        rules: Sequence[Rule] = (),
        note: str = "",
    ) -> None:
        """Apply data quality rules to a batch, append the accepted rows and log the counts."""
        self.log(label, append_checked(table, batch_df, rules, label, note), rules)
