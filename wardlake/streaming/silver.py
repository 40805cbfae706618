"""Silver layer: validate typed rows, quarantine rejected rows, and upsert the latest record per key."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from wardlake.functions.provenance import FILE_PATH, with_comments
from wardlake.operators import expectations, versions
from wardlake.operators.expectations import Action
from wardlake.operators.frames import union_all
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.operators.lines import RESCUED_DATA_COLUMN
from wardlake.sources.storage import escaped
from wardlake.sources.tables import COMPRESSION, Definition, Lake, Table
from wardlake.specs import TableSpec
from wardlake.streaming.flow import Flow

SEQUENCE = "_sequence"

_VALIDITY_COLUMN_COMMENTS = {
    "valid_from": "When this version first held.",
    "valid_to": "When the next one took over, if it has.",
}


def _noop(*arguments) -> None:
    """Default no-op callback for `before_upsert` and `after_write`."""


def withdrawn_files_table(lake: Lake, name: str) -> Table:
    """Return the table of `file_path` values excluded from `name`. It persists across full refreshes."""
    return lake.table(f"{name}_withdrawn", generation=0)


def filter_by_file(rows: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Semi or anti join rows to stored `file_path` values, using the source path in their provenance columns."""
    paths = broadcast_if_small(files.select(col("file_path").alias("_file")))
    return lookup(rows.withColumn("_file", col(FILE_PATH)), paths, ["_file"], how).drop(
        "_file"
    )


class SilverLoad:
    """Load typed rows with provenance columns into `<name>` and `<name>_quarantine`.

    Ties on the sequence value are resolved by the highest `tie_break` values. These default to the
    record's non-key columns, which makes the result independent of arrival order. The sequence and any
    extra tie-break columns are stored as hidden columns, so a late, older row cannot overwrite a newer one.

    If the spec keeps history, `<name>` is an SCD Type 2 table. `<name>_states` then stores one row per
    key and sequence value, since a late-arriving row may fall between two identical states.
    """

    def __init__(
        self,
        lake: Lake,
        spec: TableSpec,
        rows: DataFrame,
        tie_break: Sequence[str] | None = None,
        full_refresh: bool = False,
        source: Table | None = None,
    ):
        self.spec, self.rows = spec, rows
        self.flow = Flow(lake, spec.name, full_refresh, source)
        tie_break = tie_break or [
            name for name in spec.schema.names if name not in spec.keys
        ]
        self._carried = [name for name in tie_break if name not in spec.schema.names]
        definition = Definition(
            with_comments(self.as_stored(rows).schema, spec.schema),
            spec.comment,
            {**spec.properties, "quality": "silver"},
            keys=spec.keys,
            order=[SEQUENCE, *tie_break],
            hidden=[SEQUENCE, *self._carried],
        )
        if spec.keep_history:
            self._states = self.flow.table("_states").define(definition)
            sequence_type = definition.schema[SEQUENCE].dataType
            validity_fields = (
                StructField(name, sequence_type, metadata={"comment": text})
                for name, text in _VALIDITY_COLUMN_COMMENTS.items()
            )
            definition = replace(
                definition,
                schema=StructType(
                    [*definition.schema[: len(spec.schema)], *validity_fields]
                ),
                hidden=(),
            )
        self.table = self.flow.table().define(definition)
        comment = f"The {spec.name} rows that a rule dropped."
        quarantine_definition = Definition(
            with_comments(rows.schema, spec.schema), comment, {"quality": "bronze"}
        )
        self.quarantine = self.flow.table("_quarantine").define(quarantine_definition)

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Project typed rows to the table's storage schema."""
        sequence = expr(self.spec.sequence_by).alias(
            SEQUENCE, metadata={"comment": "Orders the versions of a key."}
        )
        return rows.select(*self.spec.schema.names, sequence, *self._carried)

    def without_withdrawn(self, rows: DataFrame) -> DataFrame:
        withdrawn = withdrawn_files_table(self.flow.lake, self.spec.name)
        return (
            filter_by_file(rows, withdrawn.read(), "left_anti")
            if withdrawn.definition
            else rows
        )

    def update(
        self, after_write: Callable[[str], None] = _noop, label: str | None = None
    ) -> "SilverLoad":
        """Load new rows from a stream, or backfill all rows from a batch DataFrame.

        A backfill is skipped only if it reuses the `label` of an earlier one.
        `after_write` is called as each output of a batch completes, with `quarantine`, `silver` or `log`.
        """
        if self.rows.isStreaming:
            self.flow.drain(
                self.rows, partial(self.write_batch, after_write=after_write)
            )
        else:
            self.write_batch(
                self.rows,
                f"{self.flow.name}.v{self.flow.generation}.{label or uuid4().hex}",
                after_write,
            )
        return self

    def write_batch(
        self,
        batch: DataFrame,
        label: str,
        after_write: Callable[[str], None] = _noop,
        before_upsert: Callable[[DataFrame, str], None] = _noop,
    ) -> None:
        """Write a batch's outputs idempotently. Violating a fail rule aborts before any table is written.

        A single pass collects rule counts and writes a draft partitioned by validation result. Rejected
        rows are then moved to quarantine by a rename, and each upsert step reads only the columns it needs.
        """
        rules = self.spec.rules
        is_rejected = expectations.violates(self.spec.rules, Action.DROP)
        with self.quarantine.folder.draft() as draft:

            def write_draft(rows: DataFrame) -> None:
                writer = rows.withColumn("_rejected", is_rejected).write.partitionBy(
                    "_rejected"
                )
                writer.parquet(draft.uri, compression=COMPRESSION)

            counts = expectations.observe_rule_counts(
                self.without_withdrawn(batch), rules, write_draft
            )
            expectations.enforce_rules(counts, rules)
            if (rejected_partition := draft.part("_rejected=true")).exists():
                self.quarantine.append_draft(rejected_partition, label)
            after_write("quarantine")
            if (valid_partition := draft.part("_rejected=false")).exists():
                updates = self.as_stored(
                    self.table.spark.read.schema(batch.schema).parquet(
                        escaped(valid_partition)
                    )
                )
                before_upsert(updates, label)
                upsert = (
                    self._extend_history
                    if self.spec.keep_history
                    else partial(self.table.merge, scanned=True)
                )
                upsert(updates, label)
            after_write("silver")
        self.flow.log(label, counts, rules)
        after_write("log")

    def _extend_history(self, updates: DataFrame, label: str) -> None:
        """Upsert into the states table and rebuild the SCD Type 2 history of the affected keys."""
        keys = self.spec.keys
        order_by = self._states.definition.order

        def merge_updates(existing: DataFrame) -> DataFrame:
            return versions.get_latest_records(
                union_all([existing, updates]), [*keys, SEQUENCE], order_by
            )

        self._states.revise(updates, merge_updates, label)
        states = self._states.stored_rows_for(updates).drop(*self._carried)
        self.table.revise(
            updates,
            lambda _: versions.build_scd2_history(
                states, keys, SEQUENCE, ignored=[RESCUED_DATA_COLUMN]
            ),
            label,
        )
