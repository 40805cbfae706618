"""Tables stored as directories of plain Parquet files and read with a regular file scan.

    <lake>/<table>/v<generation>/batches/<label>/    append-only tables
    <lake>/<table>/v<generation>/versions/<number>/  versioned (replaced or upserted) tables

Writes are atomic: data goes to a hidden staging path and is committed with a single rename.
A write may have a label and is skipped if that label is already committed, which makes batch
replays idempotent. Nothing is overwritten or deleted; `Table.obsolete_folders` lists what a
retention job can remove.
"""

import io
import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.operators import versions
from wardlake.operators.frames import union_all
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.operators.ordered import cluster_rows
from wardlake.operators.positions import (
    POSITION_COLUMNS,
    store_positions,
    filter_by_positions,
    with_position,
)
from wardlake.session import clone_session_with_defaults
from wardlake.sources import buckets
from wardlake.sources.buckets import BUCKET_COLUMN, Version
from wardlake.sources.file_streams import stream_reader
from wardlake.sources.scratch import folder_or_scratch, materialize, materialize_in
from wardlake.sources.storage import Draft, Location, escaped

# Up to this row count, shuffling a table is cheaper than first separating out the rows a batch leaves unchanged.
FEW_ROWS = 500_000

# The data is mostly random hexadecimal IDs, which Snappy cannot compress.
COMPRESSION = "zstd"

# Each task writes to only a few buckets. Keeping a writer open per bucket avoids a sort, and therefore spills.
_LARGE_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

Transform = Callable[[DataFrame], DataFrame]
Split = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class Definition:
    """A table's schema, metadata and storage layout.

    With `keys`, rows are bucketed by key, and an upsert keeps the row with the highest `order` per key. Otherwise,
    each append is clustered by `cluster_by`; set `grouped_already` to skip the shuffle for pre-grouped input.
    `hidden` columns are stored but excluded from `Table.read`.
    """

    schema: StructType
    comment: str = ""
    properties: Mapping[str, str] = field(default_factory=dict)
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    hidden: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    grouped_already: bool = False

    def misfits(self, schema: StructType) -> list[str]:
        """Return the columns in `schema` that are missing from the table or have a different type."""
        types = {column.name: column.dataType.simpleString() for column in self.schema}
        return [
            column.name
            for column in schema
            if types.get(column.name) != column.dataType.simpleString()
        ]

    def extends(self, previous: "Definition") -> bool:
        """Return whether this definition is backward compatible with rows written under `previous`."""
        return not self.misfits(previous.schema) and list(self.keys) == list(
            previous.keys
        )

    def to_json(self) -> str:
        return json.dumps(
            {**vars(self), "schema": self.schema.toNullable().jsonValue()}, indent=1
        )

    @classmethod
    def from_json(cls, text: str) -> "Definition":
        data = json.loads(text)
        return cls(**{**data, "schema": StructType.fromJson(data["schema"])})


class Table:
    """One generation of a table. Concurrent appends are safe; replaces and upserts require a single writer."""

    def __init__(self, root: Location, name: str, generation: int):
        self.spark = root.spark
        self.name = name
        self.generation = generation
        self.folder = root / f"{name}/v{generation}"
        self.batches, self.versions = self.folder / "batches", self.folder / "versions"
        self._definition: Definition | None = None
        self._version = Version()

    @property
    def definition(self) -> Definition | None:
        """The stored definition, or None if the table does not exist."""
        if not self._definition and (files := self._definition_files()):
            self._definition = Definition.from_json(
                (self.folder / files[-1]).read_text()
            )
        return self._definition

    def define(self, definition: Definition) -> "Table":
        """Create the table or update its definition. Once it has data, schema changes can only add columns."""
        previous = self.definition
        definition_json = definition.to_json()
        if previous and previous.to_json() == definition_json:
            return self
        if previous and self.is_written() and not definition.extends(previous):
            raise ValueError(
                f"The columns or keys of {self.name} changed; it needs a full refresh."
            )
        draft = self.folder.draft()
        draft.write_bytes(definition_json.encode())
        draft.publish_as(
            self.folder
            / f"_definition-{len(self._definition_files()) if previous else 0:04d}.json"
        )
        self._definition = Definition.from_json(definition_json)
        return self

    def version(self) -> Version:
        """Return the latest version of a versioned table. Version 0 is the state before the first write."""
        self._version = buckets.find_latest_version(self.versions, self._version)
        return self._version

    def is_written(self) -> bool:
        return self.batches.exists() or self.version().number > 0

    def has(self, label: str) -> bool:
        """Return whether `label` matches any appended batch or the latest version."""
        return self._batch(label).exists() or self.version().label == label

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        cluster_by: Sequence[str] | None = None,
        note: str = "",
    ) -> None:
        """Append rows. As with other writes, a new table takes its schema from `rows`.

        `cluster_by` accepts nested columns and also applies to later appends. `note` is stored with the batch.
        """
        target = self._batch(label or uuid4().hex)
        definition = self._definition_for(rows)
        if definition.keys or self.version().number:
            raise ValueError(
                f"{self.name} is replaced or upserted, so it cannot be appended to."
            )
        if cluster_by is not None:
            cluster_columns = (
                [cluster_by] if isinstance(cluster_by, str) else cluster_by
            )
            definition = self.define(
                replace(definition, cluster_by=cluster_columns)
            ).definition
        if not target.exists():
            draft = self.folder.draft()
            cluster_rows(
                rows, definition.cluster_by, definition.grouped_already
            ).write.parquet(draft.uri)
            if note:
                (draft / "_note").write_bytes(note.encode())
            self._publish(draft, target)

    def append_draft(self, draft: Draft, label: str) -> None:
        """Append staged Parquet files, which must match the table's schema and be on the same file system."""
        if not self._batch(label).exists():
            self._publish(draft, self._batch(label))

    def append_record(self, record: Mapping, label: str) -> None:
        """Append a single row, such as a log entry, as one small file without the overhead of a Spark job."""
        if not self._batch(label).exists():
            buffer, draft = io.BytesIO(), self.folder.draft()
            pq.write_table(
                pa.Table.from_pylist(
                    [record], to_arrow_schema(self._required_definition().schema)
                ),
                buffer,
            )
            draft.write_bytes(buffer.getvalue())
            self._publish(draft, self._batch(label))

    def note(self, label: str) -> str:
        return (self._batch(label) / "_note").read_text()

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with `rows`, which may be derived from the current contents.

        Append-only tables reject this because streaming readers would treat the rows as new data.
        """
        if self._definition_for(rows).keys or self.batches.exists():
            raise ValueError(
                f"{self.name} is appended to or upserted, so it cannot be replaced."
            )
        if not (label and self.has(label)):
            draft = self.folder.draft()
            version_number = self.version().number + 1
            rows.write.parquet(f"{draft}/{BUCKET_COLUMN}=0", compression=COMPRESSION)
            self._publish_version(draft, Version(version_number, label, buckets=1))

    def merge(
        self, rows: DataFrame, label: str | None = None, scanned: bool = False
    ) -> None:
        """Upsert into a keyed table, rewriting only the affected buckets.

        `rows` is evaluated more than once, so it should be materialized or cheap to compute. Large tables are
        deduplicated using only the key and order columns, and the latest records are then fetched by row position.
        This requires materializing `rows` first, unless `scanned` indicates that they map one-to-one to rows in
        Parquet files outside this table.
        """
        definition = self._required_definition()

        def deduplicate(*dfs: DataFrame) -> DataFrame:
            return versions.get_latest_records(
                union_all(dfs), definition.keys, definition.order
            )

        with self.folder.draft() as scratch:

            def split(existing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
                incoming_df = (
                    rows
                    if scanned
                    else materialize_in(scratch, union_all([self._scan([]), rows]))
                )
                latest_positions = store_positions(
                    deduplicate(with_position(existing_df), with_position(incoming_df))
                )
                return filter_by_positions(
                    existing_df, latest_positions
                ), filter_by_positions(incoming_df, latest_positions)

            self._rewrite_buckets(
                rows, lambda existing_df: deduplicate(existing_df, rows), split, label
            )

    def revise(
        self, wanted: DataFrame, transform: Transform, label: str | None = None
    ) -> None:
        """Replace the rows whose key appears in `wanted` with the result of applying `transform` to them.

        An anti join preserves the other rows in the affected buckets. For large tables, it reads only their keys.
        """
        keys = self._required_definition().keys

        def split_and_transform(existing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            affected_keys_df = self._distinct_keys(wanted)
            unmatched_df, matched_df = (
                lookup(existing_df, affected_keys_df, keys, how)
                for how in ("left_anti", "left_semi")
            )
            return unmatched_df, transform(matched_df.drop(*POSITION_COLUMNS))

        def split(existing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            unmatched_df, updated_df = split_and_transform(with_position(existing_df))
            return (
                filter_by_positions(existing_df, store_positions(unmatched_df)),
                updated_df,
            )

        self._rewrite_buckets(
            wanted,
            lambda existing_df: union_all(split_and_transform(existing_df)),
            split,
            label,
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table without hidden columns. Later writes do not affect the result."""
        return self.stored_rows().drop(*self._required_definition().hidden)

    def stored_rows(self) -> DataFrame:
        """Return all rows, including hidden columns."""
        return (
            self._scan([self.batches])
            if self.batches.exists()
            else self._scan_buckets(self.version())
        )

    def stored_rows_for(self, wanted: DataFrame) -> DataFrame:
        """Return the rows of a keyed table whose key appears in `wanted`, scanning only the matching buckets."""
        version = self.version()
        if not version.holders:
            return self._scan([])
        existing_df = self._scan_buckets(
            version, self._count_by_bucket(wanted, version)
        )
        return lookup(
            existing_df, self._distinct_keys(wanted), self.definition.keys, "left_semi"
        )

    def stream(self) -> DataFrame:
        """Read an append-only table as a streaming DataFrame."""
        reader = stream_reader(self.spark).schema(self._required_definition().schema)
        return reader.parquet(self.batch_pattern())

    def batch_pattern(self) -> str:
        """Return a glob pattern matching all existing and future appended batches."""
        if self._required_definition().keys or self.version().number:
            raise ValueError(
                f"{self.name} is replaced or upserted, so it cannot be streamed."
            )
        return f"{escaped(self.batches)}/*"

    def obsolete_folders(self) -> list[str]:
        """List bucket directories superseded by later versions. Only readers of older snapshots still need them."""
        version = self.version()
        return [
            f"{self.versions}/{version_number}/{BUCKET_COLUMN}={bucket}"
            for version_number in range(1, version.number)
            for bucket in buckets.list_written_buckets(
                self.versions / str(version_number)
            )
            if version.holders.get(bucket) != version_number
        ]

    def _rewrite_buckets(
        self, wanted: DataFrame, transform: Transform, split: Split, label: str | None
    ) -> None:
        """Rewrite the buckets for the keys in `wanted` by applying `transform` to all their rows.

        Large tables use `split` instead, which returns the same result in two parts: the unchanged rows,
        which are already bucketed and are never shuffled, and the new rows.
        """
        old_version = self.version()
        bucket_counts = (
            {}
            if label and old_version.label == label
            else self._count_by_bucket(wanted, old_version)
        )
        if not bucket_counts:
            return
        new_version = old_version.successor(
            label, bucket_counts, lambda: self._scan_buckets(old_version).count()
        )
        draft = self.folder.draft()
        affected_buckets = old_version.holders.keys() - new_version.holders.keys()
        bucket_col = new_version.bucket_of(self.definition.keys)

        def rebalance_by_bucket(rows: DataFrame) -> DataFrame:
            if new_version.buckets > buckets.MIN_BUCKETS:
                # Without a rebalance, every task would write a small file to every bucket.
                return (
                    rows.select("*", bucket_col)
                    .hint("rebalance", BUCKET_COLUMN)
                    .drop(BUCKET_COLUMN)
                )
            return rows

        if new_version.rows > FEW_ROWS:
            unchanged_df, added_df = split(
                self._scan_buckets(
                    old_version,
                    affected_buckets,
                    clone_session_with_defaults(self.spark, _LARGE_WRITE_SETTINGS),
                )
            )
            output_df = union_all([unchanged_df, rebalance_by_bucket(added_df)])
        else:
            output_df = rebalance_by_bucket(
                transform(self._scan_buckets(old_version, affected_buckets))
            )
        self._definition_for(output_df)
        output_df.select("*", bucket_col).write.partitionBy(BUCKET_COLUMN).parquet(
            draft.uri, compression=COMPRESSION
        )
        self._publish_version(draft, new_version)

    def _count_by_bucket(self, rows: DataFrame, version: Version) -> dict[int, int]:
        return dict(
            rows.groupBy(version.bucket_of(self._required_definition().keys))
            .count()
            .collect()
        )

    def _distinct_keys(self, rows: DataFrame) -> DataFrame:
        return broadcast_if_small(
            materialize(rows.select(*self.definition.keys).distinct())
        )

    def _scan_buckets(
        self,
        version: Version,
        wanted: Collection[int] | None = None,
        session: SparkSession | None = None,
    ) -> DataFrame:
        return self._scan(
            [self.versions / folder for folder in version.folders(wanted).values()],
            session,
        )

    def _scan(
        self, folders: Sequence[Location], session: SparkSession | None = None
    ) -> DataFrame:
        reader = (session or self.spark).read.schema(self._required_definition().schema)
        return reader.option("recursiveFileLookup", "true").parquet(
            *map(escaped, folders)
        )

    def _publish_version(self, draft: Draft, version: Version) -> None:
        bucket_versions = {
            **version.holders,
            **dict.fromkeys(buckets.list_written_buckets(draft), version.number),
        }
        final_version = replace(version, holders=bucket_versions)
        final_version.save(draft)
        if not self._publish(draft, self.versions / str(version.number)):
            raise RuntimeError(
                f"Another job changed {self.name} meanwhile, so this write was given up."
            )
        self._version = final_version

    def _publish(self, draft: Draft, target: Location) -> bool:
        target.parent().make_folder()
        return draft.publish_as(target)

    def _batch(self, label: str) -> Location:
        return self.batches / _validate_name(label)

    def _definition_for(self, rows: DataFrame) -> Definition:
        definition = self.definition or self.define(Definition(rows.schema)).definition
        if incompatible_columns := definition.misfits(rows.schema):
            raise ValueError(
                f"{self.name} has no place for the columns {incompatible_columns}."
            )
        return definition

    def _definition_files(self) -> list[str]:
        return [name for name in self.folder.names() if name.startswith("_definition-")]

    def _required_definition(self) -> Definition:
        if definition := self.definition:
            return definition
        raise LookupError(f"There is no table at {self.folder}.")


class Lake:
    """A directory of tables. Without a root, tables are stored in scratch space until the application ends.

    All flow events logged through the same `Lake` instance share its `update_id`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = folder_or_scratch(spark, root)
        self.update_id = str(uuid4())

    def table(self, name: str, generation: int | None = None) -> Table:
        """Return a table handle for the given generation (the latest by default). The table need not exist yet."""
        folder = self.root / _validate_name(name)
        if generation is None:
            generation = max(
                (int(v[1:]) for v in folder.names() if re.fullmatch(r"v\d+", v)),
                default=0,
            )
        return Table(self.root, name, generation)

    def names(self) -> list[str]:
        return [name for name in self.root.names() if not name.startswith(("_", "."))]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents and read them back. A schema change starts a new generation."""
        table = self.table(name)
        if (
            table.definition
            and table.definition.schema.simpleString() != rows.schema.simpleString()
        ):
            table = self.table(name, table.generation + 1)
        table.replace(rows)
        return table.read()


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(
            f"{name!r} cannot name a folder: use letters, digits, dots, hyphens and underscores."
        )
    return name
