"""Buffer child rows until their parent arrives on a separate stream."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, unix_micros

from wardlake.operators.frames import union_all, where_not_null
from wardlake.operators.joins import lookup
from wardlake.sources.scratch import materialized
from wardlake.sources.tables import Definition, Lake, Table
from wardlake.streaming.flow import Flow


class ReleaseResult(NamedTuple):
    """Tables of released rows (with `released_at`), pending rows, and the earliest `parent_time` per key."""

    released: Table
    waiting: Table
    parents: Table


def release_when_parent_arrives(
    lake: Lake, name: str, children_df: DataFrame, parents_df: DataFrame, join_key: str
) -> ReleaseResult:
    """Append each child row to table `name` exactly once, as soon as a parent with the same join key is seen.

    Both streams must have an `ingest_time` column and arrive in that order. Pending rows never expire,
    so a stream-stream join would keep every child in state indefinitely, with all children of a hot key
    in one partition. This function instead buffers only the pending children, in a queryable table.
    Each micro-batch looks up only the stored parents and children that match its keys.
    """
    flow = Flow(lake, name)
    parent_arrivals_df = where_not_null(parents_df, join_key).select(
        join_key,
        col("ingest_time").alias("parent_time"),
        (-unix_micros("ingest_time")).alias("earliness"),
    )
    combined_df = union_all([children_df, parent_arrivals_df])
    has_parent = isnotnull("parent_time")
    released_columns = [
        *children_df.columns,
        greatest("ingest_time", "parent_time").alias("released_at"),
    ]
    parents_table = flow.table("_parents").define(
        Definition(parent_arrivals_df.schema, keys=[join_key], order=["earliness"])
    )
    released_table = flow.table().define(
        Definition(combined_df.select(*released_columns).schema)
    )
    pending_table = flow.table("_waiting").define(
        Definition(children_df.schema, keys=[join_key])
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with materialized(batch_df) as incoming_df:
            parents_table.merge(
                incoming_df.filter(has_parent).select(*parent_arrivals_df.columns),
                label,
            )
            new_children_df = incoming_df.filter(~has_parent).select(
                *children_df.columns
            )
            candidates_df = union_all(
                [pending_table.stored_rows_for(incoming_df), new_children_df]
            )
            # Update the pending table last so that a replayed batch sees the same candidates.
            with materialized(
                lookup(
                    candidates_df,
                    parents_table.stored_rows_for(incoming_df),
                    [join_key],
                )
            ) as joined_df:
                released_table.append(
                    joined_df.filter(has_parent).select(*released_columns), label
                )
                pending_table.revise(
                    joined_df,
                    lambda _: joined_df.filter(~has_parent).select(
                        *children_df.columns
                    ),
                    label,
                )

    flow.drain(combined_df, process_batch)
    return ReleaseResult(released_table, pending_table, parents_table)
