"""Interval operations on grouped periods that avoid self-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wardlake.functions.columns import is_true
from wardlake.operators.ordered import LEAST, SLICE_COLUMN, Ordering
from wardlake.sources.scratch import materialize

_OPEN_END = 2**63 - 1


def find_next_period(
    periods: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """For each period, find the first period in its group that starts strictly after it ends.

    Ties are broken by the lowest id. Returns the keys, the id, the end, `next_id` and `next_start`.
    Starts and ends are exploded into one timeline, where each end event looks up the next start event.
    """
    events = array(
        struct(col(start_col).alias("_at"), lit(False).alias("_is_end")),
        struct(col(end_col).alias("_at"), lit(True).alias("_is_end")),
    )
    ordering = Ordering(keys, ["_at", "_is_end", id_col])
    timeline = ordering.slice(periods.select(*keys, id_col, inline(events)))
    start_event = when(~col("_is_end"), struct("_at", id_col))
    return (
        ordering.after(timeline, "_next", LEAST, start_event)
        .filter("_is_end")
        .select(
            *keys,
            id_col,
            col("_at").alias(end_col),
            col("_next")[id_col].alias("next_id"),
            col("_next._at").alias("next_start"),
        )
    )


def _gathered(
    periods: DataFrame, group_cols: Sequence[Column | str], sum_cols: Sequence[str]
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in sum_cols)
    return periods.groupBy(*group_cols).agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), *sums
    )


def _merge_within_group(
    periods: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's periods. A new episode begins when a period starts after all earlier ones have ended."""
    window = Window.partitionBy(*group_cols).orderBy("_start")
    max_previous_end = F.max("_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = periods.withColumn(
        "_opening", when(~is_true(col("_start") <= max_previous_end), col("_start"))
    )
    return _gathered(
        marked.withColumn("_opening", F.max("_opening").over(window)),
        [*group_cols, "_opening"],
        sum_cols,
    )


def merge_periods(
    periods: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each group's overlapping or touching periods into one row per episode, summing `sum_cols`.

    A null end means the period is open-ended. Periods are range-partitioned into evenly sized slices and merged
    within each. A second pass merges only the periods at slice boundaries, which is at most two rows per slice.
    """
    bounds = unix_micros(start_col).alias("_start"), coalesce(
        unix_micros(end_col), lit(_OPEN_END)
    ).alias("_end")
    partitioned = periods.select(*keys, *bounds, *sum_cols).repartitionByRange(
        *keys, "_start", "_end", *sum_cols
    )
    partial_episodes = materialize(
        _merge_within_group(
            partitioned.withColumn(SLICE_COLUMN, spark_partition_id()),
            [*keys, SLICE_COLUMN],
            sum_cols,
        )
    )

    def sort_key(name: str) -> Column:
        return struct(*keys, col(name).alias("_at"))

    preceding_slices = (
        Window.partitionBy(lit(0))
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = partial_episodes.groupBy(SLICE_COLUMN).agg(
        F.max(sort_key("_end")).alias("_last")
    )
    joined = partial_episodes.join(
        broadcast(
            boundaries.withColumn("_carried", F.max("_last").over(preceding_slices))
        ),
        SLICE_COLUMN,
    )
    overlaps_previous = is_true(sort_key("_start") <= col("_carried"))
    at_boundary = overlaps_previous | (sort_key("_end") == col("_last"))
    boundary_episodes = _merge_within_group(
        _gathered(
            joined.filter(at_boundary),
            [*keys, SLICE_COLUMN, overlaps_previous],
            sum_cols,
        ),
        keys,
        sum_cols,
    )
    end_timestamp = timestamp_micros(nullif("_end", lit(_OPEN_END))).alias(end_col)
    output_cols = [
        *keys,
        timestamp_micros("_start").alias(start_col),
        end_timestamp,
        *sum_cols,
    ]
    return (
        joined.filter(~at_boundary)
        .select(*output_cols)
        .union(boundary_episodes.select(*output_cols))
    )
