"""Running aggregates and row numbers over groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from wardlake.functions.columns import quote_identifier
from wardlake.operators.joins import lookup
from wardlake.sources.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate paired with a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


GREATEST = MergeableAggregate(F.max, greatest)
LEAST = MergeableAggregate(F.min, least)
SUM = MergeableAggregate(
    F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
)


@dataclass(frozen=True)
class Ordering:
    """A skew-resistant window grouped by `keys` and sorted ascending by `order`, which must be unique per group.

    A regular window sends each group to one task, which fails when a group holds a third of the table.
    Instead, rows are range-partitioned into evenly sized slices, and windows run within each slice.
    Partial aggregates from the group's other slices are merged in separately.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows, add a slice id, and materialize so every consumer sees the same boundaries."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))

    def before(
        self, sliced: DataFrame, output_col: str, agg: MergeableAggregate, value: Column
    ) -> DataFrame:
        """Add a column that aggregates `value` over the preceding rows in each row's group."""
        return self._running(sliced, output_col, agg, value, asc)

    def after(
        self, sliced: DataFrame, output_col: str, agg: MergeableAggregate, value: Column
    ) -> DataFrame:
        """Add a column that aggregates `value` over the following rows in each row's group."""
        return self._running(sliced, output_col, agg, value, desc)

    def _running(
        self,
        sliced: DataFrame,
        output_col: str,
        agg: MergeableAggregate,
        value: Column,
        direction,
    ) -> DataFrame:
        def preceding_window(partition_cols, order_by):
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        slice_keys = [*self.keys, SLICE_COLUMN]
        cross_slice_window = preceding_window(self.keys or [lit(0)], [SLICE_COLUMN])
        carryover = (
            self._crossing(sliced)
            .groupBy(*slice_keys)
            .agg(agg.aggregate(value).alias("_gathered"))
            .select(
                *slice_keys,
                agg.aggregate(col("_gathered"))
                .over(cross_slice_window)
                .alias("_carried"),
            )
            .filter(col("_carried").isNotNull())
        )
        within_slice = sliced.withColumn(
            output_col,
            agg.aggregate(value).over(preceding_window(slice_keys, self.order)),
        )
        # Only one group can span each slice boundary, so there are fewer carryover rows than slices.
        joined = lookup(within_slice, broadcast(carryover), slice_keys)
        return joined.withColumn(
            output_col, agg.combine(col(output_col), col("_carried"))
        ).drop("_carried")

    def _crossing(self, sliced: DataFrame) -> DataFrame:
        """Return the rows of groups that may span multiple slices, i.e. groups that sort last in some slice."""
        if not self.keys:
            return sliced
        last_groups = (
            sliced.groupBy(SLICE_COLUMN)
            .agg(F.max(struct(*self.keys)).alias("_group"))
            .select("_group.*")
        )
        return lookup(sliced, broadcast(last_groups), self.keys, "left_semi")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Assign global 1-based row numbers in ascending order without a single-task sort. Ties are broken arbitrarily.

    Each task numbers its own range partition, and the numbers are then offset by the preceding partitions' row counts.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    slice_stats = numbered.groupBy(SLICE_COLUMN).agg(
        count("*").alias("_rows"), F.max(output_col).alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(lit(0)).orderBy(SLICE_COLUMN)
    )
    offsets = broadcast(
        slice_stats.select(
            SLICE_COLUMN, (cumulative_count - col("_last")).alias("_shift")
        )
    )
    return (
        numbered.join(offsets, SLICE_COLUMN)
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop(SLICE_COLUMN, "_shift")
    )


def cluster_rows(
    df: DataFrame, columns: Sequence[str], already_partitioned: bool = False
) -> DataFrame:
    """Cluster rows so that each output file is sorted by `columns` and covers its own value range.

    Rows with equal values may span files. If `already_partitioned` is set, rows are only sorted within partitions.
    """
    if columns and not already_partitioned:
        hashable_cols = (
            quote_identifier(field.name)
            for field in df.schema
            if isinstance(field.dataType, (NumericType, StringType))
        )
        df = df.repartitionByRange(*columns, xxhash64(*columns, *hashable_cols))
    return df.sortWithinPartitions(*columns) if columns else df


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int = 1) -> DataFrame:
    """Return the first `k` rows in sort order, with their position. Each task emits only its local top `k`."""
    position = row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: dict[str, float]
) -> DataFrame:
    """Return each group's `row_count` n and, for each named quantile q, the value at position ceil(q * n)."""
    ordering = Ordering(keys, [value_col])
    frequency = col("_copies")
    value_counts = ordering.slice(
        df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    )
    running_counts = ordering.after(
        ordering.before(value_counts, "_below", SUM, frequency),
        "_above",
        SUM,
        frequency,
    )
    cumulative_count = col("_below") + frequency
    group_size = cumulative_count + col("_above")
    return running_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("row_count"),
        *(
            F.min(
                when(cumulative_count >= group_size * quantile, col(value_col))
            ).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
