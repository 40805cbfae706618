"""Approximate aggregates from fixed-size, mergeable sketches. Only sketches are shuffled, so skew has no effect."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    when,
    xxhash64,
)

# 2**14 registers take 8 KiB and give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# At this size, the quantile rank error is below 0.07% with 99% confidence.
_KLL_SIZE = 4096


def distinct_sketches(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    columns_by_alias: Mapping[str, str],
) -> DataFrame:
    """Return each group's exact `row_count` and a HyperLogLog sketch of each given column, named by its alias."""

    def build_sketch(column: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values to count them too.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_PRECISION)

    sketches = (
        build_sketch(column).alias(name) for name, column in columns_by_alias.items()
    )
    return df.groupBy(*group_cols).agg(count("*").alias("row_count"), *sketches)


def estimate_distinct(
    sketches: DataFrame, group_cols: Sequence[Column | str], sketch_cols: Iterable[str]
) -> DataFrame:
    """Roll up `distinct_sketches` output into approximate distinct counts. A value in several sketches counts once."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols
    )
    return sketches.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def money_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's exact `row_count`, `min_amount` and `max_amount`, and an estimate of each named quantile.

    Amounts are sketched as integer cents, so every estimate is exactly one of the group's amounts.
    """
    summaries = (
        df.filter(isnotnull(amount_col))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            F.min(amount_col).alias("min_amount"),
            F.max(amount_col).alias("max_amount"),
            kll_sketch_agg_bigint(
                (col(amount_col) * 100).cast("bigint"), _KLL_SIZE
            ).alias("_cents"),
        )
    )

    def estimate_quantile(quantile: float) -> Column:
        cents = kll_sketch_get_quantile_bigint("_cents", lit(quantile))
        return (cents.cast("decimal(20,0)") / 100).cast(df.schema[amount_col].dataType)

    estimates = (
        estimate_quantile(quantile).alias(name) for name, quantile in quantiles.items()
    )
    return summaries.select(
        *group_cols, "row_count", "min_amount", *estimates, "max_amount"
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find each column's non-null strings with a relative frequency of at least `support`, and none below half of it.

    Returns `column_name`, `key_value` and `estimated_rows`. A frequent-items sketch with m counters
    has an error of at most 3.5 / m of the row count, which is kept below a tenth of `support`.
    """
    num_candidates = math.ceil(2 / support)
    max_items_tracked = math.ceil(40 / support)
    summaries = (
        struct(
            lit(column).alias("column_name"),
            call_function(
                "approx_top_k", col(column), lit(num_candidates), lit(max_items_tracked)
            ).alias("_top"),
        )
        for column in columns
    )
    return (
        df.agg(count("*").alias("_rows"), array(*summaries).alias("_summaries"))
        .select("_rows", inline("_summaries"))
        .select(
            "_rows", "column_name", inline("_top").alias("key_value", "estimated_rows")
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= 0.75 * support * col("_rows"))
        )
        .drop("_rows")
    )
