"""General helpers for combining, reshaping and reusing DataFrames."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    first,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from wardlake.functions.columns import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as column names or counters, from a literal in the query plan.

    `createDataFrame` would start Python workers each time the DataFrame is evaluated.
    """
    values = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(values))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed line, so that they are computed once per row.

    After a plain projection, the optimizer inlines the expression into every filter that references the
    column. It cannot push those filters through a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across outputs and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def where_all(rows: DataFrame, predicates: Iterable[str]) -> DataFrame:
    """Return the rows that satisfy every SQL predicate."""
    return rows.filter(all_of(expr(predicate) for predicate in predicates))


def where_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike `dropna`, this filter is pushed down to the scan."""
    return rows.filter(all_of(isnotnull(name) for name in columns))


def pivot_first(
    df: DataFrame, group_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Pivot (key, value) rows into one row per group, with `columns` mapping output column names to keys."""
    return df.groupBy(*group_cols).agg(
        *(
            first(when(col("key") == key, col("value")), ignorenulls=True).alias(name)
            for name, key in columns.items()
        )
    )
