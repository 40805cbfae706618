"""Joins that stay balanced when the join key is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from wardlake.functions.columns import all_of, quote_identifier, total
from wardlake.operators.frames import union_all, where_not_null
from wardlake.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join to a lookup table that has one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    A table that was just grouped by the key does not, so a plain join would send all rows of a
    hot key to one task. Null-safe keys force a separate shuffle, which lets AQE split the partition.
    """
    key_aliases = {key: f"_lookup_{position}" for position, key in enumerate(on)}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _estimate_value_bytes(field: StructField) -> Column:
    value = col(quote_identifier(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return coalesce(4 * octet_length(to_json(value)), lit(0)) + 16
    if isinstance(field.dataType, (BinaryType, StringType)):
        return coalesce(octet_length(value), lit(0)) + 16
    return lit(24)


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Hint a broadcast join if the estimated size is within `limit_bytes`, otherwise a sort-merge join.

    Estimating the size up front avoids a shuffle of the large side that AQE would already have
    started. The estimate evaluates `df`, so it should be materialized or cheap to compute.
    """
    row_bytes = sum(
        (_estimate_value_bytes(field) for field in df.schema), lit(_ROW_OVERHEAD_BYTES)
    )
    can_broadcast = df.agg(total(row_bytes)).first()[0] <= limit_bytes
    return df.hint("broadcast" if can_broadcast else "merge")


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return child rows whose foreign key has no matching parent. Rows with a null in any key column are skipped.

    Only distinct keys are shuffled to find the missing ones, which are then joined back to the child rows.
    """
    non_null_children = where_not_null(child_df, *on)
    keys = union_all(
        side.select(*on, lit(is_parent).alias("_is_parent"))
        for side, is_parent in ((non_null_children, False), (parent_df, True))
    )
    missing_keys = (
        keys.groupBy(*on)
        .agg(bool_or("_is_parent").alias("_found"))
        .filter(~col("_found"))
    )
    return lookup(
        non_null_children,
        broadcast_if_small(materialize(missing_keys.select(*on))),
        on,
        "left_semi",
    )


def get_single_value(df: DataFrame, condition: Column, column: Column | str):
    """Return a value from the single matching row, or None if no row matches. Raise LookupError if several do."""
    matches = df.filter(condition).select(column).take(2)
    if len(matches) > 1:
        raise LookupError(f"More than one row matches {condition}.")
    return matches[0][0] if matches else None
