"""Identify and filter documents without assuming that their ids are non-null or unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources.scratch import materialize

ROW_KEY_COLUMNS = ["doc_id", "text_key"]


def text_or_empty(text: Column | str) -> Column:
    """Return the text with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def build_row_key(id_column: str, *content_columns: Column | str) -> list[Column]:
    """Build the `ROW_KEY_COLUMNS` join key that identifies a row across scans. Only duplicate rows share a key."""
    null_safe_inputs = [
        part for column in content_columns for part in (column, isnull(column))
    ]
    return [
        col(id_column).cast("bigint").alias("doc_id"),
        xxhash64(*null_safe_inputs).alias("text_key"),
    ]


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row` id and materialize the result, so that the ids stay stable across task retries."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def filter_kept_documents(
    docs: DataFrame, key_columns: list[Column], decisions: DataFrame
) -> DataFrame:
    """Return the documents marked as `kept`, unchanged, with only one copy of duplicate rows.

    `decisions` must contain `ROW_KEY_COLUMNS`. Only keys with at least one dropped row are joined, so the
    documents are not shuffled as long as those keys are few enough to broadcast.
    """
    any_kept = bool_or("kept").alias("one_stays")
    all_kept = bool_and("kept").alias("all_stay")
    decisions_by_key = decisions.groupBy(*ROW_KEY_COLUMNS).agg(any_kept, all_kept)
    keys_with_drops = materialize(
        decisions_by_key.filter("NOT all_stay").drop("all_stay")
    )
    keyed_docs = docs.select(struct("*").alias("doc"), *key_columns)
    kept_docs = lookup(
        keyed_docs, broadcast_if_small(keys_with_drops), ROW_KEY_COLUMNS, "left_anti"
    ).select("doc")
    duplicate_keys = keys_with_drops.filter("one_stays")
    if not duplicate_keys.isEmpty():
        duplicate_docs = lookup(
            keyed_docs, broadcast_if_small(duplicate_keys), ROW_KEY_COLUMNS, "left_semi"
        )
        representative = min_by("doc", xxhash64(col("doc").cast("string"))).alias("doc")
        kept_docs = kept_docs.unionByName(
            duplicate_docs.groupBy(*ROW_KEY_COLUMNS).agg(representative).select("doc")
        )
    return kept_docs.select("doc.*")


def flatten_struct(
    df: DataFrame, struct_column: str, extra_columns: dict[str, Column]
) -> DataFrame:
    """Select the fields of a struct column followed by `extra_columns`, which replace fields of the same name."""
    field_names = [
        name
        for name in df.schema[struct_column].dataType.names
        if name.lower() not in extra_columns
    ]
    fields = (col(struct_column).getField(name).alias(name) for name in field_names)
    return df.select(
        *fields, *(column.alias(name) for name, column in extra_columns.items())
    )
