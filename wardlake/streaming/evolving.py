"""Bronze ingestion with header-based schema evolution for added, removed and reordered columns."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    col,
    concat_ws,
    get,
    inline,
    isnull,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wardlake.functions import csv
from wardlake.functions.provenance import PROVENANCE_COLUMNS, with_comments
from wardlake.operators.frames import with_columns_evaluated_once
from wardlake.operators.lines import is_data_line, with_file_columns
from wardlake.sources.landing import entity_folder, split_batch, stream_lines
from wardlake.sources.tables import Definition, Lake, Table
from wardlake.streaming.flow import Flow

# Matches numbers, dates, timestamps and UUIDs, which appear in data rows but not in headers.
_DATA_VALUE_PATTERN = r"\A(?:[-+]?[\d.]+|\d{4}-\d\d-\d\d.*|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12})\z"


def get_header_columns(bronze: Table) -> dict[str, str]:
    """Return a mapping of column name to header name for the columns derived from file headers."""
    schema = bronze.definition.schema
    return {
        column.name: column.metadata["header"]
        for column in schema
        if "header" in column.metadata
    }


def ingest_evolving(
    lake: Lake, landing_root: str, entity: str, full_refresh: bool = False
) -> Table:
    """Append new files to `<entity>_bronze` as trimmed strings, mapping fields to columns by header name.

    A new header name adds a column, which is null for existing rows. Lines whose field count differs from
    the header's cannot be mapped and are quarantined in `<entity>_bronze_set_aside` with their file metadata.
    Headerless files, where at least half the first line's non-empty fields look like data, are quarantined in full.
    """
    stream_df = stream_lines(entity_folder(lake.spark, landing_root, entity))
    flow = Flow(lake, f"{entity}_bronze", full_refresh)
    quarantine_table = flow.table("_set_aside").define(
        Definition(with_comments(stream_df.schema))
    )
    bronze = flow.table()
    if not bronze.definition:
        comment = f"The fields of every {entity} file, by header name."
        bronze.define(
            Definition(
                with_comments(stream_df.drop("value").schema),
                comment,
                {"quality": "bronze"},
            )
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with split_batch(batch_df) as (lines_df, headers_df):
            header_names = csv.header_names(col("header"))
            parsed_headers_df = with_columns_evaluated_once(
                headers_df, names=when(_is_header_row(header_names), header_names)
            )
            layouts_df = with_columns_evaluated_once(
                parsed_headers_df, columns=_normalize_column_names(col("names"))
            )
            columns = _evolve_schema(bronze, layouts_df)
            target_columns = lit(columns).cast("array<string>")
            field_indices = transform(
                target_columns,
                lambda column: array_position("columns", column).cast("int") - 1,
            )
            files_df = layouts_df.select(
                "file",
                "header",
                array_size("names").alias("expected"),
                field_indices.alias("places"),
            )
            records_df = with_file_columns(lines_df, files_df, ["file"])
            field_count_matches = col("width").eqNullSafe(col("expected"))
            is_malformed = ~field_count_matches & when(
                isnull("expected"), col("value") != ""
            ).otherwise(is_data_line())
            quarantine_table.append(
                records_df.filter(is_malformed).select(*stream_df.columns), label
            )
            flow.append_and_log(
                bronze,
                _map_fields_to_columns(
                    records_df.filter(field_count_matches & is_data_line()), columns
                ),
                label,
            )

    flow.drain(stream_df, process_batch)
    return bronze


def _map_fields_to_columns(records_df: DataFrame, columns: list[str]) -> DataFrame:
    """Map fields to columns by the indices in `places`. Trimming as one array keeps the plan small for wide tables."""
    trimmed_fields = transform(
        "places",
        lambda index: csv.null_if_empty(csv.trim_whitespace(get("fields", index))),
    )
    value_columns = (
        col("cells")[index].alias(column) for index, column in enumerate(columns)
    )
    return with_columns_evaluated_once(records_df, cells=trimmed_fields).select(
        "file_metadata", "ingest_time", *value_columns
    )


def _is_header_row(fields: Column) -> Column:
    data_field_count = size(
        F.filter(fields, lambda field: field.rlike(_DATA_VALUE_PATTERN))
    )
    return (data_field_count == 0) | (
        2 * data_field_count < size(array_remove(fields, ""))
    )


def _normalize_column_names(names: Column) -> Column:
    """Convert header names to column names, adding a numeric suffix to empty, reserved or duplicate names."""

    def to_column_name(name: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
        )
        is_available = (occurrence == 1) & ~name.isin(
            "", *map(str.upper, PROVENANCE_COLUMNS)
        )
        return when(is_available, name).otherwise(concat_ws("#", name, occurrence))

    return transform(names, to_column_name)


def _evolve_schema(bronze: Table, layouts_df: DataFrame) -> list[str]:
    """Add the batch's new columns to the table schema and return all header-derived column names."""
    existing_columns = get_header_columns(bronze)
    batch_columns = (
        layouts_df.select(inline(arrays_zip("columns", "names"))).distinct().collect()
    )
    new_columns = sorted(
        (column, name)
        for column, name in batch_columns
        if column not in existing_columns
    )
    new_fields = [
        StructField(column, StringType(), metadata={"header": name})
        for column, name in new_columns
    ]
    definition = bronze.definition
    bronze.define(
        replace(definition, schema=StructType([*definition.schema, *new_fields]))
    )
    return [*existing_columns, *(column.name for column in new_fields)]
