"""Strict ingestion of CSV files with a header row, and their downstream tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, desc, lit
from pyspark.sql.types import DataType, StringType, StructField, StructType

from wardlake.functions import csv
from wardlake.functions.columns import first_matching_label, quote_identifier
from wardlake.functions.provenance import PROVENANCE_COLUMNS, with_comments
from wardlake.operators.expectations import Action, Rule
from wardlake.operators.lines import (
    RESCUED_DATA_COLUMN,
    conform_to_schema,
    is_data_line,
    cast_fields,
    with_file_columns,
)
from wardlake.operators.profiles import infer_types
from wardlake.sources.landing import entity_folder, split_batch, stream_lines
from wardlake.sources.scratch import materialized
from wardlake.sources.storage import Draft
from wardlake.sources.tables import Definition, Lake, Table
from wardlake.specs import TableSpec
from wardlake.specs.stored import find_spec
from wardlake.streaming.flow import Flow
from wardlake.streaming.silver import SilverLoad

_FILE_STATUS_SCHEMA = "file string, header string, status string, data_lines bigint"
_METADATA_COLUMNS = ("file_metadata", "ingest_time")
_MAX_FILES_IN_ERROR = 20


class BadFilesError(RuntimeError):
    """Raised when an update finds files with a mismatched header or malformed lines. No table is modified.

    `listing` is the path to a Parquet directory with the `file` and `status` of every bad file.
    """

    def __init__(self, message: str, listing: str):
        super().__init__(message)
        self.listing = listing


def ingest_strict(
    lake: Lake,
    landing_root: str,
    table_name: str = "encounters",
    full_refresh: bool = False,
    header: Sequence[str] | None = None,
    type_hints: Mapping[str, DataType] | None = None,
    set_aside_bad_files: bool = False,
) -> Table:
    """Append new files to `<table_name>_bronze`, with one column per header name. Fields are trimmed.

    The schema is fixed on the first write. Column names come from `header`, defaulting to the most
    common header, and types are inferred from all values unless set in `type_hints`. Later values that
    cannot be cast go to the rescued data column.

    Each file is loaded atomically. A mismatched header or a line with the wrong field count fails the
    update. Rerun after removing the bad files, or pass `set_aside_bad_files` to skip them.
    `<table_name>_bronze_files` records the load status of every file.
    """
    stream = stream_lines(entity_folder(lake.spark, landing_root, table_name))
    flow = Flow(lake, f"{table_name}_bronze", full_refresh)
    bronze = flow.table()
    status_table = flow.table("_files").define(
        Definition(StructType.fromDDL(_FILE_STATUS_SCHEMA))
    )
    expected_names = [name.strip().upper() for name in header or ()]
    hints = {name.upper(): data_type for name, data_type in (type_hints or {}).items()}

    def define_bronze_schema(
        names: Sequence[str], types: Mapping[str, DataType]
    ) -> None:
        fields = [
            StructField(name, types.get(name, StringType()))
            for name in (*names, RESCUED_DATA_COLUMN)
        ]
        schema = StructType(
            [*with_comments(stream.select(*_METADATA_COLUMNS).schema), *fields]
        )
        bronze.define(
            Definition(
                schema,
                f"The records of every sound {table_name} file.",
                {"quality": "bronze"},
            )
        )

    def append_valid_files(
        lines: DataFrame, file_statuses: DataFrame, names: Sequence[str], label: str
    ) -> None:
        records = with_file_columns(lines, file_statuses, ["file"]).filter(
            (col("status") == "loaded") & is_data_line()
        )
        if not bronze.is_written():
            define_bronze_schema(
                names,
                (
                    hints
                    if hints.keys() >= set(names)
                    else _infer_column_types(records, names) | hints
                ),
            )
        flow.append_and_log(
            bronze,
            cast_fields(records, _record_schema(bronze), _METADATA_COLUMNS),
            label,
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        with split_batch(batch) as (lines, headers):
            names = _record_schema(bronze).names or _most_common_header(headers)
            with materialized(
                _get_file_statuses(with_file_columns(lines, headers, ["file"]), names)
            ) as file_statuses:
                line_counts_by_status = dict(
                    file_statuses.groupBy("status").sum("data_lines").collect()
                )
                if (
                    line_counts_by_status.keys() - {"loaded"}
                    and not set_aside_bad_files
                ):
                    raise _build_bad_files_error(
                        file_statuses, Draft(lake.root / "_errors", label).uri
                    )
                if line_counts_by_status.get("loaded"):
                    append_valid_files(lines, file_statuses, names, label)
                status_table.append(file_statuses, label)

    if not bronze.is_written():
        define_bronze_schema(expected_names, hints)
    flow.drain(stream, process_batch)
    return bronze


def _record_schema(bronze: Table) -> StructType:
    return StructType(
        [
            field
            for field in bronze.definition.schema
            if field.name not in (*PROVENANCE_COLUMNS, RESCUED_DATA_COLUMN)
        ]
    )


def _most_common_header(headers: DataFrame) -> list[str]:
    header_counts = headers.groupBy(
        csv.header_names(col("header")).alias("names")
    ).count()
    most_common = header_counts.orderBy(desc("count"), "names").first()
    return most_common["names"] if most_common else []


def _get_file_statuses(lines: DataFrame, expected_names: Sequence[str]) -> DataFrame:
    is_malformed = is_data_line() & (col("width") != len(expected_names))
    error_conditions = {
        "bad_header": csv.header_names(col("header"))
        != lit(list(expected_names)).cast("array<string>"),
        "malformed": bool_or(is_malformed),
    }
    return lines.groupBy("file", "header").agg(
        first_matching_label(error_conditions, "loaded").alias("status"),
        count_if(is_data_line()).alias("data_lines"),
    )


def _build_bad_files_error(
    file_statuses: DataFrame, listing_path: str
) -> BadFilesError:
    bad_files = file_statuses.filter("status != 'loaded'")
    bad_files.write.parquet(listing_path)
    preview = ", ".join(
        f"{row.file} ({row.status})"
        for row in bad_files.orderBy("file").take(_MAX_FILES_IN_ERROR)
    )
    return BadFilesError(
        f"Cannot load {bad_files.count()} file(s), first {preview}. All are listed in {listing_path}",
        listing_path,
    )


def _infer_column_types(
    records: DataFrame, names: Sequence[str]
) -> dict[str, DataType]:
    inferred_types = infer_types(
        records.withColumn("names", lit(list(names)))
    ).collect()
    return {
        row.column_name: DataType.fromDDL(row.inferred_type) for row in inferred_types
    }


def ingest_for_spec(lake: Lake, landing_root: str, spec: TableSpec, **options) -> Table:
    """Run `ingest_strict` with the spec's source columns as the header and its types as type hints."""
    hints = {
        source: field.dataType
        for source, field in zip(spec.sources, spec.schema, strict=True)
    }
    hints.pop(RESCUED_DATA_COLUMN, None)
    return ingest_strict(
        lake, landing_root, spec.name, header=list(hints), type_hints=hints, **options
    )


def append_conformed(lake: Lake, spec: TableSpec, full_refresh: bool = False) -> Table:
    """Conform new `<name>_bronze` rows to the spec's schema, append them to `<name>`, and log rule metrics."""
    bronze = lake.table(f"{spec.name}_bronze")
    flow = Flow(lake, spec.name, full_refresh, bronze)
    conformed = conform_to_schema(
        bronze.stream(), spec.sources, spec.schema, _METADATA_COLUMNS
    )
    schema = with_comments(conformed.schema, spec.schema)
    table = flow.table().define(
        Definition(schema, spec.comment, spec.properties, hidden=_METADATA_COLUMNS)
    )
    flow.drain(
        conformed,
        lambda batch, label: flow.append_and_log(table, batch, label, spec.rules),
    )
    return table


def refresh_from_spec_table(
    lake: Lake,
    table_name: str | None = None,
    full_refresh: bool = False,
    spec_path: str | None = None,
) -> Table:
    """Upsert new bronze rows into silver using a stored spec, looked up by table name or path.

    Rows whose key columns are all null identify no record, so they are quarantined regardless of the
    spec's rules. This check is skipped for tables that keep history.
    """
    spec = find_spec(lake, table_name, spec_path)
    if not spec.keep_history:
        has_key = " OR ".join(
            f"{quote_identifier(key)} IS NOT NULL" for key in spec.keys
        )
        spec = replace(
            spec,
            rules=(*spec.rules, Rule(f"{spec.name}_key_missing", has_key, Action.DROP)),
        )
    bronze = lake.table(f"{spec.name}_bronze")
    conformed = conform_to_schema(
        bronze.stream(), spec.sources, spec.schema, _METADATA_COLUMNS
    )
    return (
        SilverLoad(lake, spec, conformed, full_refresh=full_refresh, source=bronze)
        .update()
        .table
    )
