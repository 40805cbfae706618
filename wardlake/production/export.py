"""Export typed tables to a run folder as CSV files with headers, and read them back."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake.concurrency import map_concurrently
from wardlake.functions import csv, paths
from wardlake.functions.columns import quote_identifier
from wardlake.sources.storage import Location
from wardlake.specs import TableSpec

_CSV_OPTIONS = {
    **csv.DIALECT,
    "header": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_run(
    volume: Location,
    run_name: str,
    tables: Iterable[tuple[TableSpec, DataFrame]],
    has_faults: bool = False,
) -> bool:
    """Write each table to `<entity>.csv` in a new run folder, with a header in every part file.

    The run is published atomically and is immutable: if it already exists, write nothing and return False.
    Values round-trip, except that empty strings read back as null and line breaks as spaces.
    If `has_faults` is set, the run is marked so that no further faults are injected.
    """
    raw_dir = volume / paths.RAW_DIR
    if (raw_dir / run_name).exists():
        return False
    temp_dir = raw_dir.draft()

    def write_table(table: tuple[TableSpec, DataFrame]) -> None:
        spec, df = table
        columns = (
            csv.format_field(col(quote_identifier(field.name)), field.dataType)
            for field in spec.schema
        )
        df.select(*columns).toDF(*spec.header_names).write.options(**_CSV_OPTIONS).csv(
            f"{temp_dir}/{spec.name}.csv"
        )

    map_concurrently(volume.spark, write_table, tables)
    if has_faults:
        (temp_dir / paths.SUCCESS_MARKER).write_bytes(
            f"{paths.SUCCESS_MARKER_TEXT}\n".encode()
        )
    temp_dir.publish_as(raw_dir / run_name)
    return True


def read_run(volume: Location, run_name: str, spec: TableSpec) -> DataFrame:
    """Read one entity's typed rows from a run written by `write_run`."""
    reader = volume.spark.read.schema(
        ", ".join(f"{quote_identifier(name)} string" for name in spec.schema.names)
    )
    raw_df = reader.options(**_CSV_OPTIONS).csv(
        f"{volume}/{paths.RAW_DIR}/{run_name}/{spec.name}.csv"
    )
    return raw_df.select(
        *(
            csv.parse_field(col(quote_identifier(field.name)), field.dataType).alias(
                field.name
            )
            for field in spec.schema
        )
    )
