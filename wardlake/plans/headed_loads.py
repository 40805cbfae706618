"""Replay archived raw lines through the header-based CSV ingestion jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    lit,
    sort_array,
    zeroifnull,
)

from wardlake.functions import paths
from wardlake.functions.columns import quote_identifier
from wardlake.functions.provenance import FILE_PATH
from wardlake.operators.lines import RESCUED_DATA_COLUMN
from wardlake.sources import replay
from wardlake.sources.datasets import read_lines_archive, read_table
from wardlake.sources.files import write_files
from wardlake.sources.scratch import scratch_folder
from wardlake.sources.tables import Lake
from wardlake.specs import bundled_spec
from wardlake.specs.stored import find_spec, load_specifications
from wardlake.streaming import headed
from wardlake.streaming.evolving import get_header_columns, ingest_evolving

# Maps the expected header names of a conditions file to output column names.
_CONDITION_FIELDS = {
    "START": "start_text",
    "STOP": "stop_text",
    "PATIENT": "patient",
    "ENCOUNTER": "encounter",
    "SYSTEM": "system",
    "CODE": "code",
    "DESCRIPTION": "description",
}


def bronze_csv_strict(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest encounters in strict mode and report each file's status: `loaded`, `bad_header` or `malformed`.

    An update that fails on bad files is retried with those files skipped.
    """
    lake = Lake(spark, output_root)
    header = bundled_spec("encounters").header_names
    for landing_root in replay.replay_landing(
        read_lines_archive(spark, data_dir, "encounters"), lake
    ):
        try:
            headed.ingest_strict(lake, landing_root, header=header)
        except headed.BadFilesError:
            headed.ingest_strict(
                lake, landing_root, header=header, set_aside_bad_files=True
            )
    loaded_counts = (
        lake.read("encounters_bronze").groupBy(col(FILE_PATH).alias("file")).count()
    )
    files = lake.read("encounters_bronze_files").join(loaded_counts, "file", "left")
    run_name = paths.run_name_from_uri("file", "encounters").alias("run_name")
    return files.select(
        run_name, "status", "data_lines", zeroifnull("count").alias("loaded_rows")
    )


def encounters_conform(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Conform all records from valid encounters files to the declared schema, retaining rescued data."""
    lake = Lake(spark, output_root)
    spec = bundled_spec("encounters_by_header")
    for landing_root in replay.replay_landing(
        read_lines_archive(spark, data_dir, spec.name), lake
    ):
        headed.ingest_for_spec(lake, landing_root, spec, set_aside_bad_files=True)
        table = headed.append_conformed(lake, spec)
    return table.stored_rows().select(
        paths.run_name_from_uri(FILE_PATH, spec.name).alias("run_name"),
        *spec.schema.names,
    )


def _load_spec_table(lake: Lake, data_dir: str) -> DataFrame:
    """Restore the archived documents under `specs/` as files, and load the lake's spec table from them."""
    documents = read_table(lake.spark, data_dir, "table_specs").filter(
        col("spec_path").startswith("specs/")
    )
    files = documents.selectExpr(
        "spec_path AS file_path",
        "1 AS line_no",
        "spec_json AS value",
        "now() AS file_time",
    )
    volume = scratch_folder(lake.spark)
    (volume / "specs").make_folder()
    write_files(files, volume)
    return load_specifications(lake, (volume / "specs").uri)


def table_specs_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load and flatten the table of header-based specs: one row per document, with nulls for malformed ones."""
    return _load_spec_table(Lake(spark, output_root), data_dir).select(
        "spec_path",
        "name",
        col("ddl.specification").alias("ddl_specification"),
        col("ddl.clauses").alias("ddl_clauses"),
        "as_select",
        "pkeys",
        "sequence_by",
        "stored_as",
    )


def _replay_by_stored_spec(lake: Lake, data_dir: str, **spec_filter: str) -> DataFrame:
    _load_spec_table(lake, data_dir)
    spec = find_spec(lake, **spec_filter)
    for landing_root in replay.replay_landing(
        read_lines_archive(lake.spark, data_dir, spec.name), lake
    ):
        headed.ingest_for_spec(lake, landing_root, spec, set_aside_bad_files=True)
        headed.refresh_from_spec_table(lake, **spec_filter)
    return lake.read(spec.name)


def silver_from_spec_table(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    table_name: str = "encounters",
) -> DataFrame:
    """Build a current-state silver table, looking up its projection, key, sequence and rules by table name."""
    return _replay_by_stored_spec(
        Lake(spark, output_root), data_dir, table_name=table_name
    )


def files_to_history(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    spec_path: str = "specs/medications_history.json",
) -> DataFrame:
    """Incrementally load valid files with an SCD Type 2 spec, returning each key's versions and validity periods."""
    return _replay_by_stored_spec(
        Lake(spark, output_root), data_dir, spec_path=spec_path
    ).drop(RESCUED_DATA_COLUMN)


def stream_schema_evolution(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest conditions by header name with schema evolution. Extra fields are listed as `NAME=text`."""
    lake = Lake(spark, output_root)
    for landing_root in replay.replay_landing(
        read_lines_archive(spark, data_dir, "conditions"), lake
    ):
        bronze = ingest_evolving(lake, landing_root, "conditions")
    columns = get_header_columns(bronze)

    def column_or_null(column: str) -> Column:
        return (
            col(quote_identifier(column))
            if column in columns
            else lit(None).cast("string")
        )

    extra_columns = {
        column: name
        for column, name in columns.items()
        if name not in _CONDITION_FIELDS
    }
    added = array(
        *(
            concat(lit(f"{name}="), column_or_null(column))
            for column, name in extra_columns.items()
        )
    )
    return bronze.read().select(
        paths.run_name_from_uri(FILE_PATH, "conditions").alias("run_name"),
        *(
            column_or_null(name).alias(output_name)
            for name, output_name in _CONDITION_FIELDS.items()
        ),
        sort_array(array_compact(added.cast("array<string>"))).alias("added_fields"),
    )
