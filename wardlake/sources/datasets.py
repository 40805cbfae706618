"""Read a job's input tables by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.concurrency import map_concurrently
from wardlake.functions.provenance import STAGED_ORDER_COLUMNS
from wardlake.operators import expectations, versions
from wardlake.operators.frames import union_all
from wardlake.sources.storage import Location
from wardlake.sources.tables import Lake
from wardlake.specs import STAGED_ENTITIES, TableSpec, bundled_spec, parse_specs


def find_parquet_path(
    spark: SparkSession, data_dir: str, table_name: str
) -> str | None:
    """Return the path to `<table_name>.parquet`, or None if it is missing and `data_dir` should be read as a lake."""
    parquet_path = Location(spark, data_dir) / f"{table_name}.parquet"
    return parquet_path.uri if parquet_path.exists() else None


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = find_parquet_path(spark, data_dir, table_name)
    return spark.read.parquet(path) if path else Lake(spark, data_dir).read(table_name)


def read_stage(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read an entity's staging table: all parsed rows with provenance, before quality rules or upserts."""
    return read_table(spark, data_dir, f"{entity}_stage")


def current_rows(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest staged record per key. Drop rules run first, so invalid rows never supersede valid ones."""
    return versions.get_latest_records(
        expectations.filter_valid_rows(staged_df, spec.rules),
        spec.keys,
        STAGED_ORDER_COLUMNS,
    )


def read_current(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read an entity's latest valid records using its bundled spec."""
    return current_rows(read_stage(spark, data_dir, entity), bundled_spec(entity))


def read_lines_archive(spark: SparkSession, data_dir: str, *entities: str) -> DataFrame:
    """Read archived CSV lines (run_name, entity, line_no, file_time, value), optionally filtered by entity."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return lines_df.filter(col("entity").isin(*entities)) if entities else lines_df


def read_source_specs(spark: SparkSession, data_dir: str) -> list[TableSpec]:
    """Load the `sources/` specs from `table_specs` (one row per entity), or the bundled specs if it is missing."""
    if not {"table_specs", "table_specs.parquet"} & set(
        Location(spark, data_dir).names()
    ):
        return list(map(bundled_spec, STAGED_ENTITIES))
    specs_df = read_table(spark, data_dir, "table_specs").filter(
        col("spec_path").startswith("sources/")
    )
    return parse_specs(
        spec_json
        for _, spec_json in sorted(specs_df.select("spec_path", "spec_json").collect())
    )


def measure_stages(
    spark: SparkSession,
    data_dir: str,
    metrics_fn: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    """Apply `metrics_fn` to each spec's staging table and union the results with a leading `entity` column."""

    def compute_entity_metrics(spec: TableSpec) -> DataFrame:
        return metrics_fn(read_stage(spark, data_dir, spec.name), spec).select(
            lit(spec.name).alias("entity"), "*"
        )

    return union_all(
        map_concurrently(
            spark, compute_entity_metrics, read_source_specs(spark, data_dir)
        )
    )
