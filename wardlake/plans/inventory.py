"""Use the file listing to track files from run folders through the landing zone to the staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    size,
    zeroifnull,
)

from wardlake.functions import paths
from wardlake.functions.columns import all_of, first_matching_label, matching_names
from wardlake.functions.provenance import FILE_PATH
from wardlake.functions.time import seconds_between
from wardlake.operators.frames import union_all, where_not_null
from wardlake.operators.ordered import number_rows
from wardlake.production import listings
from wardlake.production.faults import FAULT_PLAN
from wardlake.sources.datasets import read_stage, read_table
from wardlake.specs import STAGED_ENTITIES
from wardlake.streaming.bronze import INGESTED_ENTITIES, entity_names

ENTITIES_PER_RUN = 18


def _with_landed_size(listing: DataFrame) -> DataFrame:
    """Return run files with a `landed_size` column, which is null for files that have not landed."""
    landed = listing.filter(col("file_path").startswith(f"{paths.LANDING_DIR}/"))
    sizes = landed.select(
        col("file_path").alias("landing_path"), col("file_size").alias("landed_size")
    )
    return listings.run_files(listing).join(sizes, "landing_path", "left")


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files in all run folders, with the run, entity and landing path derived from each path."""
    return listings.build_inventory(read_table(spark, data_dir, "file_listing"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List run files that still need to be corrupted or landed, numbered from the oldest run to the newest."""
    listing = read_table(spark, data_dir, "file_listing")
    marked = listings.marked_runs(listing).withColumn("marker", lit(True))
    files = _with_landed_size(listing).join(marked, "run_name", "left")
    file_statuses = files.select(
        "file_path",
        "run_name",
        "entity",
        (col("entity").isin(*FAULT_PLAN) & isnull("marker")).alias("needs_corruption"),
        isnull("landed_size").alias("needs_landing"),
    )
    return number_rows(
        file_statuses.filter("needs_corruption OR needs_landing"),
        ["run_name", "file_path"],
    )


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's files are all present, non-empty, and landed with matching sizes."""
    missing_entity_checks = {
        name: ~bool_or(col("entity") == name)
        for name in entity_names(INGESTED_ENTITIES)
    }
    violations = {
        "empty_files": col("file_size") == 0,
        "unlanded_files": isnull("landed_size"),
        "size_mismatches": col("landed_size") != col("file_size"),
    }
    files = _with_landed_size(read_table(spark, data_dir, "file_listing"))
    runs = files.groupBy("run_name").agg(
        count_distinct("entity").alias("entity_count"),
        matching_names(missing_entity_checks).alias("missing_entities"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    has_all_entities = (col("entity_count") >= ENTITIES_PER_RUN) & (
        size("missing_entities") == 0
    )
    return runs.withColumn(
        "complete", has_all_entities & all_of(col(name) == 0 for name in violations)
    )


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing file as `ingested` (with its ingestion lag), `waiting` or `gone`.

    A `gone` file was ingested but is no longer listed, so a full refresh would lose its rows.
    """
    path = col("file_path")
    entity = first_matching_label(
        {
            name: path.startswith(f"{paths.LANDING_DIR}/{name}/")
            for name in STAGED_ENTITIES
        }
    )
    landing = read_table(spark, data_dir, "file_listing").filter(
        path.startswith(paths.LANDING_DIR) & path.endswith(".csv")
    )
    listed_files = where_not_null(
        landing.select(entity.alias("entity"), path, "modified_at"), "entity"
    )
    staged_rows = union_all(
        read_stage(spark, data_dir, name).select(
            lit(name).alias("entity"), FILE_PATH, "ingest_time"
        )
        for name in STAGED_ENTITIES
    )
    staged_files = (
        where_not_null(staged_rows, "file_path")
        .groupBy("entity", path)
        .agg(count("*").alias("rows"), F.min("ingest_time").alias("ingested_at"))
    )
    status = first_matching_label(
        {"waiting": isnull("rows"), "gone": isnull("modified_at")}, "ingested"
    )
    return listed_files.join(staged_files, ["entity", "file_path"], "full").select(
        "entity",
        path,
        status.alias("status"),
        zeroifnull("rows").alias("staged_rows"),
        seconds_between("modified_at", "ingested_at").alias("lag_seconds"),
    )
