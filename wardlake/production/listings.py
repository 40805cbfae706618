"""Parse file listings: DataFrames with a `file_path` column relative to the volume root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, split, substr, substring_index

from wardlake.functions import paths
from wardlake.functions.columns import any_of
from wardlake.operators.frames import union_all
from wardlake.sources.files import list_parts, group_parts_by_file
from wardlake.sources.storage import Location


def _parse_run_paths(listing_df: DataFrame, zone: str) -> DataFrame:
    """Split paths under `zone` into a non-empty `run_name` and a `file_name` relative to the run directory."""
    segments = split(substr("file_path", lit(len(zone) + 2)), "/", 2)
    zone_df = listing_df.filter(col("file_path").startswith(f"{zone}/"))
    return zone_df.withColumns(
        {"run_name": get(segments, 0), "file_name": get(segments, 1)}
    ).filter("run_name != ''")


def run_files(listing_df: DataFrame, zone: str = paths.RAW_DIR) -> DataFrame:
    """Return each run's top-level `.csv` files, adding `run_name`, `file_name`, `entity` and `landing_path`."""
    file_name = col("file_name")
    files_df = _parse_run_paths(listing_df, zone).filter(
        file_name.endswith(".csv") & ~file_name.contains("/")
    )
    entity = substring_index(file_name, ".", 1)
    return files_df.withColumns(
        {"entity": entity, "landing_path": paths.landing_path("run_name", entity)}
    )


def marked_runs(listing_df: DataFrame, zone: str = paths.RAW_DIR) -> DataFrame:
    """Return the `run_name` of each run with a success marker, which indicates that fault injection completed."""
    return (
        _parse_run_paths(listing_df, zone)
        .filter(col("file_name") == paths.SUCCESS_MARKER)
        .select("run_name")
    )


def prefer_corrupted_copies(listing_df: DataFrame) -> DataFrame:
    """Replace raw runs in the listing with their completed corrupted copies, and drop incomplete copies."""
    completed_runs_df = marked_runs(listing_df, paths.CORRUPTED_DIR)
    corrupted_df = _parse_run_paths(listing_df, paths.CORRUPTED_DIR).join(
        completed_runs_df, "run_name", "left_semi"
    )
    in_run_zone = any_of(
        col("file_path").startswith(f"{zone}/")
        for zone in (paths.RAW_DIR, paths.CORRUPTED_DIR)
    )
    listing_dfs = (
        listing_df.filter(~in_run_zone),
        _parse_run_paths(listing_df, paths.RAW_DIR).join(
            completed_runs_df, "run_name", "left_anti"
        ),
        corrupted_df.withColumn(
            "file_path", paths.run_path(paths.RAW_DIR, "run_name", "file_name")
        ),
    )
    return union_all(listing_dfs).select(*listing_df.columns)


def build_inventory(listing_df: DataFrame) -> DataFrame:
    """Return the run files in a listing, with metadata parsed from their paths."""
    run_time = paths.run_time(col("run_name")).alias("run_time")
    return run_files(listing_df).select(
        "file_path",
        "run_name",
        run_time,
        "entity",
        "landing_path",
        "file_size",
        "modified_at",
    )


def folder_inventory(spark: SparkSession, volume_root: str) -> DataFrame:
    """List a volume's raw zone and apply `build_inventory`, without opening any files."""
    return build_inventory(
        group_parts_by_file(list_parts(Location(spark, volume_root), [paths.RAW_DIR]))
    )
