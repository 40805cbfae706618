"""Prepare exported runs for ingestion: inject faults and copy files to the landing zone.

Both jobs are idempotent. They derive pending work from the volume's contents, so a rerun, even after
an interruption, processes only what remains. `also_listed` supplies additional paths to treat as
existing, such as landed files that have since been archived.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    isnull,
    lit,
    min_by,
    split_part,
    substr,
    when,
    zeroifnull,
)

from wardlake.concurrency import run_concurrently
from wardlake.functions import paths
from wardlake.operators.frames import union_all
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.production.faults import FAULT_PLAN, apply_faults, fault_rate, plan_faults
from wardlake.production.listings import prefer_corrupted_copies, marked_runs, run_files
from wardlake.sources import files
from wardlake.sources.scratch import materialize
from wardlake.sources.storage import Location
from wardlake.sources.tables import Lake


def _union_file_paths(parts_df: DataFrame, also_listed: DataFrame | None) -> DataFrame:
    return union_all(
        df.select("file_path") for df in (parts_df, also_listed) if df is not None
    )


def mark_corrupted(runs_df: DataFrame, volume: Location) -> None:
    """Write a success marker for each `run_name`. Call only after all files for those runs have been written."""
    markers_df = runs_df.select(
        paths.run_path(
            paths.CORRUPTED_DIR, "run_name", lit(paths.SUCCESS_MARKER)
        ).alias("file_path")
    )
    line_columns = {
        "line_no": lit(1),
        "value": lit(paths.SUCCESS_MARKER_TEXT),
        "file_time": current_timestamp(),
    }
    files.write_files(markers_df.distinct().withColumns(line_columns), volume)


def corrupt_new_runs(
    volume: Location, seed: int = 42, also_listed: DataFrame | None = None
) -> DataFrame:
    """Write a corrupted copy and success marker for each raw run with no marker in the raw or corrupted zone.

    Raw files are read once and never modified. Returns (run_name, entity, rate, changed_lines)
    for each file targeted by the fault plan.
    """
    zones = [paths.RAW_DIR, paths.CORRUPTED_DIR]
    parts_df = files.list_parts(volume, zones)
    marked_df = union_all(
        marked_runs(_union_file_paths(parts_df, also_listed), zone) for zone in zones
    )
    unmarked_df = run_files(files.group_parts_by_file(parts_df)).join(
        marked_df, "run_name", "left_anti"
    )
    pending_df = materialize(
        unmarked_df.withColumn(
            "file_path", paths.run_path(paths.CORRUPTED_DIR, "run_name", "file_name")
        )
    )
    is_targeted = col("entity").isin(*FAULT_PLAN)
    should_corrupt = is_targeted & (col("file_size") > 0)

    def corrupt_files() -> DataFrame:
        headers_df = files.with_headers(
            pending_df.filter(should_corrupt).drop("file_name", "landing_path"), volume
        )
        return files.rewrite_files(
            plan_faults(headers_df, seed), volume, partial(apply_faults, seed=seed)
        )

    copy_unchanged_files = partial(
        files.copy_files, pending_df.filter(~should_corrupt), volume, volume
    )
    rewritten_df, _ = run_concurrently(
        volume.spark, corrupt_files, copy_unchanged_files
    )
    mark_corrupted(pending_df, volume)
    rate = fault_rate("run_name", "entity", seed).alias("rate")
    changed_lines = min_by(zeroifnull("changed_lines"), "file_path").alias(
        "changed_lines"
    )
    return (
        pending_df.filter(is_targeted)
        .join(rewritten_df, "file_path", "left")
        .groupBy("run_name", "entity")
        .agg(rate, changed_lines)
    )


def land_runs(
    volume: Location,
    also_listed: DataFrame | None = None,
    landing: Location | None = None,
) -> DataFrame:
    """Copy new run files to their entity directories under `landing` (default: the volume's landing zone).

    A run's completed corrupted copy is used as the source when available. Files are deduplicated by landing
    path, keeping the first by name. Returns (run_name, entity, landing_path, action) per file, where `action`
    is `copied` or `skipped`, plus `line_count` and `byte_count` for copied files.
    """
    landing = landing or volume / paths.LANDING_DIR
    landing.make_folder()
    list_tasks = partial(
        files.list_parts, volume, [paths.RAW_DIR, paths.CORRUPTED_DIR]
    ), partial(files.list_parts, landing)
    parts_df, existing_df = run_concurrently(volume.spark, *list_tasks)
    existing_df = existing_df.withColumn(
        "file_path", concat(lit(f"{paths.LANDING_DIR}/"), "file_path")
    )
    landed_df = (
        _union_file_paths(existing_df, also_listed)
        .distinct()
        .select(col("file_path").alias("landed_path"))
    )
    is_first = col("file_path") == F.min("file_path").over(
        Window.partitionBy("landing_path")
    )
    action = when(is_first & isnull("landed_path"), "copied").otherwise("skipped")
    source_df = run_files(files.group_parts_by_file(prefer_corrupted_copies(parts_df)))
    actions_df = source_df.join(
        landed_df, col("landing_path") == col("landed_path"), "left"
    ).withColumn("action", action)
    relative_path = substr("landing_path", lit(len(paths.LANDING_DIR) + 2))
    plan_df = materialize(
        actions_df.withColumn(
            "file_path", when(col("action") == "copied", relative_path)
        )
    )
    copied_df = files.copy_files(plan_df.filter("action = 'copied'"), volume, landing)
    return plan_df.join(copied_df, "file_path", "left").select(
        "run_name", "entity", "landing_path", "action", "line_count", "byte_count"
    )


def prepare_runs(
    volume: Location,
    inject_bad_data: bool = True,
    create_landing_zone: bool = False,
    seed: int = 42,
    also_listed: DataFrame | None = None,
    landing: Location | None = None,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Inject faults into new runs, then land them. Returns each step's report, or None if the step is disabled."""
    fault_report_df = (
        corrupt_new_runs(volume, seed, also_listed) if inject_bad_data else None
    )
    return fault_report_df, (
        land_runs(volume, also_listed, landing) if create_landing_zone else None
    )


def archive_volume(volume: Location, lake: Lake, include_lines: bool = False) -> None:
    """Save a volume's listing to `file_listing` and optionally append newly landed files to `csv_lines`."""
    parts_df = files.list_parts(
        volume, [paths.RAW_DIR, paths.CORRUPTED_DIR, paths.LANDING_DIR]
    )
    listing_df = files.group_parts_by_file(prefer_corrupted_copies(parts_df))
    lake.store(
        "file_listing", listing_df.select("file_path", "file_size", "modified_at")
    )
    if include_lines:
        archive_table = lake.table("csv_lines")
        entity = split_part("file_path", lit("/"), lit(2))
        landed_df = listing_df.filter(
            col("file_path").like(f"{paths.LANDING_DIR}/%.csv")
        )
        if archive_table.definition:
            headers_df = archive_table.read().filter("line_no = 1")
            archived_paths_df = headers_df.select(
                paths.landing_path("run_name", "entity").alias("file_path")
            )
            landed_df = lookup(
                landed_df,
                broadcast_if_small(materialize(archived_paths_df)),
                ["file_path"],
                "left_anti",
            )
        run_name = paths.run_name_from_landing_path("file_path", entity).alias(
            "run_name"
        )
        lines_df = files.read_numbered_lines(landed_df, volume)
        archive_table.append(
            lines_df.select(
                run_name, entity.alias("entity"), "line_no", "file_time", "value"
            )
        )
