"""Build current tables from staged rows, in batch or incrementally, and analyze version changes and conflicts."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from wardlake.functions.columns import first_matching_label
from wardlake.functions.provenance import (
    FILE_PATH,
    FILE_TIME,
    PROVENANCE_COLUMNS,
    ROW_ID,
    STAGED_ORDER_COLUMNS,
    entity_columns,
)
from wardlake.functions.time import seconds_between, utc_midnight
from wardlake.operators import expectations, versions
from wardlake.operators.frames import union_all, where_not_null
from wardlake.operators.joins import lookup
from wardlake.sources import replay
from wardlake.sources.datasets import current_rows, read_current, read_stage
from wardlake.sources.tables import Lake
from wardlake.specs import bundled_spec
from wardlake.streaming.silver import SEQUENCE, SilverLoad
from wardlake.streaming.withdrawals import withdraw_files


def latest_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each encounter in a single batch, without provenance columns."""
    return read_current(spark, data_dir, "encounters").drop(*PROVENANCE_COLUMNS)


def stream_to_silver(
    lake: Lake, data_dir: str, entity: str, deliveries: int = 3
) -> SilverLoad:
    """Incrementally load unprocessed rows from an entity's staging table into silver."""
    for stream_df in replay.replay_table(
        lake, data_dir, f"{entity}_stage", deliveries=deliveries
    ):
        load = SilverLoad(lake, bundled_spec(entity), stream_df, [ROW_ID]).update()
    return load


def stream_upsert_transactions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert transactions per micro-batch and return the current rows. Older versions never overwrite newer ones."""
    return stream_to_silver(
        Lake(spark, output_root), data_dir, "claims_transactions"
    ).table.read()


def encounters_quarantine(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return the encounter rows that the incremental load quarantines for a missing ID, with their source files."""
    load = stream_to_silver(Lake(spark, output_root), data_dir, "encounters")
    return load.quarantine.read().select(
        ROW_ID, FILE_PATH, FILE_TIME, "ingest_time", *load.spec.schema.names
    )


class PlannedStop(Exception):
    """Raised to deliberately interrupt an update when testing failure recovery."""


def silver_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    stop_after: str = "quarantine",
) -> DataFrame:
    """Interrupt the conditions load in its second batch, restart it, and return the silver and quarantine rows.

    `stop_after` names the last output written before the simulated failure: `quarantine`, `silver` or `log`.
    """
    lake = Lake(spark, output_root)
    spec = bundled_spec("conditions")
    batch_counter = count(1)

    def stop_on_second_batch(output: str) -> None:
        if output == stop_after and next(batch_counter) == 2:
            raise PlannedStop(f"Stopped after writing {output}.")

    for stream_df in replay.replay_table(lake, data_dir, "conditions_stage"):
        try:
            load = SilverLoad(lake, spec, stream_df, [ROW_ID]).update(
                after_write=stop_on_second_batch
            )
        except PlannedStop:
            load = SilverLoad(lake, spec, stream_df, [ROW_ID]).update()
    return union_all(
        table.stored_rows().select(
            ROW_ID, lit(destination).alias("destination"), *spec.schema.names
        )
        for destination, table in (
            ("silver", load.table),
            ("quarantine", load.quarantine),
        )
    )


def full_refresh_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    expired_before: str = "2024-09-01",
) -> DataFrame:
    """Return the encounters after a standard and after a full refresh, once old rows have expired from the source.

    A standard refresh retains previously loaded rows; a full refresh reloads only those still in the source.
    """
    lake = Lake(spark, output_root)
    spec = bundled_spec("encounters")
    is_expired = col("ingest_time") < utc_midnight(expired_before)
    expired_df, retained_df = replay.replay_splits(
        lake, data_dir, "encounters_stage", [is_expired, ~is_expired], [{0}, {1}]
    )

    def refresh(source_df: DataFrame, mode: str) -> DataFrame:
        load = SilverLoad(
            lake, spec, source_df, [ROW_ID], full_refresh=mode == "full"
        ).update()
        output_columns = (
            "encounter_id",
            ROW_ID,
            "patient_id",
            "total_claim_cost",
            "payer_coverage",
        )
        return load.table.stored_rows().select(
            lit(mode).alias("refresh_mode"), *output_columns
        )

    refresh(expired_df, "standard")
    return union_all([refresh(retained_df, "standard"), refresh(retained_df, "full")])


def medications_merge(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    batch_from: str = "2024-09-01",
) -> DataFrame:
    """Load medications ingested before `batch_from`, merge in the rest, and report the merge action for each key."""
    spec = bundled_spec("medications")
    staged_df = read_stage(spark, data_dir, "medications")
    load = SilverLoad(Lake(spark, output_root), spec, staged_df, [ROW_ID])
    in_batch = col("ingest_time") >= utc_midnight(batch_from)
    target_df, batch_df = (
        load.as_stored(staged_df.filter(predicate))
        for predicate in (~in_batch, in_batch)
    )
    load.table.merge(target_df)
    load.table.merge(batch_df)
    actions_df = versions.classify_merge_actions(
        target_df, batch_df, spec.keys, load.table.definition.order
    )
    return lookup(load.table.stored_rows().drop(SEQUENCE), actions_df, spec.keys)


def withdraw_bad_files(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    max_percent: int = 5,
) -> DataFrame:
    """Load encounters, roll back files with too many null patient IDs, and report the outcome for each encounter."""
    lake = Lake(spark, output_root)
    staged_df = read_stage(spark, data_dir, "encounters")
    table = stream_to_silver(lake, data_dir, "encounters", deliveries=1).table
    before_df = table.stored_rows().select(
        "encounter_id", col(ROW_ID).alias("old_row_id")
    )
    exceeds_threshold = 100 * count_if(isnull("patient_id")) > max_percent * F.count(
        "*"
    )
    files_df = staged_df.groupBy(col(FILE_PATH).alias("file_path")).agg(
        exceeds_threshold.alias("is_bad")
    )
    withdraw_files(lake, "encounters", files_df.filter("is_bad"), staged=staged_df)
    outcome_conditions = {
        "removed": isnull(ROW_ID),
        "kept": col(ROW_ID) == col("old_row_id"),
    }
    outcome = first_matching_label(outcome_conditions, "restored").alias("outcome")
    return before_df.join(table.stored_rows(), "encounter_id", "left").select(
        "encounter_id",
        outcome,
        "old_row_id",
        ROW_ID,
        "patient_id",
        "total_claim_cost",
        "payer_coverage",
    )


def encounters_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged encounters to patients as of ingest time, marking each patient as `known`, `later` or `never`."""
    attributes = ["address", "city", "zip", "income"]
    encounters_df = read_stage(spark, data_dir, "encounters").select(
        ROW_ID, "encounter_id", "patient_id", "ingest_time"
    )
    patients_df = where_not_null(read_stage(spark, data_dir, "patients"), "patient_id")
    versions_df = patients_df.select(
        "patient_id", "ingest_time", FILE_TIME, ROW_ID, *attributes
    )
    joined_df = versions.join_as_of(
        encounters_df,
        versions_df,
        ["patient_id"],
        "ingest_time",
        ["file_modification_time", ROW_ID],
    )
    patient_ids_df = patients_df.select(
        "patient_id", lit(True).alias("ever")
    ).distinct()
    status = first_matching_label(
        {"known": isnotnull("known"), "later": isnotnull("ever")}, "never"
    ).alias("status")
    return lookup(joined_df, patient_ids_df, ["patient_id"]).select(
        *encounters_df.columns,
        status,
        col("known.row_id").alias("patient_row_id"),
        *(f"known.{name}" for name in attributes),
    )


def change_feed(
    spark: SparkSession,
    data_dir: str,
    old_before: str = "2024-10-01",
    new_from: str = "2024-07-01",
) -> DataFrame:
    """Build a change feed between an old encounters snapshot and one rebuilt after early files expired."""
    spec = bundled_spec("encounters")
    staged_df = read_stage(spark, data_dir, "encounters")
    filters = (
        col("ingest_time") < utc_midnight(old_before),
        col("ingest_time") >= utc_midnight(new_from),
    )
    old_df, new_df = (
        current_rows(staged_df.filter(predicate), spec).drop(*PROVENANCE_COLUMNS)
        for predicate in filters
    )
    return versions.build_change_feed(old_df, new_df, spec.keys)


def changes_by_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the encounter keys in each past update by upsert effect.

    A key was `inserted`, `updated` with new values, `resent` unchanged, or `outdated` on arrival.
    All updates are computed at once, without rebuilding a table snapshot for each.
    """
    spec = bundled_spec("encounters")
    valid_df = expectations.filter_valid_rows(
        read_stage(spark, data_dir, spec.name), spec.rules
    )
    effects_df = versions.classify_upsert_effects(
        valid_df, spec.keys, "ingest_time", STAGED_ORDER_COLUMNS, spec.schema.names
    )
    counts = (
        count_if(col("effect") == name).alias(name)
        for name in ("inserted", "updated", "resent", "outdated")
    )
    return effects_df.groupBy("ingest_time").agg(*counts)


def patient_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 patient history, sequenced by file timestamp to handle late-arriving files."""
    staged_df = read_stage(spark, data_dir, "patients")
    sequenced_df = staged_df.select(
        *entity_columns(staged_df.columns), col(FILE_TIME).alias(SEQUENCE), ROW_ID
    )
    versions_df = versions.get_latest_records(
        where_not_null(sequenced_df, "patient_id", SEQUENCE),
        ["patient_id", SEQUENCE],
        [ROW_ID],
    )
    history_df = versions.build_scd2_history(
        versions_df.drop(ROW_ID), ["patient_id"], SEQUENCE
    )
    return Lake(spark, output_root).store("patient_history", history_df)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction rows ingested after a newer version of the same key, with their lag in seconds."""
    key = "claims_transaction_id"
    time_column = "file_modification_time"
    staged_df = read_stage(spark, data_dir, "claims_transactions").select(
        ROW_ID, key, FILE_PATH, "ingest_time", FILE_TIME
    )
    late_df = versions.find_late_arrivals(
        where_not_null(staged_df, key, time_column),
        [key],
        "ingest_time",
        time_column,
        ROW_ID,
    )
    lag_df = late_df.withColumn(
        "seconds_behind", seconds_between(time_column, "newest_known")
    )
    return lag_df.withColumnRenamed("newest_known", "newest_known_time").drop(
        time_column
    )


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters whose current row depends on a tiebreaker because differing rows share the latest timestamp."""
    spec = bundled_spec("encounters")
    valid_df = expectations.filter_valid_rows(
        read_stage(spark, data_dir, spec.name), spec.rules
    )
    return versions.find_tied_versions(
        valid_df.select(FILE_TIME, *spec.schema.names),
        spec.keys,
        "file_modification_time",
    )
