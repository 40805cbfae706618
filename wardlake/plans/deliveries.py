"""Generate, sample, export, corrupt and land test data for ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from wardlake.concurrency import map_concurrently
from wardlake.functions import draws, paths
from wardlake.functions.provenance import ROW_ID
from wardlake.operators.frames import union_all
from wardlake.operators.joins import lookup
from wardlake.production import export, faults, runs
from wardlake.production.generator import generate_tables
from wardlake.production.listings import marked_runs, run_files
from wardlake.sources import replay
from wardlake.sources.datasets import (
    read_lines_archive,
    read_source_specs,
    read_stage,
    read_table,
)
from wardlake.sources.files import list_parts, read_numbered_lines, group_parts_by_file
from wardlake.sources.scratch import folder_or_scratch
from wardlake.sources.tables import Lake
from wardlake.specs import STAGED_ENTITIES, bundled_spec

_SAMPLE_COUNTS = {
    "patients": "patient_rows",
    "encounters": "encounter_rows",
    "conditions": "condition_rows",
    "medications": "medication_rows",
    "claims_transactions": "transaction_rows",
}


def generate_linked_run(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    min_records: int = 1,
    max_records: int = 1000,
) -> DataFrame:
    """Generate a synthetic run of related records that conform to the source specs.

    The patient count is chosen at random between `min_records` and `max_records`.
    Returns one row per generated record, with its entity, foreign keys, and all columns as JSON.
    """
    record_dfs = []
    for spec, df in generate_tables(
        spark, read_source_specs(spark, data_dir), seed, min_records, max_records
    ):
        encounter_keys = [
            name for name in ("encounter_id", "appointment_id") if name in df.columns
        ]
        encounter_id = coalesce(*encounter_keys, lit(None).cast("string")).alias(
            "encounter_id"
        )
        record = to_json(struct("*"), {"timeZone": "UTC"}).alias("record")
        record_dfs.append(
            df.select(
                lit(spec.name).alias("entity"), "patient_id", encounter_id, record
            )
        )
    return union_all(record_dfs)


def linked_patient_sample(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a sample of patients with all their staged rows, and return row counts per patient.

    The output is a lake that other jobs can run against. Sampling is deterministic on `patient_id`, so each
    table is filtered before any join, and a larger fraction yields a superset of a smaller one.
    """
    lake = Lake(spark, output_root)
    is_sampled = isnotnull("patient_id") & (
        draws.uniform(seed, "sample", "patient_id") < fraction
    )
    sampled_ids = (
        read_stage(spark, data_dir, "patients")
        .filter(is_sampled)
        .select("patient_id")
        .distinct()
    )

    def write_sample(entity: str) -> DataFrame:
        sampled = lookup(
            read_stage(spark, data_dir, entity).filter(is_sampled),
            sampled_ids,
            ["patient_id"],
            "left_semi",
        )
        return lake.store(f"{entity}_stage", sampled).select(
            "patient_id", lit(entity).alias("entity")
        )

    counts = (
        count_if(col("entity") == entity).alias(name)
        for entity, name in _SAMPLE_COUNTS.items()
    )
    return (
        union_all(map_concurrently(spark, write_sample, STAGED_ENTITIES))
        .groupBy("patient_id")
        .agg(*counts)
    )


def write_csv_run(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_name: str = "2025_03_01T00_00_00Z",
) -> DataFrame:
    """Export the five staging tables as one run of CSV files, and read back the exported medications."""
    volume = folder_or_scratch(spark, output_root)
    tables = [
        (bundled_spec(entity), read_stage(spark, data_dir, entity))
        for entity in STAGED_ENTITIES
    ]
    export.write_run(volume, run_name, tables)
    return export.read_run(volume, run_name, bundled_spec("medications")).select(
        lit(run_name).alias("run_name"), "*"
    )


def inject_nulls(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return staged conditions with a fraction of their patient and encounter IDs set to null."""
    conditions = read_stage(spark, data_dir, "conditions").drop(
        "file_metadata", "ingest_time"
    )
    return faults.inject_nulls(
        conditions, ["patient_id", "encounter_id"], [ROW_ID], fraction, seed
    )


def inject_negatives(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return staged payments with a fraction of the amounts negated, alongside the original amounts."""
    payments = read_stage(spark, data_dir, "claims_transactions").select(
        ROW_ID,
        "claims_transaction_id",
        "type",
        col("payments").alias("original_payments"),
        "payments",
    )
    return faults.inject_negatives(payments, ["payments"], [ROW_ID], fraction, seed)


def corrupt_unmarked_runs(
    spark: SparkSession, data_dir: str, output_root: str | None = None, seed: int = 42
) -> DataFrame:
    """Write corrupted copies of archived runs that have no marker file, and return the resulting lines of all runs."""
    volume = folder_or_scratch(spark, output_root)
    archive = read_lines_archive(spark, data_dir)
    listing = read_table(spark, data_dir, "file_listing")
    marked = marked_runs(listing)
    replay.restore_run_folders(archive.join(marked, "run_name", "left_anti"), volume)
    runs.corrupt_new_runs(volume, seed, also_listed=listing)
    corrupted_files = run_files(
        group_parts_by_file(list_parts(volume, [paths.CORRUPTED_DIR])),
        paths.CORRUPTED_DIR,
    )
    written_lines = run_files(
        read_numbered_lines(corrupted_files, volume), paths.CORRUPTED_DIR
    )
    rate = when(
        col("entity").isin(*faults.FAULT_PLAN),
        faults.fault_rate("run_name", "entity", seed),
    )
    lines = union_all(
        [
            written_lines.withColumn("rate", rate),
            archive.join(marked, "run_name", "left_semi"),
        ]
    )
    return lines.select(
        "run_name",
        "entity",
        "line_no",
        isnotnull("rate").alias("targeted"),
        "rate",
        "value",
    )


def land_new_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Copy archived run files not yet listed as landed to the landing zone, and return per-file metrics."""
    volume = folder_or_scratch(spark, output_root)
    replay.restore_run_folders(read_lines_archive(spark, data_dir), volume)
    return runs.land_runs(
        volume, also_listed=read_table(spark, data_dir, "file_listing")
    )


def corrupt_and_land_runs(
    spark: SparkSession, data_dir: str, output_root: str | None = None, seed: int = 42
) -> DataFrame:
    """Corrupt and land the archived runs, and count the changed lines in each newly landed file."""
    volume = folder_or_scratch(spark, output_root)
    archive = read_lines_archive(spark, data_dir)
    replay.restore_run_folders(archive, volume)
    listing = read_table(spark, data_dir, "file_listing")
    rates, report = runs.prepare_runs(
        volume, create_landing_zone=True, seed=seed, also_listed=listing
    )
    landed = (
        report.filter("action = 'copied'")
        .join(rates, ["run_name", "entity"], "left")
        .fillna({"changed_lines": 0})
    )
    is_corrupted = isnotnull("rate").alias("corrupted")
    return landed.select(
        "landing_path",
        "run_name",
        "entity",
        is_corrupted,
        "line_count",
        "changed_lines",
    )
