"""Apply data quality rules to staged rows and report quality metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from wardlake.concurrency import map_concurrently
from wardlake.functions.columns import total
from wardlake.functions.provenance import FILE_PATH, PROVENANCE_COLUMNS, ROW_ID
from wardlake.operators import expectations
from wardlake.operators.expectations import Action, Rule
from wardlake.operators.frames import literal_rows, union_all
from wardlake.operators.joins import lookup
from wardlake.operators.profiles import profile_columns
from wardlake.plans.events import rule_outcomes
from wardlake.sources.checked_writes import append_valid_files
from wardlake.sources.datasets import current_rows, measure_stages, read_stage
from wardlake.sources.tables import Lake
from wardlake.specs import STAGED_ENTITIES, TableSpec, bundled_spec
from wardlake.streaming import event_log

# Staged columns targeted by fault injection, mapped to their fault type.
_INJECTED_FAULTS = {
    "encounters": {"patient_id": "null", "payer_coverage": "negative"},
    "conditions": {"patient_id": "null", "encounter_id": "null"},
    "medications": {"total_cost": "negative"},
    "claims_transactions": {"payments": "negative"},
}
_CELLS_PER_PLANNED_FAULT = 20


def expectation_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Count passed and failed records for every rule without filtering or modifying any rows.

    Rows are written to `<entity>_checked` if `output_root` is set, and to the noop sink otherwise.
    """
    lake = Lake(spark, output_root) if output_root else None

    def count_rule_results(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
        def write_rows(df: DataFrame) -> None:
            if lake:
                lake.store(f"{spec.name}_checked", df)
            else:
                df.write.format("noop").mode("append").save()

        counts = expectations.observe_rule_counts(staged_df, spec.rules, write_rows)
        results = expectations.rule_results(counts, spec.rules, spec.name)
        result_schema = (
            "name string, action string, passed_records bigint, failed_records bigint"
        )
        return literal_rows(spark, results, result_schema).withColumnRenamed(
            "name", "rule_name"
        )

    return measure_stages(spark, data_dir, count_rule_results)


def expect_fail_gate(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate each encounters file, rejecting the entire file if any NOT NULL column contains a null."""
    spec = bundled_spec("encounters")
    table = Lake(spark, output_root).table("accepted_encounters")
    rules = [
        Rule(f"not_null:{name}", f"{name} IS NOT NULL", Action.FAIL)
        for name in spec.not_null
    ]
    files_df = append_valid_files(table, read_stage(spark, data_dir, spec.name), rules)
    counts_df = lookup(
        files_df,
        table.read().select(FILE_PATH).groupBy("file_path").count(),
        ["file_path"],
    )
    status = (
        when(col("violations") > 0, "FAILED").otherwise("COMPLETED").alias("status")
    )
    return counts_df.select(
        *files_df.columns, status, zeroifnull("count").alias("written_rows")
    )


def expect_all_tagging(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Tag each encounter row with the rules it violates, and write valid and dropped rows to separate tables."""
    lake = Lake(spark, output_root)
    tagged_df = expectations.tag_violations(
        read_stage(spark, data_dir, "encounters"), bundled_spec("encounters").rules
    )
    is_valid = col("outcome").isin("passed", "warned")
    outputs = {
        "encounters_kept": tagged_df.filter(is_valid),
        "encounters_dropped": tagged_df.filter(~is_valid),
    }
    stored_dfs = map_concurrently(
        spark, lambda name: lake.store(name, outputs[name]), outputs
    )
    return union_all(stored_dfs).select(
        ROW_ID, "encounter_id", "failed_rules", "outcome"
    )


def key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key and NOT NULL violations in each entity's staged rows."""
    return measure_stages(
        spark,
        data_dir,
        lambda staged_df, spec: expectations.constraint_violations(
            staged_df, spec.keys, spec.not_null
        ),
    )


def quality_log(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Backfill an event for each past update of each staging table, and return the logged results per rule."""
    lake = Lake(spark, output_root)
    update_id = unix_micros("event_time").cast("string")

    def build_events(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
        updates_df = staged_df.groupBy(col("ingest_time").alias("event_time")).agg(
            *expectations.build_rule_counters(spec.rules)
        )
        id_columns = {
            "update_id": update_id,
            "event_id": concat(lit(f"{spec.name}@"), update_id),
        }
        return event_log.build_progress_events(
            updates_df.withColumns(id_columns), spec.name, spec.rules
        )

    event_log.log_new_events(
        lake, measure_stages(spark, data_dir, build_events).drop("entity")
    )
    return rule_outcomes(lake.read(event_log.EVENT_LOG)).select(
        "flow_name",
        "event_time",
        "rule_name",
        "status",
        col("output_records").alias("num_output_records"),
        "dropped_records",
        "passed_records",
        "failed_records",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and ranges of every staged column to help choose keys, types and rules."""

    def profile_entity(entity: str) -> DataFrame:
        profile_df = profile_columns(
            read_stage(spark, data_dir, entity).drop(*PROVENANCE_COLUMNS)
        )
        return profile_df.select(lit(entity).alias("entity"), "*").drop("position")

    return union_all(map_concurrently(spark, profile_entity, STAGED_ENTITIES))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's staged row count with its quarantined, superseded and current row counts."""

    def reconcile_counts(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
        is_quarantined = expectations.violates(spec.rules, Action.DROP).cast("int")
        all_rows_df = staged_df.select(
            FILE_PATH, lit(1).alias("staged"), is_quarantined.alias("quarantined")
        )
        current_df = current_rows(staged_df, spec).select(
            FILE_PATH, lit(1).alias("current")
        )
        return (
            union_all([all_rows_df, current_df])
            .groupBy("file_path")
            .agg(
                total("staged").alias("staged_rows"),
                total("quarantined").alias("quarantined_rows"),
                (total("staged") - total("quarantined") - total("current")).alias(
                    "superseded_rows"
                ),
                total("current").alias("current_rows"),
            )
        )

    return measure_stages(spark, data_dir, reconcile_counts)


def fault_rates_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null ID and negative amount rates per file, flagging those significantly above the planned 5%."""

    def count_faults(column_name: str, fault: str) -> Column:
        value = col(column_name)
        is_eligible, is_faulty = (
            (lit(True), value.isNull()) if fault == "null" else (value != 0, value < 0)
        )
        return struct(
            lit(column_name).alias("column_name"),
            lit(fault).alias("fault"),
            count_if(is_eligible).alias("cells"),
            count_if(is_faulty).alias("faulty"),
        )

    counts_df = union_all(
        read_stage(spark, data_dir, entity)
        .groupBy(col(FILE_PATH).alias("file_path"))
        .agg(
            array(*(count_faults(*target) for target in faults.items())).alias(
                "tallies"
            )
        )
        .select(lit(entity).alias("entity"), "file_path", inline("tallies"))
        for entity, faults in _INJECTED_FAULTS.items()
    )
    expected_faults = col("cells") / _CELLS_PER_PLANNED_FAULT
    is_excessive = col("faulty") > expected_faults + 3 * sqrt(expected_faults)
    return counts_df.withColumns(
        {"fault_rate": try_divide("faulty", "cells"), "excessive": is_excessive}
    )
