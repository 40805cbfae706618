"""Clinical analytics on patients and their care, computed from the current records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    lower,
    trim,
    unix_micros,
    when,
    zeroifnull,
)

from wardlake.functions.columns import MONEY_TOTAL_TYPE, is_true, sum_money
from wardlake.functions.provenance import ROW_ID
from wardlake.functions.time import MICROS_PER_DAY
from wardlake.operators.frames import where_all, where_not_null
from wardlake.operators.intervals import merge_periods, find_next_period
from wardlake.operators.joins import lookup
from wardlake.operators.ordered import top_k
from wardlake.sources.datasets import (
    current_rows,
    read_current,
    read_source_specs,
    read_stage,
)


def filtered_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` high-cost inpatient encounter rows with the lowest payer coverage."""
    predicates = (
        "encounter_class = 'inpatient'",
        "total_claim_cost >= 1000",
        "patient_id IS NOT NULL",
        "payer_coverage IS NOT NULL",
    )
    high_cost_encounters = where_all(
        read_stage(spark, data_dir, "encounters"), predicates
    )
    projected = high_cost_encounters.select(
        ROW_ID, "encounter_id", "patient_id", "total_claim_cost", "payer_coverage"
    )
    return top_k(projected, ["payer_coverage", "total_claim_cost", ROW_ID], k)


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient summarizing encounters, open conditions, medications, charges and payments.

    Each table is pre-aggregated to one row per patient, so the joins have no hot keys.
    """
    specs = read_source_specs(spark, data_dir)
    current_tables = {
        spec.name: current_rows(read_stage(spark, data_dir, spec.name), spec)
        for spec in specs
    }
    open_condition_code = when(isnull("condition_stop_date"), col("condition_code"))
    measures = {
        "encounters": {
            "encounter_count": count("*"),
            "last_encounter_at": F.max("encounter_start_date"),
        },
        "conditions": {"open_conditions": count_distinct(open_condition_code)},
        "medications": {
            "medication_count": count("*"),
            "medication_cost": sum_money("total_cost"),
        },
        "claims_transactions": {
            "charged": sum_money("amount", col("type") == "CHARGE"),
            "paid": sum_money("payments", col("type") == "PAYMENT"),
        },
    }
    summary = current_tables["patients"].select("patient_id")
    for entity, aggregates in measures.items():
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        summary = summary.join(
            current_tables[entity].groupBy("patient_id").agg(*agg_exprs),
            "patient_id",
            "left",
        )
    return summary.fillna(0)


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of patients of each gender who were ever diagnosed with each condition."""
    patients = read_current(spark, data_dir, "patients").select("patient_id", "gender")
    staged = where_not_null(
        read_stage(spark, data_dir, "conditions"),
        "patient_id",
        "encounter_id",
        "condition_code",
    )
    diagnoses = staged.select("patient_id", "system", "condition_code").distinct()
    groups = lookup(diagnoses, patients, ["patient_id"], "inner").groupBy(
        "system", "condition_code", "gender"
    )
    populations = patients.groupBy("gender").agg(count("*").alias("population"))
    counts = lookup(
        groups.agg(count("*").alias("patient_count")), populations, ["gender"]
    )
    return counts.withColumn("prevalence", col("patient_count") / col("population"))


def readmissions_30_day(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return each inpatient stay with the patient's next admission, flagging readmissions within `days` of discharge."""
    start_col = "encounter_start_date"
    end_col = "encounter_end_date"
    is_valid_stay = (lower(trim("encounter_class")) == "inpatient") & (
        col(end_col) >= col(start_col)
    )
    stays = read_current(spark, data_dir, "encounters").filter(is_valid_stay)
    gap_micros = unix_micros("next_start") - unix_micros(end_col)
    return find_next_period(
        stays, ["patient_id"], "encounter_id", start_col, end_col
    ).select(
        "encounter_id",
        "patient_id",
        col(end_col).alias("discharged_at"),
        col("next_id").alias("next_encounter_id"),
        col("next_start").alias("next_admitted_at"),
        is_true(gap_micros <= days * MICROS_PER_DAY).alias("readmitted"),
    )


def medication_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or touching prescriptions into continuous episodes per patient and medication."""
    keys = ["patient_id", "medication_code"]
    start_col = "medication_start_date"
    end_col = "medication_stop_date"
    medications = read_current(spark, data_dir, "medications").withColumn(
        "prescriptions", lit(1)
    )
    valid_medications = where_not_null(medications, *keys, start_col).filter(
        ~is_true(col(end_col) < col(start_col))
    )
    return merge_periods(
        valid_medications, keys, start_col, end_col, ["prescriptions", "total_cost"]
    ).select(
        *keys,
        col(start_col).alias("episode_start"),
        col(end_col).alias("episode_end"),
        "prescriptions",
        zeroifnull("total_cost").cast(MONEY_TOTAL_TYPE).alias("total_cost"),
    )
