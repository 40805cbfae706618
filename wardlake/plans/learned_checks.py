"""Anomaly detection and imputation using models fitted on historical or cleaner data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from wardlake.functions.columns import first_matching_label
from wardlake.functions.provenance import PROVENANCE_COLUMNS, ROW_ID
from wardlake.functions.time import utc_midnight
from wardlake.models import amount_bounds, encounter_costs, file_profiles
from wardlake.operators.joins import lookup
from wardlake.sources.datasets import read_current, read_stage
from wardlake.sources.scratch import materialize
from wardlake.sources.tables import Lake
from wardlake.specs import STAGED_ENTITIES

COST_MODELS_PATH = "_models/encounter_costs"


def encounter_cost_imputation(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Predict the cost of every current encounter, for imputing zero or missing costs.

    `role` indicates whether a row needs imputation (`impute`), was used for training (`train`), or was held
    out for evaluation (`test`). The model is saved under `_models` for scoring later batches.
    """
    patients = read_current(spark, data_dir, "patients").select(
        "patient_id", "birthdate", "gender"
    )
    unused = (
        *PROVENANCE_COLUMNS,
        "payer_coverage",
        "payer_id",
        "provider_id",
        "description",
        "reason_description",
    )
    is_held_out = right("encounter_id", lit(1)).isin("0", "1", "2")
    role = first_matching_label(
        {"impute": ~encounter_costs.has_usable_cost(), "test": is_held_out}, "train"
    )
    enriched = lookup(
        read_current(spark, data_dir, "encounters").drop(*unused),
        patients,
        ["patient_id"],
    )
    encounters = materialize(enriched.withColumn("role", role))
    model = encounter_costs.fit(encounters.filter("role = 'train'"))
    if model:
        encounter_costs.save(model, Lake(spark, output_root).root / COST_MODELS_PATH)
    predictions = encounter_costs.predict(model, encounters)
    return predictions.select(
        "encounter_id", "role", "total_claim_cost", "predicted_cost"
    )


def learned_amount_bounds(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    learn_before: str = "2024-10-01",
) -> DataFrame:
    """Fit per-procedure amount bounds on charges ingested before `learn_before`, and flag outliers in later charges."""
    charges = read_stage(spark, data_dir, "claims_transactions").filter(
        "type = 'CHARGE' AND amount IS NOT NULL"
    )
    is_training = col("ingest_time") < utc_midnight(learn_before)
    bounds = Lake(spark, output_root).store(
        "amount_bounds", amount_bounds.fit_bounds(charges.filter(is_training))
    )
    return amount_bounds.apply_bounds(
        charges.filter(~is_training).select(ROW_ID, "procedure_code", "amount"), bounds
    )


def file_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    learn_before: str = "2024-10-01",
) -> DataFrame:
    """Score newer files against their entity's historical baseline, and report the most anomalous column and metric."""
    staged = {entity: read_stage(spark, data_dir, entity) for entity in STAGED_ENTITIES}
    features = materialize(file_profiles.profile_files(staged))
    is_training = col("ingest_time") < utc_midnight(learn_before)
    baseline = Lake(spark, output_root).store(
        "file_baseline", file_profiles.fit_baseline(features.filter(is_training))
    )
    return file_profiles.score_files(features.filter(~is_training), baseline)
