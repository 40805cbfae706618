"""Low-cost approximate statistics on the staged ledger (the largest table) for monitoring and rule selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, substring_index

from wardlake.functions.time import utc_date
from wardlake.operators import sketches
from wardlake.sources.datasets import read_stage
from wardlake.sources.tables import Lake

DAILY_SKETCHES = "daily_ledger_sketches"

_DISTINCT_COUNT_COLUMNS = {
    "transactions": "claims_transaction_id",
    "claims": "claim_id",
    "patients": "patient_id",
}
_SKEW_CANDIDATE_COLUMNS = (
    "patient_id",
    "place_of_service",
    "provider_id",
    "procedure_code",
)


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct transactions, claims and patients by ingest day, month and overall."""
    ledger = read_stage(spark, data_dir, "claims_transactions")
    daily = sketches.distinct_sketches(
        ledger, [utc_date("ingest_time").alias("day")], _DISTINCT_COUNT_COLUMNS
    )
    day = col("day").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    stored = Lake(spark, output_root).store(DAILY_SKETCHES, daily)
    return sketches.estimate_distinct(
        stored.withColumn("period", explode(periods)),
        ["period"],
        _DISTINCT_COUNT_COLUMNS,
    )


def distinct_keys_between(lake: Lake, first_day: str, last_day: str) -> DataFrame:
    """Estimate distinct counts for an inclusive date range from stored sketches, without rescanning the ledger."""
    daily_sketches = lake.read(DAILY_SKETCHES).filter(
        col("day").between(first_day, last_day)
    )
    return sketches.estimate_distinct(daily_sketches, [], _DISTINCT_COUNT_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of charge amounts per procedure."""
    charges = read_stage(spark, data_dir, "claims_transactions").filter(
        "type = 'CHARGE'"
    )
    quantiles = sketches.money_quantiles(
        charges, ["procedure_code"], "amount", {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )
    return quantiles.withColumnRenamed("row_count", "charge_count")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs and codes that appear in at least 1% of ledger rows, such as placeholder patient IDs."""
    return sketches.frequent_values(
        read_stage(spark, data_dir, "claims_transactions"), _SKEW_CANDIDATE_COLUMNS
    )
