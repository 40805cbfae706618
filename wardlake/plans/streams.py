"""Streaming jobs that maintain state across micro-batches or cluster their output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from wardlake.functions.provenance import (
    PROVENANCE_COLUMNS,
    ROW_ID,
    STAGED_PROVENANCE_SCHEMA,
)
from wardlake.functions.time import seconds_between, utc_midnight
from wardlake.operators.expectations import filter_valid_rows
from wardlake.operators.frames import union_all
from wardlake.operators.joins import lookup
from wardlake.sources import replay
from wardlake.sources.tables import Definition, Lake
from wardlake.specs import bundled_spec
from wardlake.streaming.awaiting import release_when_parent_arrives
from wardlake.streaming.event_log import EVENT_LOG
from wardlake.streaming.flow import Flow
from wardlake.streaming.repeats import append_distinct
from wardlake.streaming.totals import update_drop_rates, update_payer_totals


def stream_drop_resent_rows(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate the conditions stream, regardless of how often or how late a line or file is resent."""
    lake = Lake(spark, output_root)
    for stream_df in replay.replay_table(lake, data_dir, "conditions_stage"):
        table = append_distinct(
            lake, "distinct_conditions", stream_df.drop(*PROVENANCE_COLUMNS)
        )
    return table.read()


def stream_payer_totals(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Aggregate encounter count, cost and coverage per payer and month, updating as encounters are corrected."""
    lake = Lake(spark, output_root)
    for stream_df in replay.replay_table(lake, data_dir, "encounters_stage"):
        table = update_payer_totals(lake, stream_df)
    return table.read()


def stream_conditions_await_encounter(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return each valid condition as `released`, with the wait time for its encounter, or as still `waiting`."""
    lake = Lake(spark, output_root)

    def replay_valid_rows(entity: str):
        streams = replay.replay_table(
            lake, data_dir, f"{entity}_stage", in_order_of="ingest_time"
        )
        return (
            filter_valid_rows(stream_df, bundled_spec(entity).rules)
            for stream_df in streams
        )

    for conditions_df, encounters_df in zip(
        replay_valid_rows("conditions"), replay_valid_rows("encounters"), strict=True
    ):
        tables = release_when_parent_arrives(
            lake, "linked_conditions", conditions_df, encounters_df, "encounter_id"
        )
    # The parent table also reflects earlier encounter rows that were staged after a condition was released.
    matched_df = lookup(tables.released.read(), tables.parents.read(), ["encounter_id"])
    released_df = matched_df.withColumn(
        "released_at", greatest("ingest_time", "parent_time")
    )
    dfs_by_status = {"released": released_df, "waiting": tables.waiting.read()}
    combined_df = union_all(
        df.withColumn("status", lit(status)) for status, df in dfs_by_status.items()
    )
    wait_seconds = seconds_between("ingest_time", "released_at").alias("wait_seconds")
    return combined_df.select(
        ROW_ID, "encounter_id", "status", "released_at", wait_seconds
    )


def stream_drop_rate_alerts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Count written and dropped rows per flow and day, with an alert when the drop rate exceeds 5%."""
    lake = Lake(spark, output_root)
    for stream_df in replay.replay_table(lake, data_dir, EVENT_LOG):
        table = update_drop_rates(lake, stream_df)
    return table.read()


def append_clustered(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cluster_by: Sequence[str] = ("patient_id", "from_date"),
    cut_offs: Sequence[str] = ("2024-08-01", "2024-11-01"),
) -> DataFrame:
    """Append staged transactions to a clustered table by ingest period, and return each row's file and position."""
    lake = Lake(spark, output_root)
    spec = bundled_spec("claims_transactions")
    flow = Flow(lake, f"{spec.name}_clustered")
    schema = StructType([*STAGED_PROVENANCE_SCHEMA, *spec.schema])
    table = flow.table().define(
        Definition(schema, spec.comment, {"quality": "bronze"}, cluster_by=cluster_by)
    )
    period = sum(
        ((col("ingest_time") >= utc_midnight(day)).cast("int") for day in cut_offs),
        lit(1),
    )
    period_filters = [period == index + 1 for index in range(len(cut_offs) + 1)]
    for stream_df in replay.replay_splits(
        lake, data_dir, f"{spec.name}_stage", period_filters
    ):
        flow.drain(stream_df, table.append)
    file_columns = col("_metadata.file_path").alias("data_file"), (
        col("_metadata.row_index") + 1
    ).alias("position")
    return table.stored_rows().select(
        ROW_ID,
        period.alias("append_no"),
        "patient_id",
        "from_date",
        "amount",
        *file_columns,
    )
