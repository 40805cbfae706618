"""Event log reports. Event details are JSON strings that may be malformed, incomplete or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    isnotnull,
    max_by,
    posexplode,
    struct,
    to_json,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from wardlake.functions import events, json
from wardlake.functions.columns import total
from wardlake.functions.events import DOCUMENT_COLUMN
from wardlake.functions.time import utc_date
from wardlake.operators.frames import where_not_null
from wardlake.operators.ordered import number_rows
from wardlake.sources.datasets import read_table
from wardlake.streaming.event_log import EVENT_LOG

_TREND_DAYS = 7


def _progress(log: DataFrame) -> DataFrame:
    return events.with_parsed_details(log.filter(events.is_progress_event()))


def rule_outcomes(log: DataFrame) -> DataFrame:
    """Explode progress events into one row per rule result, with event-level and rule-level metrics."""
    results = posexplode(
        json.elements_at(DOCUMENT_COLUMN, events.EXPECTATIONS_PATH)
    ).alias("position", "result")
    status = json.text_at(DOCUMENT_COLUMN, events.STATUS_PATH).alias("status")
    outcomes = _progress(log).select(
        "event_id", "event_time", "flow_name", status, *events.row_counts(), results
    )
    return outcomes.select(
        "*",
        json.string_at("result", "$.dataset").alias("dataset"),
        json.string_at("result", "$.name").alias("rule_name"),
        json.count_at("result", "$.passed_records").alias("passed_records"),
        json.count_at("result", "$.failed_records").alias("failed_records"),
    ).drop("result")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status, row counts and rule results for each top-level field in each progress event's details."""
    detail_fields = _progress(read_table(spark, data_dir, EVENT_LOG)).select(
        "event_id",
        "event_time",
        "flow_name",
        inline(json.members_at(DOCUMENT_COLUMN, "$")).alias("member", "value"),
    )
    return detail_fields.select(
        "*",
        json.text_at("value", "$.status").alias("status"),
        json.count_at("value", "$.data_quality.dropped_records").alias(
            "dropped_records"
        ),
        json.count_at("value", "$.metrics.num_output_records").alias(
            "num_output_records"
        ),
        json.json_at("value", "$.data_quality").alias("data_quality"),
        json.json_at("value", "$.metrics").alias("metrics"),
        json.json_at("value", "$.data_quality.expectations").alias("expectations"),
    ).drop("value")


def event_log_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events, numbered from newest to oldest, with their details as compact JSON."""
    output_columns = ("event_time", "event_type", "flow_name", "message")
    log = (
        read_table(spark, data_dir, EVENT_LOG)
        .select("event_id", *output_columns, "details")
        .distinct()
    )
    numbered = events.with_parsed_details(
        number_rows(log, [-unix_micros("event_time"), "event_id"])
    )
    return numbered.select(
        "event_id",
        "position",
        *output_columns,
        to_json(DOCUMENT_COLUMN).alias("details_parsed"),
    )


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nested event details as typed columns: update cause, backlog, error and first rule result."""
    log = events.with_parsed_details(read_table(spark, data_dir, EVENT_LOG))
    return log.select(
        "event_id",
        isnotnull(DOCUMENT_COLUMN).alias("is_json"),
        json.text_at(DOCUMENT_COLUMN, "$.create_update.cause").alias("cause"),
        json.boolean_at(DOCUMENT_COLUMN, "$.create_update.full_refresh").alias(
            "full_refresh"
        ),
        json.count_at(DOCUMENT_COLUMN, "$.flow_progress.metrics.backlog_bytes").alias(
            "backlog_bytes"
        ),
        json.text_at(DOCUMENT_COLUMN, "$.flow_progress.error.message").alias(
            "error_message"
        ),
        json.text_at(DOCUMENT_COLUMN, f"{events.EXPECTATIONS_PATH}[0].name").alias(
            "first_rule"
        ),
        json.count_at(
            DOCUMENT_COLUMN, f"{events.EXPECTATIONS_PATH}[0].failed_records"
        ).alias("first_rule_failed"),
    ).distinct()


def rule_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling 7-day failure rates for each rule."""
    rule_keys = ["dataset", "rule_name"]
    count_columns = ["passed_records", "failed_records"]
    outcomes = where_not_null(
        rule_outcomes(read_table(spark, data_dir, EVENT_LOG)), *rule_keys
    )
    deduplicated = outcomes.select(
        "event_id", "position", "event_time", *rule_keys, *count_columns
    ).distinct()
    by_day = deduplicated.groupBy(
        *rule_keys, utc_date("event_time").alias("event_date")
    )
    # The window runs after aggregation, so it processes one row per rule and day regardless of event volume.
    rolling_window = (
        Window.partitionBy(*rule_keys)
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - _TREND_DAYS, 0)
    )

    def failure_rate(passed: Column, failed: Column) -> Column:
        return try_divide(failed, passed + failed)

    return by_day.agg(*(total(name).alias(name) for name in count_columns)).select(
        "*",
        failure_rate(*map(col, count_columns)).alias("failure_rate"),
        failure_rate(
            *(F.sum(name).over(rolling_window) for name in count_columns)
        ).alias("failure_rate_7d"),
    )


def flow_update_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize start and end times, final status, and output and dropped row counts per update and flow."""
    flow_keys = ["update_id", "flow_name"]
    progress = _progress(
        where_not_null(read_table(spark, data_dir, EVENT_LOG), *flow_keys)
    )
    status = json.text_at(DOCUMENT_COLUMN, events.STATUS_PATH).alias("status")
    deduplicated = progress.select(
        *flow_keys, "event_id", "event_time", status, *events.row_counts()
    ).distinct()
    return deduplicated.groupBy(*flow_keys).agg(
        count("*").alias("event_count"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        max_by(
            "status", when(isnotnull("status"), struct("event_time", "event_id"))
        ).alias("final_status"),
        total("output_records").alias("output_records"),
        total("dropped_records").alias("dropped_records"),
    )
