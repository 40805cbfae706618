"""Shared JSON paths and helpers for extracting report metrics from an event's `details`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardlake.functions import json

DOCUMENT_COLUMN = "document"
STATUS_PATH = "$.flow_progress.status"
OUTPUT_RECORDS_PATH = "$.flow_progress.metrics.num_output_records"
DROPPED_RECORDS_PATH = "$.flow_progress.data_quality.dropped_records"
WARNED_RECORDS_PATH = "$.flow_progress.data_quality.warned_records"
EXPECTATIONS_PATH = "$.flow_progress.data_quality.expectations"


def is_progress_event() -> Column:
    return col("event_type") == "flow_progress"


def with_parsed_details(events_df: DataFrame) -> DataFrame:
    """Add `details` parsed as a variant column, which is null if the JSON is malformed."""
    return json.allow_duplicate_keys(events_df).withColumn(
        DOCUMENT_COLUMN, json.parse("details")
    )


def row_counts() -> list[Column]:
    """Return an event's `output_records` and `dropped_records` columns; non-integer values become null."""
    return [
        json.count_at(DOCUMENT_COLUMN, OUTPUT_RECORDS_PATH).alias("output_records"),
        json.count_at(DOCUMENT_COLUMN, DROPPED_RECORDS_PATH).alias("dropped_records"),
    ]
