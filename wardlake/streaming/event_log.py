"""Write the event log used by the reports in `wardlake.plans.events`."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, struct, to_json
from pyspark.sql.types import StructType

from wardlake.operators.expectations import Rule, rule_results
from wardlake.sources.tables import Definition, Lake, Table

EVENT_LOG = "flow_events"
_EVENT_SCHEMA = (
    "event_id string, event_time timestamp, update_id string, flow_name string, "
    "event_type string, severity string, message string, details string"
)


def event_table(lake: Lake) -> Table:
    """Get or create the lake's event log table, which is preserved across full refreshes."""
    definition = Definition(
        StructType.fromDDL(_EVENT_SCHEMA),
        "Row counts and rule results of every flow and batch.",
    )
    return lake.table(EVENT_LOG, generation=0).define(definition)


def _progress_event_labels(flow_name: str) -> dict[str, str]:
    return {
        "flow_name": flow_name,
        "event_type": "flow_progress",
        "severity": "INFO",
        "message": f"{flow_name} completed a batch.",
    }


def _progress_event_details(
    counts: Mapping[str, int] | DataFrame, flow_name: str, rules: Sequence[Rule]
) -> dict:
    data_quality = {
        "dropped_records": counts["dropped_records"],
        "warned_records": counts["warned_records"],
        "expectations": rule_results(counts, rules, flow_name),
    }
    metrics = {"num_output_records": counts["row_count"] - counts["dropped_records"]}
    return {
        "flow_progress": {
            "status": "COMPLETED",
            "metrics": metrics,
            "data_quality": data_quality,
        }
    }


def log_batch(
    lake: Lake,
    flow_name: str,
    label: str,
    counts: Mapping[str, int],
    rules: Sequence[Rule],
) -> None:
    """Append a progress event with a batch's `expectations.build_rule_counters` counts, unless already logged."""
    event = {
        "event_id": label,
        "event_time": datetime.now(UTC),
        "update_id": lake.update_id,
        **_progress_event_labels(flow_name),
    }
    event_table(lake).append_record(
        {
            **event,
            "details": json.dumps(_progress_event_details(counts, flow_name, rules)),
        },
        label,
    )


def build_progress_events(
    counts_df: DataFrame, flow_name: str, rules: Sequence[Rule]
) -> DataFrame:
    """Build one progress event per row of `counts_df`, which must include `event_id`, `event_time` and `update_id`."""

    def to_column(value) -> Column:
        if isinstance(value, dict):
            return struct(
                *(
                    to_column(field_value).alias(name)
                    for name, field_value in value.items()
                )
            )
        return array(*map(to_column, value)) if isinstance(value, list) else lit(value)

    labels = (
        lit(text).alias(name)
        for name, text in _progress_event_labels(flow_name).items()
    )
    details = to_json(
        to_column(_progress_event_details(counts_df, flow_name, rules))
    ).alias("details")
    return counts_df.select("event_id", "event_time", "update_id", *labels, details)


def log_new_events(lake: Lake, events_df: DataFrame) -> None:
    """Append the events whose `event_id` is not already in the log."""
    log_table = event_table(lake)
    log_table.append(events_df.join(log_table.read(), "event_id", "left_anti"))
