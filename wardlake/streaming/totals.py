"""Aggregate tables updated incrementally per batch to avoid full recomputation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, trunc, try_divide
from pyspark.sql.types import StructType

from wardlake.functions import events
from wardlake.functions.columns import MONEY_TOTAL_TYPE, is_true, total
from wardlake.functions.provenance import ROW_ID
from wardlake.functions.time import utc_date
from wardlake.operators import versions
from wardlake.operators.frames import union_all
from wardlake.sources.scratch import materialized
from wardlake.sources.tables import Definition, Lake, Table
from wardlake.specs import bundled_spec
from wardlake.streaming.flow import Flow
from wardlake.streaming.repeats import drain_deduplicated
from wardlake.streaming.silver import SilverLoad

_PAYER_TOTALS_SCHEMA = f"payer_id string, month_start date, encounter_count bigint, total_cost {MONEY_TOTAL_TYPE}, total_coverage {MONEY_TOTAL_TYPE}"
_DROP_RATES_SCHEMA = "flow_name string, event_date date, output_records bigint, dropped_records bigint, drop_rate double, alert boolean"


def adjusted(totals: Table, deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored totals plus `deltas`, summing every non-key column of `deltas` by key."""
    existing = totals.read().select(*deltas.columns)
    sum_exprs = (
        total(field.name).cast(field.dataType).alias(field.name)
        for field in existing.schema
        if field.name not in keys
    )
    return union_all([existing, deltas]).groupBy(*keys).agg(*sum_exprs)


def update_payer_totals(
    lake: Lake, encounters: DataFrame, full_refresh: bool = False
) -> Table:
    """Upsert staged encounters and incrementally update `encounters_payer_totals` by payer and month.

    Each batch subtracts the contributions of the rows it supersedes. Totals are written before the
    upsert, so on replay either the totals are already committed or the encounters are still unchanged.
    """
    silver_load = SilverLoad(
        lake, bundled_spec("encounters"), encounters, [ROW_ID], full_refresh
    )
    totals = silver_load.flow.table("_payer_totals").define(
        Definition(StructType.fromDDL(_PAYER_TOTALS_SCHEMA))
    )
    keys = silver_load.spec.keys
    order_by = silver_load.table.definition.order

    def update_totals(updates: DataFrame, label: str) -> None:
        if not totals.has(label):
            with materialized(silver_load.table.stored_rows_for(updates)) as existing:
                latest = versions.get_latest_records(
                    union_all([existing, updates]), keys, order_by
                )
                deltas = union_all(
                    [_payer_total_deltas(existing, -1), _payer_total_deltas(latest, 1)]
                )
                updated_totals = adjusted(totals, deltas, ["payer_id", "month_start"])
                totals.replace(updated_totals.filter("encounter_count > 0"), label)

    silver_load.flow.drain(
        encounters, partial(silver_load.write_batch, before_upsert=update_totals)
    )
    return totals


def _payer_total_deltas(encounters: DataFrame, sign: int) -> DataFrame:
    def to_signed_amount(column_name: str) -> Column:
        return col(column_name).try_cast(MONEY_TOTAL_TYPE) * sign

    return encounters.select(
        "payer_id",
        trunc(utc_date("encounter_start_date"), "month").alias("month_start"),
        lit(sign).alias("encounter_count"),
        to_signed_amount("total_claim_cost").alias("total_cost"),
        to_signed_amount("payer_coverage").alias("total_coverage"),
    )


def update_drop_rates(
    lake: Lake,
    event_log: DataFrame,
    threshold: float = 0.05,
    full_refresh: bool = False,
) -> Table:
    """Update `daily_drop_rates` by flow and day from an event stream, flagging rates above `threshold`.

    Late events count toward their event date, and duplicate events are counted once.
    """
    flow = Flow(lake, "daily_drop_rates", full_refresh)
    rates_table = flow.table().define(
        Definition(StructType.fromDDL(_DROP_RATES_SCHEMA))
    )
    progress_events = events.with_parsed_details(
        event_log.filter(events.is_progress_event() & isnotnull("flow_name"))
    )
    counts = progress_events.select(
        "event_id",
        "flow_name",
        utc_date("event_time").alias("event_date"),
        *events.row_counts(),
    )
    drop_rate = try_divide(
        "dropped_records", col("dropped_records") + col("output_records")
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        daily_totals = adjusted(
            rates_table, batch.drop("event_id"), ["flow_name", "event_date"]
        )
        rates_table.replace(
            daily_totals.withColumns(
                {"drop_rate": drop_rate, "alert": is_true(drop_rate > threshold)}
            ),
            label,
        )

    drain_deduplicated(flow, counts, process_batch)
    return rates_table
