"""Tests for stateful streams that are restarted after each input batch and interrupted mid-batch."""

from datetime import date

import pytest
from pyspark.sql.functions import col, regexp_extract

from tests.helpers import assert_rows_equal, at, make_dataframe, staged
from wardlake.plans.upserts import PlannedStop
from wardlake.sources.tables import Table
from wardlake.streaming.awaiting import release_when_parent_arrives
from wardlake.streaming.repeats import append_distinct
from wardlake.streaming.totals import update_drop_rates, update_payer_totals


@pytest.fixture
def with_stops(monkeypatch):
    """Return a runner that interrupts an update after every write and restarts it until it completes."""
    original_publish = Table._publish

    def publish_and_stop(*args):
        original_publish(*args)
        raise PlannedStop

    def run_with_restarts(update):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_publish", publish_and_stop)
            for _ in range(6):
                try:
                    return update()
                except PlannedStop:
                    continue
        pytest.fail("The update kept writing.")

    return run_with_restarts


def test_deduplicates_across_batches(spark, lake, with_stops):
    source = lake.table("source")
    for batch_rows in ([("a",), ("a",), (None,)], [("A",), (None,), ("a",)]):
        source.append(make_dataframe(spark, batch_rows, "text string"))
        table = with_stops(lambda: append_distinct(lake, "once", source.stream()))
    batch_id = regexp_extract("_metadata.file_path", r"batch(\d+)", 1)
    assert_rows_equal(
        table.stored_rows().select("text", batch_id),
        [("a", "0"), (None, "0"), ("A", "1")],
    )


def test_correction_moves_encounter_between_payer_totals(spark, lake, with_stops):
    source = lake.table("source")
    march = date(2024, 3, 1)
    encounter = {
        "encounter_id": "e1",
        "patient_id": "p",
        "encounter_start_date": at("2024-03-31T23:00"),
    }
    batches = [
        (
            {"file_time": "2024-06-02", "payer_id": "x", "total_claim_cost": 1.005},
            ("x", march, 1, 101),
        ),
        (
            {
                "file_time": "2024-06-03",
                "payer_id": None,
                "total_claim_cost": float("nan"),
            },
            (None, march, 1, 0),
        ),
    ]
    for changes, expected in batches:
        stale_changes = {"file_time": "2024-06-01", "payer_id": "late"}
        source.append(
            staged(spark, "encounters", encounter | changes, encounter | stale_changes)
        )
        df = with_stops(lambda: update_payer_totals(lake, source.stream())).read()
        assert_rows_equal(
            df.select(
                "payer_id", "month_start", "encounter_count", col("total_cost") * 100
            ),
            [expected],
        )


def test_child_row_is_buffered_until_parent_arrives_and_emitted_once(
    spark, lake, with_stops
):
    children = lake.table("children")
    parents = lake.table("parents")
    schema = "id string, ingest_time timestamp"
    days = [at(f"2024-06-0{day}") for day in (1, 2)]
    for day, child_ids, parent_ids in zip(days, ("abc", "a"), ("a", "ab"), strict=True):
        children.append(
            make_dataframe(spark, [(child_id, day) for child_id in child_ids], schema)
        )
        parents.append(
            make_dataframe(
                spark, [(parent_id, day) for parent_id in parent_ids], schema
            )
        )
        result = with_stops(
            lambda: release_when_parent_arrives(
                lake, "gate", children.stream(), parents.stream(), "id"
            )
        )
    assert_rows_equal(
        result.released.read(),
        [("a", days[0], days[0]), ("b", days[0], days[1]), ("a", days[1], days[1])],
    )
    assert_rows_equal(result.waiting.read(), [("c", days[0])])


def test_daily_drop_rates_include_late_events_and_ignore_duplicates(
    spark, lake, with_stops
):
    def make_event(event_id: str, day: str, output: int, dropped: int) -> tuple:
        counts = f'"metrics": {{"num_output_records": {output}}}, "data_quality": {{"dropped_records": "{dropped}"}}'
        return (
            event_id,
            at(day),
            "f",
            "flow_progress",
            f'{{"flow_progress": {{{counts}}}}}',
        )

    source = lake.table("source")
    first_event = make_event("1", "2024-06-01", 95, 5)
    schema = "event_id string, event_time timestamp, flow_name string, event_type string, details string"
    batches = [
        ([first_event, make_event("2", "2024-12-01", 0, 0)], (95, 5, 0.05, False)),
        ([first_event, make_event("3", "2024-06-01", 55, 45)], (150, 50, 0.25, True)),
    ]
    for events, expected in batches:
        source.append(make_dataframe(spark, events, schema))
        rates = with_stops(lambda: update_drop_rates(lake, source.stream()))
        assert_rows_equal(
            rates.read(),
            [
                ("f", date(2024, 6, 1), *expected),
                ("f", date(2024, 12, 1), 0, 0, None, False),
            ],
        )
