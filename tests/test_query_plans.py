"""Tests for the physical plan properties that performance at scale depends on."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, split, when

from tests.helpers import assert_rows_equal, get_executed_plan, run_sql
from wardlake.operators.frames import with_columns_evaluated_once
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.operators.versions import get_latest_records
from wardlake.plans import clinical, integrity, ledger
from wardlake.plans.sql import get_job_sql


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key, in a session with a 16 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return session.range(30_000, numPartitions=8).select(
        key.alias("key"), md5(F.hex("id")).alias("text")
    )


def test_lookup_against_aggregated_table_uses_skew_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(skewed.join(counts_df, "key", "left"))
    assert "skew=true" in get_executed_plan(lookup(skewed, counts_df, ["key"]))


def test_get_latest_records_partially_deduplicates_before_shuffle(skewed):
    plan = get_executed_plan(get_latest_records(skewed, ["key"], ["text"]))
    assert "row_number(), 1, Partial" in plan.split("Exchange")[1]


def test_broadcast_if_small_respects_size_limit(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup(skewed, broadcast_if_small(lookup_df), ["key"])
    )
    assert "Broadcast" not in get_executed_plan(
        lookup(skewed, broadcast_if_small(lookup_df, limit_bytes=100_000), ["key"])
    )


def test_cascade_quarantine_does_not_shuffle_payload_columns(
    scattered, awkward_dir, shuffled_columns
):
    rejected_df = integrity.cascade_quarantine(scattered, awkward_dir)
    assert_rows_equal(
        rejected_df, run_sql(awkward_dir, get_job_sql("cascade_quarantine"))
    )
    assert "appointment_id" in shuffled_columns
    assert not {"notes", "encounter_class", "code_description", "dispenses"} & set(
        shuffled_columns
    )


def test_filters_do_not_reevaluate_expensive_column(skewed):
    filtered_df = with_columns_evaluated_once(skewed, pieces=split("text", "a")).filter(
        "size(pieces) > 1 AND pieces[0] != ''"
    )
    assert get_executed_plan(filtered_df).count("split(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    top_k_plan = get_executed_plan(clinical.filtered_top_k(session, data_dir))
    assert "TakeOrderedAndProject" in top_k_plan
    assert "EqualTo(encounter_class,inpatient)" in top_k_plan
    read_schema = get_executed_plan(ledger.transfer_pairing(session, data_dir)).split(
        "ReadSchema"
    )[1]
    assert "file_metadata:struct<file_modification_time:timestamp>" in read_schema
    assert "notes" not in read_schema
