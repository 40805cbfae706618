"""Reconcile balances, encounter costs and transfers in the current ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.functions.columns import (
    MONEY_TOTAL_TYPE,
    first_matching_label,
    is_true,
    sum_money,
)
from wardlake.functions.provenance import ROW_ID
from wardlake.operators.frames import where_not_null
from wardlake.operators.graphs import link_to_min_node, trace_to_roots
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources.datasets import current_rows, read_current, read_stage
from wardlake.sources.scratch import materialize
from wardlake.specs import bundled_spec

_AMOUNT_TOLERANCE = 0.005


def _has_type(*types: str) -> Column:
    return col("type").isin(*types)


def _read_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_current(spark, data_dir, "claims_transactions")


def charge_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each charge's balance from its entries and compare it with the latest reported outstanding amount."""
    sums = {
        "opened": sum_money("amount", _has_type("CHARGE", "TRANSFERIN")),
        "paid": sum_money("payments", _has_type("PAYMENT")),
        "adjusted": sum_money("adjustments", _has_type("ADJUSTMENT")),
        "transferred": sum_money("transfers", _has_type("TRANSFEROUT")),
    }
    reported = max_by("outstanding", struct("to_date", ROW_ID)).alias("reported")
    by_charge = where_not_null(
        _read_ledger_entries(spark, data_dir), "charge_id"
    ).groupBy("charge_id")
    charges = by_charge.agg(
        *(value.alias(name) for name, value in sums.items()), reported
    )
    balance = expr("opened - paid - adjusted - transferred").cast(MONEY_TOTAL_TYPE)
    is_reconciled = is_true(col("reported") == balance)
    return charges.select(
        "charge_id",
        *sums,
        balance.alias("balance"),
        "reported",
        is_reconciled.alias("agrees")
    )


def encounter_charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each encounter's total cost with the sum of its charges, including unmatched rows on either side."""
    charges = (
        _read_ledger_entries(spark, data_dir)
        .filter(_has_type("CHARGE") & isnotnull("appointment_id"))
        .groupBy(col("appointment_id").alias("encounter_id"))
        .agg(count("*").alias("charge_count"), sum_money("amount").alias("charged"))
    )
    encounters = read_current(spark, data_dir, "encounters").select(
        "encounter_id", "total_claim_cost", ROW_ID
    )
    statuses = {
        "no_encounter": isnull(ROW_ID),
        "no_charges": isnull("charge_count"),
        "match": F.abs(col("total_claim_cost") - col("charged")) < _AMOUNT_TOLERANCE,
    }
    return encounters.join(charges, "encounter_id", "full").select(
        "encounter_id",
        "total_claim_cost",
        zeroifnull("charge_count").alias("charge_count"),
        zeroifnull("charged").cast(MONEY_TOTAL_TYPE).alias("charged"),
        first_matching_label(statuses, "mismatch").alias("status"),
    )


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current entries that match another in every column but the ID, which an upsert by ID cannot deduplicate.

    `original_id` is the minimum ID among the duplicates, and `overstated` is the amount this duplicate adds.
    Entries without a `charge_id` affect no balance and are excluded.
    """
    spec = bundled_spec("claims_transactions")
    key = "claims_transaction_id"
    staged = read_stage(spark, data_dir, spec.name)
    value_columns = [name for name in spec.schema.names if name != key]
    # Prefilter by hash so that only a few candidate duplicates need a full comparison.
    hashed = where_not_null(
        current_rows(staged.withColumn("hash", xxhash64(*value_columns)), spec),
        "charge_id",
    )
    hashes = materialize(hashed.select(ROW_ID, "hash"))
    candidates = lookup(
        hashes,
        hashes.groupBy("hash").count().filter("count > 1"),
        ["hash"],
        "left_semi",
    )
    entries = staged.join(
        broadcast_if_small(materialize(candidates.select(ROW_ID))), ROW_ID, "left_semi"
    )
    overstated_amount = coalesce(
        "amount", "payments", "adjustments", "transfers"
    ).alias("overstated")
    duplicates = link_to_min_node(materialize(entries), key, value_columns)
    return duplicates.select(
        key, col("least").alias("original_id"), "charge_id", "type", overstated_amount
    )


def transfer_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile outbound and inbound transfers per source charge, flagging missing, duplicate or mismatched entries."""
    is_outbound = _has_type("TRANSFEROUT")
    is_inbound = _has_type("TRANSFERIN")
    source_charge = when(is_outbound, col("charge_id")).when(
        is_inbound, col("transfer_out_id")
    )
    outbound_count = col("out_entries")
    inbound_count = col("in_entries")
    statuses = {
        "not_received": inbound_count == 0,
        "not_sent": outbound_count == 0,
        "several": (outbound_count > 1) | (inbound_count > 1),
        "amount_differs": col("out_amount") != col("in_amount"),
    }
    return (
        _read_ledger_entries(spark, data_dir)
        .filter(source_charge.isNotNull())
        .groupBy(source_charge.alias("charge_id"))
        .agg(
            count_if(is_outbound).alias("out_entries"),
            count_if(is_inbound).alias("in_entries"),
            sum_money("transfers", is_outbound).alias("out_amount"),
            sum_money("transfers", is_inbound).alias("in_amount"),
        )
        .withColumn("status", first_matching_label(statuses, "paired"))
    )


def transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each balance through its transfers to the root charge, flagging broken chains and cycles."""
    charges = (
        where_not_null(_read_ledger_entries(spark, data_dir), "charge_id")
        .groupBy(col("charge_id").alias("node"))
        .agg(
            F.min(when(_has_type("TRANSFERIN"), col("transfer_out_id"))).alias(
                "parent"
            ),
            (count_if(_has_type("CHARGE")) > 0).alias("is_root"),
        )
    )
    traced = trace_to_roots(charges)
    return traced.selectExpr(
        "node AS charge_id", "status", "root AS root_charge_id", "int(hops) AS hops"
    )
