"""Check and repair the links between patients, encounters and what was recorded at them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from wardlake.concurrency import map_concurrently
from wardlake.functions.columns import first_matching_label, is_true, matching_names
from wardlake.functions.provenance import (
    PROVENANCE_COLUMNS,
    ROW_ID,
    STAGED_ORDER_COLUMNS,
)
from wardlake.functions.time import utc_date
from wardlake.operators.expectations import filter_valid_rows
from wardlake.operators.frames import union_all, where_not_null
from wardlake.operators.joins import broadcast_if_small, lookup, find_orphans
from wardlake.operators.positions import (
    POSITION_COLUMNS,
    store_positions,
    filter_by_positions,
    with_position,
)
from wardlake.operators.versions import get_latest_records
from wardlake.plans.upserts import stream_to_silver
from wardlake.sources.datasets import (
    current_rows,
    read_current,
    read_source_specs,
    read_stage,
)
from wardlake.sources.scratch import materialize
from wardlake.sources.tables import Lake
from wardlake.specs import STAGED_ENTITIES
from wardlake.streaming.silver import SilverLoad

# Each child entity's foreign key to encounters.
ENCOUNTER_LINKS = {
    "conditions": "encounter_id",
    "medications": "encounter_id",
    "claims_transactions": "appointment_id",
}

_PARENT_KEYS = {"patients": "patient_id", "encounters": "encounter_id"}
_FOREIGN_KEYS = [
    *(
        (entity, "patient_id", "patients")
        for entity in ("encounters", *ENCOUNTER_LINKS)
    ),
    *((entity, column, "encounters") for entity, column in ENCOUNTER_LINKS.items()),
]


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that reference a patient or encounter that was never staged."""
    staged = {entity: read_stage(spark, data_dir, entity) for entity in STAGED_ENTITIES}
    children = union_all(
        staged[entity]
        .select(lit(entity), ROW_ID, lit(column), column, lit(parent))
        .toDF("entity", ROW_ID, "column_name", "missing_id", "parent")
        for entity, column, parent in _FOREIGN_KEYS
    )
    parents = union_all(
        staged[parent].select(lit(parent).alias("parent"), col(key).alias("missing_id"))
        for parent, key in _PARENT_KEYS.items()
    )
    return find_orphans(children, parents, ["parent", "missing_id"]).drop("parent")


def cascade_quarantine(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish current-state tables with referential integrity enforced, and return rejected rows with reasons.

    Each entity is stored as `<entity>_linked`, and its rejected rows as `<entity>_link_quarantine`.
    Validation uses only the key columns; full rows are then fetched by position, without a shuffle.
    """
    lake = Lake(spark, output_root)
    specs = {spec.name: spec for spec in read_source_specs(spark, data_dir)}
    staged = {entity: read_stage(spark, data_dir, entity) for entity in STAGED_ENTITIES}
    current = {
        entity: current_rows(with_position(df), specs[entity])
        for entity, df in staged.items()
    }
    known_patients = current["patients"].select("patient_id", lit(True).alias("known"))
    encounters = materialize(
        lookup(current["encounters"], known_patients, ["patient_id"]).select(
            *POSITION_COLUMNS,
            "encounter_id",
            "patient_id",
            when(isnull("known"), "no_patient").alias("reason"),
        )
    )

    def validate(entity: str) -> DataFrame:
        # Re-read the foreign keys to keep them out of the shuffle that finds the current rows.
        children = filter_by_positions(
            staged[entity], store_positions(current[entity]), keep_position=True
        )
        return _check_links(children, ENCOUNTER_LINKS[entity], encounters)

    def publish(entity: str) -> DataFrame:
        checked = store_positions(
            encounters if entity == "encounters" else validate(entity), ["reason"]
        )
        valid_rows = filter_by_positions(
            staged[entity], checked.filter("reason IS NULL").drop("reason")
        )
        lake.store(f"{entity}_linked", valid_rows.drop(*PROVENANCE_COLUMNS))
        quarantine = lake.store(
            f"{entity}_link_quarantine",
            filter_by_positions(staged[entity], where_not_null(checked, "reason")),
        )
        return quarantine.select(lit(entity).alias("entity"), ROW_ID, "reason")

    lake.store(
        "patients_linked",
        current["patients"].drop(*PROVENANCE_COLUMNS, *POSITION_COLUMNS),
    )
    return union_all(map_concurrently(spark, publish, ("encounters", *ENCOUNTER_LINKS)))


def _check_links(
    children: DataFrame, foreign_key: str, encounters: DataFrame
) -> DataFrame:
    """Return each child row's position and a rejection `reason`, which is null if its encounter reference is valid."""
    parents = encounters.select(
        col("encounter_id").alias(foreign_key),
        struct("patient_id", "reason").alias("parent"),
    )
    reasons = {
        "no_encounter": isnull("parent"),
        "encounter_rejected": isnotnull("parent.reason"),
        "other_patient": ~is_true(col("patient_id") == col("parent.patient_id")),
    }
    # Use a sort-merge join: encounters grow with their child tables, so broadcasting them would not scale.
    joined = lookup(
        children, where_not_null(parents, foreign_key).hint("merge"), [foreign_key]
    )
    return joined.select(
        *POSITION_COLUMNS, first_matching_label(reasons).alias("reason")
    )


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify quarantined encounters as `missing` from silver, `stale`, or `replaced` by a newer valid row."""
    is_quarantined = isnull("patient_id")
    version = struct(*STAGED_ORDER_COLUMNS)
    current_id = F.max(when(~is_quarantined, version))[ROW_ID]
    latest_id = F.max(version)[ROW_ID]
    status = first_matching_label(
        {"missing": current_id.isNull(), "stale": current_id != latest_id}, "replaced"
    )
    return (
        where_not_null(read_stage(spark, data_dir, "encounters"), "encounter_id")
        .groupBy("encounter_id")
        .agg(
            count_if(is_quarantined).alias("quarantined_rows"),
            F.min(when(is_quarantined, col("ingest_time"))).alias(
                "first_quarantined_at"
            ),
            current_id.alias("current_row_id"),
            status.alias("status"),
        )
        .filter("quarantined_rows > 0")
    )


def repair_quarantine(
    load: SilverLoad, staged: DataFrame, references: DataFrame
) -> DataFrame:
    """Upsert quarantined encounters with a recoverable patient ID into the current-state table.

    An ID is recoverable if the (encounter_id, patient_id) rows in `references` map the encounter to exactly
    one patient. Repaired rows are sequenced by their original file time. Returns every row that was missing
    only its patient ID, with `candidate_count`, `status` and the recovered `patient_id`.

    The quarantine table is left unchanged as a record of rejected rows, so the repair is idempotent.
    Repair results are stored as `<name>_repairs`. Affected encounters are recomputed from their
    `staged` rows, which reverts any earlier repair that newer references contradict.
    """
    keys = ["encounter_id"]
    quarantined = load.quarantine.read().filter(
        "patient_id IS NULL AND encounter_id IS NOT NULL"
    )
    affected_ids = broadcast_if_small(materialize(quarantined.select(*keys).distinct()))
    matches = lookup(
        where_not_null(references, *keys, "patient_id"), affected_ids, keys, "left_semi"
    )
    candidates = (
        matches.distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("named"), F.min("patient_id").alias("first"))
    )
    count = zeroifnull("named")
    repair_columns = {
        "candidate_count": count,
        "status": first_matching_label(
            {"unknown": count == 0, "repaired": count == 1}, "ambiguous"
        ),
        "patient_id": when(count == 1, col("first")),
    }
    annotated = (
        lookup(quarantined, candidates, keys)
        .withColumns(repair_columns)
        .drop("named", "first")
    )
    repair_results = load.flow.lake.store(f"{load.spec.name}_repairs", annotated)
    valid = lookup(
        filter_valid_rows(staged, load.spec.rules), affected_ids, keys, "left_semi"
    )
    versions = load.as_stored(
        load.without_withdrawn(
            union_all([valid, repair_results.filter("status = 'repaired'")])
        )
    )
    load.table.revise(
        repair_results,
        lambda _: get_latest_records(versions, keys, load.table.definition.order),
    )
    return repair_results


def quarantine_repair(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load encounters, recover missing patient IDs from other rows of the same encounter, and return the results."""
    load = stream_to_silver(
        Lake(spark, output_root), data_dir, "encounters", deliveries=1
    )
    references = union_all(
        read_stage(spark, data_dir, entity).select(
            col(encounter_key).alias("encounter_id"), "patient_id"
        )
        for entity, encounter_key in {
            "encounters": "encounter_id",
            **ENCOUNTER_LINKS,
        }.items()
    )
    repair_results = repair_quarantine(
        load, read_stage(spark, data_dir, "encounters"), references
    )
    current = load.table.stored_rows_for(repair_results).select(
        ROW_ID, lit(True).alias("is_current")
    )
    becomes_current = is_true(col("is_current")).alias("becomes_current")
    return repair_results.join(current, ROW_ID, "left").select(
        ROW_ID,
        "encounter_id",
        "candidate_count",
        "status",
        "patient_id",
        becomes_current,
    )


def encounter_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current encounters whose start date is missing, after the end date, or outside the patient's lifespan."""
    start = col("encounter_start_date")
    violations = {
        "start_missing": start.isNull(),
        "ends_before_start": col("encounter_end_date") < start,
        "before_birth": utc_date(start) < col("birthdate"),
        "after_death": utc_date(start) > col("deathdate"),
    }
    patient_dates = read_current(spark, data_dir, "patients").select(
        "patient_id", "birthdate", "deathdate"
    )
    encounters = lookup(
        read_current(spark, data_dir, "encounters"), patient_dates, ["patient_id"]
    )
    checked = encounters.select(
        "encounter_id", "patient_id", matching_names(violations).alias("findings")
    )
    return checked.filter(size("findings") > 0)
