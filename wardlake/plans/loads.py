"""Replay the raw line archive through the loads that parse fields by position."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wardlake.concurrency import map_concurrently
from wardlake.functions import events, json, paths
from wardlake.functions.columns import total
from wardlake.functions.provenance import FILE_PATH, FILE_TIME
from wardlake.operators.expectations import Action, Rule, rejected
from wardlake.operators.frames import union_all
from wardlake.operators.lines import parse_lines
from wardlake.operators.profiles import profile_columns
from wardlake.sources import replay
from wardlake.sources.datasets import read_lines_archive, read_source_specs
from wardlake.sources.scratch import folder_or_scratch
from wardlake.sources.tables import Lake
from wardlake.specs import TableSpec, bundled_spec
from wardlake.streaming.bronze import ingest_entities, stage_entity
from wardlake.streaming.event_log import event_table
from wardlake.streaming.updates import (
    daily_update,
    load_files_to_silver,
    load_runs_to_silver,
)

# Drop rules for encounters that reject negative coverage instead of null patient IDs.
COVERAGE_RULES = (
    Rule("encounter_id_null", "encounter_id IS NOT NULL", Action.DROP),
    Rule("payer_coverage_negative", "payer_coverage >= 0", Action.DROP, null_ok=True),
)


def daily_landing_to_silver(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the daily update on each delivery of archived files and return the current encounters."""
    specs = read_source_specs(spark, data_dir)
    lake = Lake(spark, output_root)
    for landing_root in replay.replay_landing(
        read_lines_archive(spark, data_dir), lake
    ):
        daily_update(spark, landing_root, lake.root.uri, specs=specs)
    return lake.read("encounters")


def bronze_ingest_entities(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest the entities into bronze and return every line with its run name and file timestamp."""
    lake = Lake(spark, output_root)
    for landing_root in replay.replay_landing(
        read_lines_archive(spark, data_dir), lake
    ):
        bronze_tables = ingest_entities(lake, landing_root)
    return union_all(
        table.read().select(
            lit(entity).alias("entity"),
            paths.run_name_from_uri(FILE_PATH, entity).alias("run_name"),
            col(FILE_TIME).alias("file_time"),
            "value",
        )
        for entity, table in bronze_tables.items()
    )


def stage_by_spec(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Incrementally stage bronze tables using their specs, and count nulls and distinct values per column."""
    lake = Lake(spark, output_root)

    def stage_and_profile(spec: TableSpec) -> DataFrame:
        for lines_df in replay.replay_table(lake, data_dir, "csv_lines", deliveries=2):
            stage_table = stage_entity(
                lake,
                spec,
                replay.as_bronze(lines_df.filter(col("entity") == spec.name)),
            )
        profile_df = profile_columns(stage_table.read().select(*spec.schema.names))
        return profile_df.select(lit(spec.name).alias("entity"), "*").drop(
            "min_value", "max_value"
        )

    return union_all(
        map_concurrently(spark, stage_and_profile, read_source_specs(spark, data_dir))
    )


def _replay_to_silver(
    spark: SparkSession, data_dir: str, output_root: str | None, specs: list[TableSpec]
) -> Lake:
    lake = Lake(spark, output_root)
    lines_df = read_lines_archive(spark, data_dir, *(spec.name for spec in specs))
    for landing_root in replay.replay_landing(lines_df, lake):
        load_files_to_silver(lake, landing_root, specs)
    return lake


def silver_by_spec(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load every entity that has a spec, and count its staged, quarantined, warned and current rows."""
    specs = read_source_specs(spark, data_dir)
    lake = _replay_to_silver(spark, data_dir, output_root, specs)
    output_count, dropped_count = events.row_counts()
    event_counts_df = events.with_parsed_details(event_table(lake).read()).select(
        col("flow_name").alias("entity"),
        (output_count + dropped_count).alias("staged_rows"),
        dropped_count.alias("quarantined_rows"),
        json.count_at(events.DOCUMENT_COLUMN, events.WARNED_RECORDS_PATH).alias(
            "warned_rows"
        ),
    )
    silver_counts = (
        lake.read(spec.name).agg(
            lit(spec.name).alias("entity"), count("*").alias("silver_rows")
        )
        for spec in specs
    )
    metrics = ("staged_rows", "quarantined_rows", "warned_rows", "silver_rows")
    return (
        union_all([event_counts_df, *silver_counts])
        .groupBy("entity")
        .agg(*(total(name).alias(name) for name in metrics))
    )


def _entity_to_silver(
    spark: SparkSession, data_dir: str, output_root: str | None, entity: str
) -> DataFrame:
    return _replay_to_silver(spark, data_dir, output_root, [bundled_spec(entity)]).read(
        entity
    )


def patients_files_to_silver(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load patient files and return the silver rows. Rows without an ID are quarantined."""
    return _entity_to_silver(spark, data_dir, output_root, "patients")


def conditions_files_to_silver(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load condition files and return the silver rows. Rows missing a patient or encounter ID are quarantined."""
    return _entity_to_silver(spark, data_dir, output_root, "conditions")


def medications_files_to_silver(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load medication files and return the silver rows. Negative costs are logged, and no row is dropped."""
    return _entity_to_silver(spark, data_dir, output_root, "medications")


def transactions_files_to_silver(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load transaction files and return the silver rows. Quarantine rows without an ID and log negative payments."""
    return _entity_to_silver(spark, data_dir, output_root, "claims_transactions")


def _union_current_and_quarantined(lake: Lake, spec: TableSpec) -> DataFrame:
    """Union an entity's current and quarantined rows, tagged by `destination`. Quarantined rows include `run_name`."""
    quarantined_df = lake.read(f"{spec.name}_quarantine").withColumn(
        "run_name", paths.run_name_from_uri(FILE_PATH, spec.name)
    )
    tables = {"quarantine": quarantined_df, "silver": lake.read(spec.name)}
    combined_df = union_all(
        df.withColumn("destination", lit(name)) for name, df in tables.items()
    )
    return combined_df.select("destination", "run_name", *spec.schema.names)


def claims_files_to_silver(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load claim files and return the silver rows plus those quarantined for a missing claim or patient ID."""
    spec = bundled_spec("claims")
    return _union_current_and_quarantined(
        _replay_to_silver(spark, data_dir, output_root, [spec]), spec
    )


def replay_after_rule_change(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    drop_rules: Sequence[Rule] = COVERAGE_RULES,
) -> DataFrame:
    """Rebuild encounters from staged rows only, using new drop rules, and return the current and quarantined rows."""
    specs = {
        spec.name: spec
        for spec in read_source_specs(spark, data_dir)
        if spec.name in ("encounters", "patients")
    }
    lake = Lake(spark, output_root)
    entities = list(specs)
    run_update = partial(
        daily_update,
        spark,
        output_root=lake.root.uri,
        entities=entities,
        silver_entities=entities,
    )
    for landing_root in replay.replay_landing(
        read_lines_archive(spark, data_dir, *entities), lake, deliveries=1
    ):
        run_update(landing_root, specs=specs.values())
    non_drop_rules = (
        rule for rule in specs["encounters"].rules if rule.action != Action.DROP
    )
    specs["encounters"] = replace(
        specs["encounters"], rules=(*non_drop_rules, *drop_rules)
    )
    run_update(None, specs=specs.values(), full_refresh="encounters")
    return _union_current_and_quarantined(lake, specs["encounters"])


def run_folders_to_silver(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Inject faults into the archived runs, land and load them, and reconcile row counts per file.

    `rejected_before` counts rows already invalid at the source; `quarantined_rows` also includes injected blanks.
    """
    specs = read_source_specs(spark, data_dir)
    volume = folder_or_scratch(spark, output_root)
    replay.restore_run_folders(read_lines_archive(spark, data_dir), volume)
    lake = load_runs_to_silver(
        spark,
        volume.uri,
        (volume / paths.LANDING_DIR).uri,
        (volume / "lake").uri,
        specs=specs,
    )

    def build_row_counts(spec: TableSpec) -> DataFrame:
        lines_df = read_lines_archive(spark, data_dir, spec.name)
        source_rejects_df = rejected(
            parse_lines(lines_df, spec.schema, spec.header), spec.rules
        )
        run_name = paths.run_name_from_uri(FILE_PATH, spec.name).alias("run_name")
        count_dfs = [
            lines_df.filter("line_no = 1").select("run_name"),
            lake.read(f"{spec.name}_stage").select(
                run_name, lit(1).alias("staged_rows")
            ),
            source_rejects_df.select("run_name", lit(1).alias("rejected_before")),
            lake.read(f"{spec.name}_quarantine").select(
                run_name, lit(1).alias("quarantined_rows")
            ),
        ]
        return union_all(count_dfs).withColumn("entity", lit(spec.name))

    totals = (
        total(name).alias(name)
        for name in ("staged_rows", "rejected_before", "quarantined_rows")
    )
    return (
        union_all(map_concurrently(spark, build_row_counts, specs))
        .groupBy("run_name", "entity")
        .agg(*totals)
    )
