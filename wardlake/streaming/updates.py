"""Pipeline entry points that load landing files through to the silver layer."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from wardlake.concurrency import map_concurrently
from wardlake.operators.lines import parse_lines
from wardlake.production.runs import prepare_runs
from wardlake.sources.landing import entity_folder, stream_lines
from wardlake.sources.storage import Location
from wardlake.sources.tables import Lake
from wardlake.specs import (
    STAGED_ENTITIES,
    SpecError,
    TableSpec,
    bundled_spec,
    parse_specs,
)
from wardlake.streaming.bronze import (
    INGESTED_ENTITIES,
    entity_names,
    ingest_entity,
    stage_entity,
)
from wardlake.streaming.silver import SilverLoad

Names = str | Iterable[str]
Specs = Iterable[str | Mapping | TableSpec]


def _tables_to_refresh(
    full_refresh: Names | bool, entities_by_suffix: Mapping[str, list[str]]
) -> set[str]:
    tables = {
        entity + suffix
        for suffix, entities in entities_by_suffix.items()
        for entity in entities
    }
    if isinstance(full_refresh, bool):
        return {
            f"{entity}_bronze"
            for entity in entities_by_suffix["_bronze"]
            if full_refresh
        }
    if unknown_tables := set(entity_names(full_refresh)) - tables:
        raise SpecError(
            f"{sorted(unknown_tables)} cannot be refreshed; this update writes {sorted(tables)}."
        )
    return set(entity_names(full_refresh))


def daily_update(
    spark: SparkSession,
    landing_root: str | None,
    output_root: str,
    entities: Names = INGESTED_ENTITIES,
    sub_path: str | None = None,
    specs: Specs | None = None,
    silver_entities: Names = "encounters",
    full_refresh: Names | bool = False,
) -> Lake:
    """Incrementally load the files that have landed since the last update.

    Every listed entity gets a bronze table. Those with a spec also get a stage table, and those also in
    `silver_entities` get silver and quarantine tables. Each step checkpoints independently, so an
    interrupted update resumes when rerun.

    Set `full_refresh` to True to rebuild everything from the landing files, or to table names such as
    `encounters` or `patients_stage` to rebuild them and their downstream tables from the unchanged upstream
    layer. Only bronze rebuilds need a landing area. Without `landing_root`, no files are ingested.
    """
    specs_by_name = {
        spec.name: spec
        for spec in parse_specs(
            map(bundled_spec, STAGED_ENTITIES) if specs is None else specs
        )
    }
    bronze_names = entity_names(entities)
    stage_names = [name for name in bronze_names if name in specs_by_name]
    silver_names = [
        name for name in bronze_names if name in entity_names(silver_entities)
    ]
    if missing_specs := [name for name in silver_names if name not in stage_names]:
        raise SpecError(f"{missing_specs} cannot reach silver without a spec.")
    refresh_targets = _tables_to_refresh(
        full_refresh, {"_bronze": bronze_names, "_stage": stage_names, "": silver_names}
    )
    preserve_bronze = not any(
        f"{entity}_bronze" in refresh_targets for entity in bronze_names
    )
    should_ingest = landing_root and (
        not (refresh_targets and preserve_bronze)
        or Location(spark, landing_root).exists()
    )
    if not (should_ingest or preserve_bronze):
        raise FileNotFoundError(
            "Bronze tables cannot be rebuilt without a landing area."
        )
    lake = Lake(spark, output_root)

    def update_entity(entity: str) -> None:
        if should_ingest:
            bronze = ingest_entity(
                lake,
                landing_root,
                entity,
                sub_path,
                f"{entity}_bronze" in refresh_targets,
            )
        else:
            bronze = lake.table(f"{entity}_bronze")
        if entity in stage_names:
            stage = stage_entity(
                lake,
                specs_by_name[entity],
                bronze,
                f"{entity}_stage" in refresh_targets,
            )
            if entity in silver_names:
                SilverLoad(
                    lake,
                    specs_by_name[entity],
                    stage.stream(),
                    None,
                    entity in refresh_targets,
                    stage,
                ).update()

    map_concurrently(spark, update_entity, bronze_names)
    return lake


def load_runs_to_silver(
    spark: SparkSession,
    raw_root: str,
    landing_root: str,
    output_root: str,
    inject_bad_data: bool = True,
    specs: Specs | None = None,
    seed: int = 42,
) -> Lake:
    """Land new runs from `raw_root`, optionally injecting bad data, and load every entity with a spec to silver."""
    parsed_specs = parse_specs(
        map(bundled_spec, STAGED_ENTITIES) if specs is None else specs
    )
    prepare_runs(
        Location(spark, raw_root),
        inject_bad_data,
        True,
        seed,
        landing=Location(spark, landing_root),
    )
    names = [spec.name for spec in parsed_specs]
    return daily_update(
        spark,
        landing_root,
        output_root,
        names,
        specs=parsed_specs,
        silver_entities=names,
    )


def load_files_to_silver(
    lake: Lake,
    landing_root: str,
    specs: Specs,
    sub_path: str | None = None,
    full_refresh: bool = False,
) -> None:
    """Load each spec's new landing files directly into its silver and quarantine tables.

    Adding an entity only requires a spec. Lines are parsed on the fly, and no intermediate layer is persisted.
    """
    parsed_specs = parse_specs(specs)

    def load_entity(spec: TableSpec) -> None:
        lines = stream_lines(
            entity_folder(lake.spark, landing_root, spec.name, sub_path)
        )
        SilverLoad(
            lake,
            spec,
            parse_lines(lines, spec.schema, spec.header),
            full_refresh=full_refresh,
        ).update()

    map_concurrently(lake.spark, load_entity, parsed_specs)
