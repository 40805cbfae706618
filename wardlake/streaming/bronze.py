"""Bronze and stage layers: ingest raw lines from landing files and parse them into typed rows."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from wardlake.concurrency import map_concurrently
from wardlake.functions.provenance import (
    FILE_PATH,
    ROW_ID,
    STAGED_PROVENANCE_SCHEMA,
    with_comments,
)
from wardlake.operators.lines import DEFAULT_HEADER_PREFIXES, is_header, parse_lines
from wardlake.sources.landing import entity_folder, stream_lines
from wardlake.sources.tables import Definition, Lake, Table
from wardlake.specs import TableSpec
from wardlake.streaming.flow import Flow, previous_batch_label

INGESTED_ENTITIES = "patients, encounters, claims_transactions, conditions, medications, claims, devices, payers, imaging_studies"

# Size of the ID range that `monotonically_increasing_id` reserves for each partition.
_IDS_PER_PARTITION = 1 << 33


def entity_names(entities: str | Iterable[str]) -> list[str]:
    """Return the distinct entity names from an iterable or a comma-separated string."""
    names = entities.split(",") if isinstance(entities, str) else entities
    return list(dict.fromkeys(name.strip() for name in names if name.strip()))


def ingest_entity(
    lake: Lake,
    landing_root: str,
    entity: str,
    sub_path: str | None = None,
    full_refresh: bool = False,
) -> Table:
    """Append the lines of an entity's new landing files to `<entity>_bronze`, clustered by file."""
    lines_df = stream_lines(entity_folder(lake.spark, landing_root, entity, sub_path))
    flow = Flow(lake, f"{entity}_bronze", full_refresh)
    comment = f"The lines of every {entity} file that has landed."
    layout = {"cluster_by": [FILE_PATH], "grouped_already": True}
    bronze = flow.table().define(
        Definition(
            with_comments(lines_df.schema), comment, {"quality": "bronze"}, **layout
        )
    )
    flow.drain(
        lines_df.filter(~is_header(DEFAULT_HEADER_PREFIXES)),
        partial(flow.append_and_log, bronze),
    )
    return bronze


def ingest_entities(
    lake: Lake,
    landing_root: str,
    entities: str | Iterable[str] = INGESTED_ENTITIES,
    sub_path: str | None = None,
    full_refresh: bool = False,
) -> dict[str, Table]:
    """Ingest multiple entities concurrently, each with its own table and checkpoint."""
    names = entity_names(entities)
    tables = map_concurrently(
        lake.spark,
        lambda name: ingest_entity(lake, landing_root, name, sub_path, full_refresh),
        names,
    )
    return dict(zip(names, tables, strict=True))


def stage_entity(
    lake: Lake, spec: TableSpec, bronze: Table | DataFrame, full_refresh: bool = False
) -> Table:
    """Parse new rows from a bronze table, or a stream with the same schema, into typed rows in `<entity>_stage`.

    Data quality rules are not applied and rows are not deduplicated.
    """
    source, lines_df = (
        (bronze, bronze.stream()) if isinstance(bronze, Table) else (None, bronze)
    )
    flow = Flow(lake, f"{spec.name}_stage", full_refresh, source)
    parsed_df = parse_lines(lines_df, spec.schema, spec.header)
    schema = with_comments(
        StructType([STAGED_PROVENANCE_SCHEMA[ROW_ID], *parsed_df.schema]), spec.schema
    )
    stage = flow.table().define(Definition(schema, spec.comment, spec.properties))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        first_id = (
            int(stage.note(previous_label))
            if (previous_label := previous_batch_label(label))
            else 1
        )
        with_ids_df = batch_df.select(
            (monotonically_increasing_id() + first_id).alias(ROW_ID), "*"
        )
        next_id = first_id + batch_df.rdd.getNumPartitions() * _IDS_PER_PARTITION
        flow.append_and_log(stage, with_ids_df, label, note=str(next_id))

    flow.drain(parsed_df, process_batch)
    return stage
