"""Roll back bad files that were already loaded into a current-state table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlake.operators import expectations, versions
from wardlake.operators.frames import literal_rows
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources.scratch import materialize
from wardlake.sources.tables import Definition, Lake
from wardlake.specs import SpecError, TableSpec, bundled_spec
from wardlake.streaming.silver import SilverLoad, filter_by_file, withdrawn_files_table

_FILE_PATH_SCHEMA = "file_path string"


def withdraw_files(
    lake: Lake,
    table_name: str,
    files: DataFrame | Iterable[str | None],
    spec: TableSpec | None = None,
    staged: DataFrame | None = None,
) -> None:
    """Roll back the given files' changes to a current-state table and exclude them from future loads.

    Files are identified by the `file_path` in their rows' metadata. Only the affected keys are recomputed
    from `staged`, which defaults to the lake's stage table and is not modified. The operation is
    idempotent, so it is safe to rerun after an interruption.
    """
    spec, table = spec or bundled_spec(table_name), lake.table(table_name)
    if spec.keep_history or not table.definition:
        raise SpecError(f"{table_name} is not a table of current rows.")
    staged = lake.read(f"{table_name}_stage") if staged is None else staged
    if not isinstance(files, DataFrame):
        files = literal_rows(
            lake.spark, [{"file_path": path} for path in files], _FILE_PATH_SCHEMA
        )
    files, silver_load = materialize(files.select("file_path")), SilverLoad(
        lake, spec, staged, table.definition.order[1:]
    )
    comment = f"The files that {table_name} leaves out."
    withdrawn_definition = Definition(
        StructType.fromDDL(_FILE_PATH_SCHEMA),
        comment,
        keys=["file_path"],
        order=["file_path"],
    )
    withdrawn_files_table(lake, table_name).define(withdrawn_definition).merge(files)
    valid_rows = expectations.filter_valid_rows(staged, spec.rules)
    affected_keys = materialize(
        filter_by_file(valid_rows, files, "left_semi").select(*spec.keys).distinct()
    )
    remaining_rows = lookup(
        silver_load.without_withdrawn(valid_rows),
        broadcast_if_small(affected_keys),
        spec.keys,
        "left_semi",
    )
    silver_load.table.revise(
        affected_keys,
        lambda _: versions.get_latest_records(
            silver_load.as_stored(remaining_rows), spec.keys, table.definition.order
        ),
    )
