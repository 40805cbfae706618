"""Store header-based specs in a table so that loads can look them up by table name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    struct,
    substr,
    to_json,
    try_variant_get,
)

from wardlake.functions import json, paths
from wardlake.operators.joins import get_single_value
from wardlake.sources.storage import Location
from wardlake.sources.tables import Lake
from wardlake.specs import SpecError, TableSpec, parse_spec

SPEC_TABLE = "table_specifications"
SPEC_SCHEMA = (
    "name string, ddl struct<specification string, clauses string>, "
    "as_select string, pkeys string, sequence_by string, stored_as string"
)


def read_json_documents(folder: Location, schema: str) -> DataFrame:
    """Read each file as one row with its `path` (relative to the folder's parent) and the `schema` columns.

    The schema is not inferred. Malformed or non-object documents produce nulls in the `schema` columns.
    """
    files_df = json.allow_duplicate_keys(
        folder.spark.read.text(folder.uri, wholetext=True, recursiveFileLookup=True)
    )
    path = substr(paths.decoded("_metadata.file_path"), lit(folder.uri.rindex("/") + 2))
    document = try_variant_get(json.parse("value"), "$", f"struct<{schema}>")
    return files_df.select(path.alias("path"), document.alias("document")).select(
        "path", "document.*"
    )


def load_specifications(lake: Lake, folder: str) -> DataFrame:
    """Replace the lake's spec table with the documents in `folder` and return its contents."""
    documents_df = read_json_documents(Location(lake.spark, folder), SPEC_SCHEMA)
    return lake.store(SPEC_TABLE, documents_df.withColumnRenamed("path", "spec_path"))


def get_spec_value(lake: Lake, table_name: str, field_path: str):
    """Return a stored spec field, such as `ddl.clauses`, or None for an unknown table. Raise on duplicate names."""
    return get_single_value(
        lake.read(SPEC_TABLE), col("name") == table_name, expr(field_path)
    )


def find_spec(
    lake: Lake, table_name: str | None = None, spec_path: str | None = None
) -> TableSpec:
    """Look up and validate a spec by `spec_path` if given, otherwise by `table_name`, which must be unique."""
    condition = (
        col("spec_path") == spec_path if spec_path else col("name") == table_name
    )
    document = get_single_value(lake.read(SPEC_TABLE), condition, to_json(struct("*")))
    if document is None:
        raise SpecError(f"No spec is stored for {spec_path or table_name!r}.")
    return parse_spec(document)
