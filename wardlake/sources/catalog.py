"""Register lake tables in the Spark catalog for SQL access, including their comments and properties."""

from wardlake.functions.columns import quote_identifier
from wardlake.sources.buckets import BUCKET_COLUMN
from wardlake.sources.tables import Lake, Table

# Identifies the lake that owns a catalog entry and can therefore safely re-register it.
_OWNER_PROPERTY = "wardlake.root"


def register_lake(lake: Lake, database: str) -> None:
    """Register every table under its own name. No data is written or copied, and every read is a plain scan.

    Append-only tables expose new rows whenever a session re-lists their files. As with any Parquet table,
    a session that has already read the table needs `REFRESH TABLE`. Versioned tables are pinned to their
    current snapshot, so re-register them after each update.
    """
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    for name in lake.names():
        _register(lake, lake.table(name), database)


def _register(lake: Lake, table: Table, database: str) -> None:
    definition = table.definition
    version = table.version()
    run_sql = lake.spark.sql
    full_name, bucket_table = (
        f"{quote_identifier(database)}.{quote_identifier(table.name + suffix)}"
        for suffix in ("", "_buckets")
    )
    properties = {**definition.properties, _OWNER_PROPERTY: lake.root.uri}
    if definition.cluster_by:
        properties["wardlake.cluster_by"] = ", ".join(definition.cluster_by)
    properties_ddl = ", ".join(
        f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
        for key, value in properties.items()
    )
    metadata_ddl = f"COMMENT {_sql_string_literal(definition.comment)} TBLPROPERTIES ({properties_ddl})"
    for identifier in (full_name, bucket_table):
        _unregister(lake, identifier)
    schema_ddl = definition.schema.toDDL()
    if not (definition.keys or version.number):
        storage_ddl = f"OPTIONS (recursiveFileLookup 'true') LOCATION {_sql_string_literal(table.folder)}"
        run_sql(
            f"CREATE TABLE {full_name} ({schema_ddl}) USING parquet {storage_ddl} {metadata_ddl}"
        )
        return
    storage_ddl = f"PARTITIONED BY ({BUCKET_COLUMN}) LOCATION {_sql_string_literal(table.versions)}"
    run_sql(
        f"CREATE TABLE {bucket_table} ({schema_ddl}, {BUCKET_COLUMN} INT) USING parquet {storage_ddl} {metadata_ddl}"
    )
    partition_clauses = [
        f"PARTITION ({BUCKET_COLUMN} = {bucket}) LOCATION {_sql_string_literal(table.versions / path)}"
        for bucket, path in version.folders().items()
    ]
    if partition_clauses:
        run_sql(f"ALTER TABLE {bucket_table} ADD {' '.join(partition_clauses)}")
    select_list = ", ".join(
        quote_identifier(column)
        for column in definition.schema.names
        if column not in definition.hidden
    )
    run_sql(
        f"CREATE VIEW {full_name} {metadata_ddl} AS SELECT {select_list} FROM {bucket_table}"
    )


def _unregister(lake: Lake, name: str) -> None:
    """Drop a table or view owned by this lake. The tables are external, so their data files are preserved."""
    spark = lake.spark
    if spark.catalog.tableExists(name):
        if (
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_OWNER_PROPERTY)
            != lake.root.uri
        ):
            raise ValueError(
                f"{name} exists and does not belong to the lake at {lake.root}."
            )
        spark.sql(
            f"DROP {'VIEW' if spark.catalog.getTable(name).tableType == 'VIEW' else 'TABLE'} {name}"
        )


def _sql_string_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
