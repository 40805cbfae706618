"""Build request paths and bodies for a catalog service. No requests are sent."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, lit, replace, substring_index

# Base API endpoint for table lookups.
CATALOG_ENDPOINT = "/2.1/unity-catalog"

# Table properties that locate a streaming table's event log, and the event log's table name.
LOG_LOCATION_PROPERTIES = {
    "internal_catalog": "spark.internal.streaming_table.internal_catalog",
    "internal_schema": "spark.internal.streaming_table.internal_schema",
}
LOG_NAME = "__event_log"

_REQUEST_PATH_SQL = """concat(
    endpoint, '/', resource,
    coalesce('/' || array_join(path_parameters, '/'), ''),
    coalesce('?' || array_join(query_parameters, '&'), ''))"""

_BUILD_REQUEST_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION build_request(
    endpoint STRING,
    resource STRING,
    path_parameters ARRAY<STRING> DEFAULT NULL,
    query_parameters ARRAY<STRING> DEFAULT NULL,
    body VARIANT DEFAULT NULL,
    http_method STRING DEFAULT 'GET')
RETURNS STRUCT<http_method: STRING, path: STRING, body: STRING>
COMMENT 'The method, path and JSON body of a request.'
RETURN named_struct('http_method', http_method, 'path', {_REQUEST_PATH_SQL}, 'body', to_json(body))
"""

_TABLE_REQUEST_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION table_request(
    full_name STRING,
    query_parameters ARRAY<STRING> DEFAULT NULL)
RETURNS STRUCT<http_method: STRING, path: STRING, body: STRING>
COMMENT 'The request that looks up one table by its full name.'
RETURN build_request(
    endpoint => '{CATALOG_ENDPOINT}',
    resource => 'tables',
    path_parameters => array(full_name),
    query_parameters => query_parameters)
"""

_EVENT_LOG_TABLE_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION event_log_table(reply VARIANT)
RETURNS STRING
COMMENT 'The full name of the event log of the table that a reply describes.'
RETURN concat(
    try_variant_get(reply, '$.properties["{LOG_LOCATION_PROPERTIES["internal_catalog"]}"]', 'string'), '.',
    try_variant_get(reply, '$.properties["{LOG_LOCATION_PROPERTIES["internal_schema"]}"]', 'string'), '.{LOG_NAME}')
"""


def request_path() -> Column:
    """Build `endpoint/resource[/path/parameters][?query&parameters]` from the corresponding columns.

    A null array omits its segment, an empty array leaves only the separator, and null elements are skipped.
    """
    return expr(_REQUEST_PATH_SQL)


def caller_slug(email: Column | str) -> Column:
    """Return the local part of an email address with dots replaced by hyphens, for use in resource names."""
    return replace(substring_index(email, "@", 1), lit("."), lit("-"))


def register_request_functions(spark: SparkSession) -> None:
    """Create or replace the temporary SQL functions `build_request`, `table_request` and `event_log_table`."""
    for ddl in (_BUILD_REQUEST_SQL, _TABLE_REQUEST_SQL, _EVENT_LOG_TABLE_SQL):
        spark.sql(ddl)
