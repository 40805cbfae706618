"""Jobs that process recorded catalog API requests and their JSON responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    inline_outer,
    lit,
    posexplode,
    to_json,
)

from wardlake.functions import json, requests
from wardlake.operators.frames import (
    with_columns_evaluated_once,
    pivot_first,
    where_not_null,
)
from wardlake.operators.versions import get_latest_records
from wardlake.sources.datasets import read_table


def _read_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return json.allow_duplicate_keys(read_table(spark, data_dir, "api_calls"))


def event_log_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the fully qualified name of each table's event log from the properties in its latest response."""
    responses = with_columns_evaluated_once(
        _read_api_calls(spark, data_dir), reply=json.parse("response")
    ).select(
        "called_at",
        "call_id",
        json.string_at("reply", "$.full_name").alias("full_name"),
        json.value_at("reply", "$.properties").alias("properties"),
    )
    latest_responses = get_latest_records(
        where_not_null(responses, "full_name"), ["full_name"], ["called_at", "call_id"]
    )
    properties = latest_responses.select(
        "full_name", inline_outer(json.members_at("properties", "$"))
    )
    string_properties = properties.withColumn("value", json.text_at("value", "$"))
    tables = pivot_first(
        string_properties, ["full_name"], requests.LOG_LOCATION_PROPERTIES
    )
    log_table = concat(
        "internal_catalog", lit("."), "internal_schema", lit(f".{requests.LOG_NAME}")
    )
    return tables.withColumn("event_log_table", log_table)


def json_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table property in each response, with the value as compact JSON."""
    calls = _read_api_calls(spark, data_dir).select("call_id", "response").distinct()
    responses = calls.withColumn("reply", json.parse("response"))
    members = responses.select(
        "call_id", posexplode(json.children_at("reply", "$.properties"))
    )
    member_json = coalesce(to_json("col.value"), lit("null"))
    return members.select(
        "call_id",
        "pos",
        col("col.key").alias("member_name"),
        member_json.alias("member_json"),
    )


def request_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path, compact JSON body and caller slug of each recorded request."""
    return _read_api_calls(spark, data_dir).select(
        "call_id",
        "http_method",
        requests.request_path().alias("request_path"),
        to_json(json.parse("body")).alias("body_json"),
        requests.caller_slug("caller").alias("caller_slug"),
    )


def sql_request_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the path of each single-table GET request using the SQL function `table_request`."""
    requests.register_request_functions(spark)
    calls = _read_api_calls(spark, data_dir)
    lookups = calls.filter(
        "http_method = 'GET' AND resource = 'tables' AND size(path_parameters) = 1"
    )
    request_params = lookups.select(
        "call_id", get("path_parameters", 0).alias("full_name"), "query_parameters"
    ).distinct()
    request_expr = "table_request(full_name => full_name, query_parameters => query_parameters) AS request"
    return request_params.selectExpr("*", request_expr).select(
        "call_id", "full_name", col("request.path").alias("request_path")
    )
