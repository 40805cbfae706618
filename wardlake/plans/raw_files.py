"""Inspect raw lines for schema issues, parse errors and duplicate files before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from wardlake.functions import csv
from wardlake.functions.columns import first_matching_label
from wardlake.operators import lines as line_ops
from wardlake.operators.frames import with_columns_evaluated_once, union_all
from wardlake.operators.joins import lookup
from wardlake.operators.profiles import infer_types
from wardlake.sources.datasets import read_lines_archive, read_source_specs
from wardlake.sources.scratch import materialize

_FILE_KEYS = ["run_name", "entity"]


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each column across all of an entity's files, so a stream can use a fixed schema."""
    lines_df = read_lines_archive(spark, data_dir)
    column_keys = ["entity", "column_name"]
    headers_df = line_ops.get_file_headers(lines_df, _FILE_KEYS).withColumn(
        "names", csv.header_names(col("header"))
    )
    data_df = line_ops.with_file_columns(lines_df, headers_df, _FILE_KEYS).filter(
        line_ops.is_data_line()
    )
    records_df = with_columns_evaluated_once(
        data_df, fields=csv.split_fields(col("value"))
    ).filter(size("fields") == size("names"))
    header_columns_df = headers_df.select(
        "entity", explode(array_distinct("names")).alias("column_name")
    )
    return (
        header_columns_df.groupBy(*column_keys)
        .agg(count("*").alias("file_count"))
        .join(infer_types(records_df, ["entity"]), column_keys, "left")
        .fillna({"value_count": 0, "inferred_type": "string"})
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that positional parsing would silently pad, truncate or partly null, with the rescued values."""
    lines_df = read_lines_archive(spark, data_dir)
    errors_df = union_all(
        line_ops.find_parse_errors(
            lines_df.filter(col("entity") == spec.name), spec.schema, spec.header
        )
        for spec in read_source_specs(spark, data_dir)
    )
    return errors_df.select(
        *_FILE_KEYS,
        "line_no",
        "problem",
        "field_count",
        "unreadable_columns",
        "rescued_values",
        "value",
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's header differs from its spec, and whether the bronze header filter misses it."""
    expected_by_entity = {
        spec.name: ",".join(spec.header_names)
        for spec in read_source_specs(spark, data_dir)
    }
    lines_df = read_lines_archive(spark, data_dir, *expected_by_entity)
    with_headers_df = line_ops.with_file_columns(
        lines_df, line_ops.get_file_headers(lines_df, _FILE_KEYS), _FILE_KEYS
    )
    files_df = (
        with_headers_df.filter("value = header")
        .groupBy(*_FILE_KEYS, "value")
        .agg((count("*") - 1).alias("header_repeats"))
    )

    def normalize_header(header: Column) -> Column:
        return transform(
            split(header, ","), lambda name: upper(csv.trim_whitespace(name))
        )

    expected = coalesce(
        *(
            when(col("entity") == name, header)
            for name, header in expected_by_entity.items()
        )
    )
    actual = col("value")
    added = sort_array(
        array_except(normalize_header(actual), normalize_header(expected))
    )
    missing = sort_array(
        array_except(normalize_header(expected), normalize_header(actual))
    )
    status_conditions = {
        "same": actual == expected,
        "respelled": normalize_header(actual) == normalize_header(expected),
        "reordered": size(added) + size(missing) == 0,
    }
    return files_df.select(
        *_FILE_KEYS,
        first_matching_label(status_conditions, "changed").alias("status"),
        added.alias("added"),
        missing.alias("missing"),
        (~line_ops.is_header(line_ops.DEFAULT_HEADER_PREFIXES)).alias("escapes_filter"),
        "header_repeats",
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file, find the first run that delivered the same data lines, ignoring line order.

    Content is compared by a fingerprint that needs no sorting and merges across tasks: the number of
    lines and the sums of two independent 64-bit line hashes.
    """
    lines_df = read_lines_archive(spark, data_dir)
    data_df = line_ops.with_file_columns(
        lines_df, line_ops.get_file_headers(lines_df, _FILE_KEYS), _FILE_KEYS
    ).filter(line_ops.is_data_line())
    hash_sums = array(
        *(
            F.sum(xxhash64(lit(seed), "value").cast("decimal(28,0)"))
            for seed in range(2)
        )
    )
    files_df = materialize(
        data_df.groupBy(*_FILE_KEYS).agg(
            F.min("file_time").alias("file_time"),
            count("*").alias("data_lines"),
            hash_sums.alias("sums"),
        )
    )
    fingerprint_keys = ["entity", "data_lines", "sums"]
    first_run = min_by("run_name", struct("file_time", "run_name")).alias(
        "original_run"
    )
    is_resend = (col("original_run") != col("run_name")).alias("is_resend")
    joined_df = lookup(
        files_df, files_df.groupBy(*fingerprint_keys).agg(first_run), fingerprint_keys
    )
    return joined_df.select(*_FILE_KEYS, "data_lines", "original_run", is_resend)
