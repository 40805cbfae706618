"""Parse raw CSV lines from a `value` column into typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_csv,
    from_json,
    get,
    isnull,
    lit,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructType

from wardlake.functions import csv
from wardlake.functions.columns import any_of, first_matching_label, quote_identifier
from wardlake.operators.frames import with_columns_evaluated_once
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources.scratch import materialize

# Header line prefixes. Bronze tables filter out the two common spellings; parsing also filters out the third.
DEFAULT_HEADER_PREFIXES = ("Id,", "START,")
HEADER_PREFIXES = ("Id,", "ID,", "START,")

RESCUED_DATA_COLUMN = "_rescued_data"


def is_header(
    prefixes: Sequence[str] = HEADER_PREFIXES, header: str | None = None
) -> Column:
    """Check whether a line starts with one of the prefixes or equals the given header (case-sensitive)."""
    line = col("value")
    return any_of(
        [
            *(line.startswith(prefix) for prefix in prefixes),
            *([line == header] if header else []),
        ]
    )


def parse_lines(
    lines: DataFrame, schema: StructType, header: str | None = None
) -> DataFrame:
    """Replace `value` with the schema's columns, parsed by position, and drop header lines.

    All remaining lines produce a row. Empty, missing and unparseable fields become null; extra fields are ignored.
    """
    string_schema = ", ".join(f"_{position} string" for position in range(len(schema)))
    tokenized = lines.filter(~is_header(header=header)).withColumn(
        "value", from_csv("value", string_schema, csv.DIALECT)
    )
    typed_cols = (
        csv.parse_field(col(f"value._{position}"), field.dataType).alias(
            field.name, metadata=field.metadata
        )
        for position, field in enumerate(schema)
    )
    return tokenized.select(
        *(name for name in lines.columns if name != "value"), *typed_cols
    )


def find_parse_errors(
    lines: DataFrame, schema: StructType, header: str | None = None
) -> DataFrame:
    """Return the lines that `parse_lines` would pad, truncate or fail to parse fully.

    Adds `problem` (`empty`, `short`, `long` or `unreadable`), `field_count`, and the names and
    raw values of the unparseable fields as `unreadable_columns` and `rescued_values`.
    """
    tokenized = with_columns_evaluated_once(
        lines.filter(~is_header(header=header)), _fields=csv.split_fields(col("value"))
    )
    field_checks = array(
        *(
            struct(
                lit(field.name),
                csv.unreadable(
                    csv.null_if_empty(get("_fields", position)), field.dataType
                ),
            )
            for position, field in enumerate(schema)
            if not isinstance(field.dataType, StringType)
        )
    ).cast("array<struct<name string, text string>>")
    checked = with_columns_evaluated_once(
        tokenized,
        field_count=when(col("value") == "", 0).otherwise(size("_fields")),
        _lost=F.filter(field_checks, lambda check: check["text"].isNotNull()),
    )
    field_count = col("field_count")
    error_conditions = {
        "empty": field_count == 0,
        "short": field_count < len(schema),
        "long": field_count > len(schema),
        "unreadable": size("_lost") > 0,
    }
    return checked.select(
        *lines.columns,
        first_matching_label(error_conditions).alias("problem"),
        field_count,
        col("_lost.name").alias("unreadable_columns"),
        col("_lost.text").alias("rescued_values"),
    ).filter("problem IS NOT NULL")


def get_file_headers(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return each file's `header` (`line_no` 1). The result is materialized, so estimating its size is cheap."""
    return materialize(
        lines.filter("line_no = 1").select(*file_keys, col("value").alias("header"))
    )


def with_file_columns(
    lines: DataFrame, files: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Join file-level columns to each line. Lines are shuffled only if `files` is too large to broadcast."""
    return lookup(lines, broadcast_if_small(files), file_keys)


def is_data_line() -> Column:
    """Check whether a line is neither empty nor equal to its file's `header`."""
    return (col("value") != "") & (col("value") != col("header"))


def cast_fields(
    records: DataFrame, schema: StructType, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Trim and cast the `fields` array into the schema's columns, followed by the rescued data column.

    No non-empty field is lost: it is either cast or rescued as a string under its column name.
    """
    raw_names = {
        field.name: f"_text_{position}" for position, field in enumerate(schema)
    }
    extracted = records.withColumns(
        {
            raw_name: csv.null_if_empty(csv.trim_whitespace(get("fields", position)))
            for position, raw_name in enumerate(raw_names.values())
        }
    )
    typed_cols = (
        csv.parse_field(col(raw_names[field.name]), field.dataType).alias(field.name)
        for field in schema
    )
    rescued = {
        field.name: when(
            isnull(quote_identifier(field.name)), col(raw_names[field.name])
        )
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    typed_and_raw = extracted.select(
        *passthrough_cols, *typed_cols, *raw_names.values()
    )
    return typed_and_raw.withColumn(
        RESCUED_DATA_COLUMN, csv.to_rescued_json(rescued)
    ).drop(*raw_names.values())


def conform_to_schema(
    df: DataFrame,
    sources: Sequence[str],
    schema: StructType,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Rename and cast the output of `cast_fields` to match a target schema.

    `sources` holds a column name or SQL expression for each column of the schema. A column whose
    type changes is reparsed from its string form, so a previously rescued value may now parse, and
    a value that is invalid for the new type is rescued.
    """
    source_fields = {
        field.name.upper(): field
        for field in df.schema
        if field.name not in (*passthrough_cols, RESCUED_DATA_COLUMN)
    }
    rescued = {
        field.name: try_element_at("_earlier", lit(field.name))
        for field in source_fields.values()
    }
    previously_rescued = dict(rescued)
    target_exprs = {}
    for source, target in zip(sources, schema, strict=True):
        source_field = source_fields.get(source.upper())
        if source_field is None:
            target_exprs[target.name] = expr(source).try_cast(target.dataType)
        elif source_field.dataType == target.dataType:
            target_exprs[target.name] = col(quote_identifier(source_field.name))
        else:
            text = coalesce(
                previously_rescued[source_field.name],
                csv.format_field(
                    col(quote_identifier(source_field.name)), source_field.dataType
                ),
            )
            target_exprs[target.name] = csv.parse_field(text, target.dataType)
            rescued[source_field.name] = csv.unreadable(text, target.dataType)
    if RESCUED_DATA_COLUMN in target_exprs and any(
        rescued[name] is not previously_rescued[name] for name in rescued
    ):
        target_exprs[RESCUED_DATA_COLUMN] = csv.to_rescued_json(rescued)
    conformed_cols = (
        target_exprs[field.name].alias(field.name, metadata=field.metadata)
        for field in schema
    )
    return df.withColumn(
        "_earlier", from_json(RESCUED_DATA_COLUMN, "map<string,string>")
    ).select(*passthrough_cols, *conformed_cols)
