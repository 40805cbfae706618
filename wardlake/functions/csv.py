"""Split single-line CSV records and convert fields between text and typed values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    timestamp_add,
    to_json,
    transform,
    unix_micros,
    upper,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    TimestampType,
)

# Embedded quotes are escaped by doubling; backslashes are literal.
DIALECT = {"quote": '"', "escape": '"'}

WHITESPACE = " \t\n\x0b\x0c\r"

# Matches a comma and the following field: either a complete quoted field or everything up to the next comma.
_FIELD_PATTERN = r',("((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'

# Accepted formats per type. Spark's casts to these types are too lenient with misaligned
# fields: they parse the code 12345 as a year and the ID 12d as a number.
_TYPE_PATTERNS = (
    (
        (DoubleType, FloatType),
        r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d{1,3})?|NaN|-?Infinity",
    ),
    (DateType, r"\d{4}-\d\d-\d\d"),
    (TimestampType, r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[-+]\d\d:\d\d)?"),
)


def _split(line: Column, replacement: str, undouble: bool) -> Column:
    # Records never contain a newline, so it is safe to use as a temporary field delimiter.
    delimited = regexp_replace(
        concat(lit(","), line), _FIELD_PATTERN, "\n" + replacement
    )
    if undouble:
        delimited = replace(delimited, lit('""'), lit('"'))
    quote_aware_fields = split(substr(delimited, lit(2)), "\n")
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def split_fields(line: Column) -> Column:
    """Split a line into a variable-length array of unquoted fields."""
    return _split(line, "$2$3", undouble=True)


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes so that joining them with commas restores the line."""
    return _split(line, "$1", undouble=False)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def header_names(header: Column) -> Column:
    """Return the trimmed, uppercased column names from a header line."""
    return transform(split_fields(header), lambda name: upper(trim_whitespace(name)))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null, matching Spark's CSV reader."""
    return nullif(text, lit(""))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field normalized by `null_if_empty` as `data_type`, returning null on failure."""
    for type_classes, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_classes):
            return when(text.rlike(rf"\A *(?:{pattern}) *\z"), text.try_cast(data_type))
    return text if isinstance(data_type, StringType) else text.try_cast(data_type)


def unreadable(text: Column, data_type: DataType) -> Column:
    """Return the raw text if `parse_field` cannot parse it, else null. Expects input normalized by `null_if_empty`."""
    return when(parse_field(text, data_type).isNull(), text)


def to_rescued_json(rescued_fields: Mapping[str, Column]) -> Column:
    """Serialize the non-null fields as a compact JSON object, in the given order; null if there are none."""
    if not rescued_fields:
        return lit(None).cast("string")
    record = struct(*(text.alias(name) for name, text in rescued_fields.items()))
    return when(
        coalesce(*rescued_fields.values()).isNotNull(),
        to_json(record, {"ignoreNullFields": "true"}),
    )


def format_field(value: Column, data_type: DataType) -> Column:
    """Format a value as text that `parse_field` can read back. Line breaks in strings become spaces."""
    if isinstance(data_type, StringType):
        return replace(replace(value, lit("\r"), lit(" ")), lit("\n"), lit(" "))
    if isinstance(data_type, TimestampType):
        utc_timestamp = timestamp_add(
            "MICROSECOND", unix_micros(value), expr("TIMESTAMP_NTZ '1970-01-01'")
        )
        return concat(
            replace(utc_timestamp.cast("string"), lit(" "), lit("T")), lit("Z")
        )
    return value.cast("string")
