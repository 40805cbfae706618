"""Profile the columns of a table or of CSV files in a single scan, regardless of column count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    count,
    get,
    lit,
    nanvl,
    octet_length,
    posexplode,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampType,
)

from wardlake.functions import csv
from wardlake.functions.columns import first_matching_label, quote_identifier, total
from wardlake.functions.time import MICROS_PER_SECOND
from wardlake.operators.frames import literal_rows, union_all

# One bit flag for each type that can be inferred from a string, narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}


def _canonical_string(field: StructField) -> Column:
    """Encode values as strings that match if and only if the values are equal. Dates and timestamps become numbers."""
    value = col(quote_identifier(field.name))
    if isinstance(field.dataType, DateType):
        value = unix_date(value)
    elif isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        value = value + 0.0  # Normalize -0.0 to 0.0
    return value.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, row count, null count, exact distinct count, minimum and maximum.

    Min and max use a number's value (ignoring NaN), a string's length, or the days or seconds since the Unix epoch.
    Cells are grouped by column and value, so a column of unique ids is distributed across all tasks.
    """
    fields = df.schema.fields
    index, text = col("index"), col("text")

    def has_type(*types) -> Column:
        return index.isin(
            [i for i, field in enumerate(fields) if isinstance(field.dataType, types)]
        )

    measure = (
        when(has_type(TimestampType), text.cast("bigint") / MICROS_PER_SECOND)
        .when(has_type(NumericType, DateType), nanvl(text.cast("double"), lit(None)))
        .otherwise(F.length(text))
    )
    cells = df.select(
        posexplode(array(*map(_canonical_string, fields))).alias("index", "text")
    )
    column_indexes = literal_rows(
        df.sparkSession, [{"index": i} for i in range(len(fields))], "index int"
    )
    value_counts = union_all([cells.groupBy(index, text).count(), column_indexes])
    return (
        value_counts.groupBy(index)
        .agg(
            total("count").alias("row_count"),
            total(when(text.isNull(), col("count"))).alias("null_count"),
            count(text).alias("distinct_count"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
        )
        .select(
            get(lit(df.columns), index).alias("column_name"),
            (index + 1).alias("position"),
            "*",
        )
        .drop("index")
    )


def _compatible_types(text: Column) -> Column:
    def is_valid(data_type: str, length: int, pattern: str) -> Column:
        return (
            (octet_length(text) == length)
            & text.rlike(pattern)
            & text.try_cast(data_type).isNotNull()
        )

    bigint_bit = when(text.rlike(r"\A-?\d{1,18}\z"), _TYPE_BITS["bigint"]).otherwise(0)
    return (
        when(text.rlike(r"\A-?\d++(?:\.\d++)?\z"), bigint_bit + _TYPE_BITS["double"])
        .when(is_valid("date", 10, r"\d{4}-\d\d-\d\d"), _TYPE_BITS["date"])
        .when(
            is_valid("timestamp", 20, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"),
            _TYPE_BITS["timestamp"],
        )
        .otherwise(0)
    )


def infer_types(records: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Infer the narrowest type compatible with all values of each column, from the `names` and `fields` arrays.

    Returns `value_count` and `inferred_type` for each group and `column_name` with at least one non-empty field.
    """
    cells = records.select(
        *group_cols, "names", posexplode("fields").alias("index", "field")
    )
    text = csv.trim_whitespace(col("field"))
    values = cells.select(
        *group_cols, get("names", col("index")).alias("column_name"), text.alias("text")
    )
    type_mask = bit_and(_compatible_types(col("text")))
    narrowest_type = first_matching_label(
        {name: type_mask.bitwiseAND(bit) > 0 for name, bit in _TYPE_BITS.items()},
        "string",
    )
    return (
        values.filter("text != ''")
        .groupBy(*group_cols, "column_name")
        .agg(count("*").alias("value_count"), narrowest_type.alias("inferred_type"))
    )
