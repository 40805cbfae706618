"""Extract values from JSON. Malformed documents and missing paths return null instead of raising an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    concat,
    get,
    is_variant_null,
    lit,
    map_entries,
    md5,
    regexp_substr,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from wardlake.session import ALLOW_DUPLICATE_KEYS_SETTING


def allow_duplicate_keys(df: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys in the DataFrame's session and return it unchanged. The last value per key is kept.

    Duplicate keys are valid JSON, but Spark accepts them only with a setting that `build_session` enables.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    return df


def parse(text: Column | str) -> Column:
    """Parse text as a variant, returning null unless it is exactly one valid JSON value.

    Spark stops after the first value and would accept `{} junk`. To reject this, parse the text as the first
    element of an array and require the second to be the text's own digest, a sentinel the input cannot forge.
    """
    digest = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    return value_at(
        get(F.filter(array(wrapped), lambda pair: text_at(pair, "$[1]") == digest), 0),
        "$[0]",
    )


def value_at(document: Column | str, path: str) -> Column:
    """Return the variant at a path such as `$.a.b[0]`. Keys are case-sensitive."""
    return try_variant_get(document, path, "variant")


def text_at(document: Column | str, path: str) -> Column:
    """Return the value at the path as text: strings are unescaped, other types become compact JSON."""
    return try_variant_get(document, path, "string")


def string_at(document: Column | str, path: str) -> Column:
    """Return the value at the path if it is a JSON string, else null."""
    return when(
        schema_of_variant(value_at(document, path)) == "STRING", text_at(document, path)
    )


def count_at(document: Column | str, path: str) -> Column:
    """Return the integer at the path, whether quoted or unquoted."""
    return regexp_substr(text_at(document, path), lit(r"\A-?\d+\z")).try_cast("bigint")


def boolean_at(document: Column | str, path: str) -> Column:
    """Return the boolean (`true` or `false`) at the path, whether quoted or unquoted."""
    return regexp_substr(text_at(document, path), lit(r"\A(?:true|false)\z")).cast(
        "boolean"
    )


def json_at(document: Column | str, path: str) -> Column:
    """Return the value at the path as compact JSON with sorted keys; null for a JSON null."""
    value = value_at(document, path)
    return when(~is_variant_null(value), to_json(value))


def elements_at(document: Column | str, path: str) -> Column:
    """Return the array at the path as an array of variants; null for non-arrays."""
    return try_variant_get(document, path, "array<variant>")


def members_at(document: Column | str, path: str) -> Column:
    """Return the object at the path as (key, value) entries sorted by key in code point order; null for non-objects."""

    def compare_keys(left: Column, right: Column) -> Column:
        return (
            when(left["key"] < right["key"], -1)
            .when(left["key"] > right["key"], 1)
            .otherwise(0)
        )

    return array_sort(
        map_entries(try_variant_get(document, path, "map<string,variant>")),
        compare_keys,
    )


def children_at(document: Column | str, path: str) -> Column:
    """Return the object or array at the path as (key, value) entries. Array elements have a null key."""
    null_key = lit(None).cast("string").alias("key")
    elements = transform(
        elements_at(document, path), lambda item: struct(null_key, item.alias("value"))
    )
    return coalesce(members_at(document, path), elements)
