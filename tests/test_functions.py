"""Tests for column expressions, using synthetic values that include malformed input."""

import csv as python_csv
import io
from datetime import date
from decimal import Decimal
from json import dumps, loads

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, lit
from pyspark.sql.types import DataType, StructType

from tests.helpers import assert_rows_equal, at, make_dataframe, records
from wardlake.functions import csv, draws, json, paths, requests, time
from wardlake.operators.lines import (
    conform_to_schema,
    parse_lines,
    find_parse_errors,
    cast_fields,
)


def evaluate(session, expression):
    return records(session.range(1).select(expression.alias("result")))[0]["result"]


def to_csv_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    python_csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\#é\t', max_size=5), min_size=3, max_size=3),
        min_size=60,
        max_size=90,
    )
)
def test_csv_fields_round_trip_through_quoting_and_splitting(spark, rows):
    lines_df = make_dataframe(
        spark,
        [(to_csv_line(fields), fields) for fields in rows],
        "value string, given array<string>",
    )
    line = col("value")
    split_df = lines_df.withColumns(
        {
            "fields": csv.split_fields(line),
            "restored": array_join(csv.split_raw_fields(line), ",") == line,
        }
    )
    for row in parse_lines(
        split_df, StructType.fromDDL("a string, b string, c string")
    ).collect():
        assert row.fields == row.given
        assert row.restored
        assert [row.a, row.b, row.c] == [field or None for field in row.given]


def test_split_fields_handles_very_long_quoted_field(spark):
    text = 'a,"' * 50_000
    assert evaluate(spark, csv.split_fields(lit(to_csv_line([text, "b"])))) == [
        text,
        "b",
    ]


@pytest.mark.parametrize(
    ("text", "data_type", "value"),
    [
        ("129.56", "decimal(18,2)", Decimal("129.56")),
        ("12.5.0", "decimal(18,2)", None),
        ("-12", "bigint", -12),
        ("129.56", "bigint", None),
        ("12d", "double", None),
        ("1.0E10", "double", 1e10),
        ("12345", "date", None),
        ("2024-02-30", "date", None),
        ("2024-03-09", "date", date(2024, 3, 9)),
        ("2024-03-09T10:15:00Z", "timestamp", at("2024-03-09T10:15")),
        ("2024", "timestamp", None),
        ("007", "string", "007"),
    ],
)
def test_parse_field_casts_strictly(scattered, text, data_type, value):
    assert (
        evaluate(scattered, csv.parse_field(lit(text), DataType.fromDDL(data_type)))
        == value
    )


def test_malformed_lines_are_padded_or_truncated_and_reported(spark):
    schema = StructType.fromDDL("name string, size int")
    lines_df = make_dataframe(
        spark,
        zip(["Id,x", "name,size", "a,1", "", "b", "c,2,3", "d,x"]),
        "value string",
    )
    assert_rows_equal(
        parse_lines(lines_df, schema, "name,size"),
        [("a", 1), (None, None), ("b", None), ("c", 2), ("d", None)],
    )
    assert_rows_equal(
        find_parse_errors(lines_df, schema, "name,size"),
        [
            ("", "empty", 0, (), ()),
            ("b", "short", 1, (), ()),
            ("c,2,3", "long", 3, (), ()),
            ("d,x", "unreadable", 2, ("size",), ("x",)),
        ],
    )


def test_conform_to_schema_casts_rescued_values_and_rescues_new_type_mismatches(spark):
    fields_df = make_dataframe(
        spark, [([" 1.5 ", "n/a", "x"],), (["2", "7", ""],)], "fields array<string>"
    )
    bronze_df = cast_fields(
        fields_df, StructType.fromDDL("COST bigint, CODE string, AT date")
    )
    target_schema = StructType.fromDDL(
        "cost double, code bigint, twice int, _rescued_data string"
    )
    assert_rows_equal(
        conform_to_schema(
            bronze_df, ["cost", "CODE", "COST * 2", "_rescued_data"], target_schema
        ),
        [(1.5, None, None, '{"CODE":"n/a","AT":"x"}'), (2.0, 7, 4, None)],
    )


@pytest.mark.parametrize(
    "text", ["", " ", "{", '{"a": 1} x', '{"a": 1}}', "1, 2", "[1,]", "NaN"]
)
def test_malformed_json_is_null(spark, text):
    assert evaluate(spark, json.parse(lit(text)).isNull())


def is_strict_json(text: str) -> bool:
    try:
        loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


JSON_FRAGMENTS = [
    *'{}[],:" \\1x',
    '"a"',
    '"a":',
    '{"a":1}',
    '{"a":1,"a":2}',
    "[]",
    "null",
    "-0.5e1",
    "01",
    "NaN",
    "}]",
    "\n",
]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_json_parse_matches_strict_parser(spark, rng):
    texts = {
        "".join(rng.choices(JSON_FRAGMENTS, k=rng.randrange(7))) for _ in range(5000)
    }
    texts |= {
        '1},{"y":2',
        '{"a":{"b":"A"}},"x":1',
        '{"a":{"b":"X"}}}] junk',
        '1,"x"] junk',
    }
    parsed_df = make_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).select("text", json.parse("text").isNotNull())
    assert_rows_equal(parsed_df, [(text, is_strict_json(text)) for text in texts])


def test_json_members_are_sorted_by_code_point(spark):
    document = json.parse(lit('{"😀": 1, "～": 2, "a": 3, "B": 4}'))
    assert evaluate(spark, json.members_at(document, "$")["key"]) == [
        "B",
        "a",
        "～",
        "😀",
    ]


def test_time_arithmetic_uses_utc_and_rounds_down(scattered):
    timestamp = lit(at("1969-12-31T23:59:59.5"))
    assert evaluate(scattered, time.utc_date(timestamp)) == date(1969, 12, 31)
    assert (
        evaluate(
            scattered, time.seconds_between(time.utc_midnight("1970-01-01"), timestamp)
        )
        == -1
    )


def test_run_metadata_is_parsed_from_paths(spark):
    uri = lit("file:/x/landing/claims/run%20a+b_claims.csv/part-00000001.csv")
    assert evaluate(spark, paths.run_name_from_uri(uri, "claims")) == "run a+b"
    assert (
        evaluate(spark, paths.logical_file_path(lit("claims/part-time.csv")))
        == "claims/part-time.csv"
    )
    assert evaluate(spark, paths.run_time(lit("2024_12_05T02_33_20Z"))) == at(
        "2024-12-05T02:33:20"
    )


def test_random_draws_are_uniform_and_independent_across_salts(spark):
    counts_df = (
        spark.range(40_000)
        .groupBy(*(draws.between(1, 2, draws.uniform(1, salt, "id")) for salt in "ab"))
        .count()
    )
    assert [abs(row["count"] - 10_000) < 400 for row in counts_df.collect()] == [
        True
    ] * 4


def test_request_functions_accept_named_arguments_and_can_be_reregistered(spark):
    requests.register_request_functions(spark)
    requests.register_request_functions(spark)
    requests_df = spark.sql("""SELECT
            build_request(resource => 'r', endpoint => '/e', query_parameters => array(), http_method => 'PUT',
                body => parse_json('{"b": null, "a": 1}')),
            table_request('a.b.c').path""")
    assert_rows_equal(
        requests_df,
        [
            (
                ("PUT", "/e/r?", '{"a":1,"b":null}'),
                f"{requests.CATALOG_ENDPOINT}/tables/a.b.c",
            )
        ],
    )


def test_event_log_table_sql_function_builds_name_from_response(spark):
    requests.register_request_functions(spark)
    response = dumps(
        {
            "properties": dict(
                zip(requests.LOG_LOCATION_PROPERTIES.values(), "ab", strict=True)
            )
        }
    )
    names_df = spark.sql(
        "SELECT event_log_table(parse_json(?)), event_log_table(parse_json('[]'))",
        [response],
    )
    assert_rows_equal(names_df, [("a.b.__event_log", None)])
