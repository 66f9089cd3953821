"""Example-based and property-based tests for column functions. Invalid inputs are synthetic."""

import json
import math
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridweather.functions import json_text, parsing, paths, stats, times
from gridweather.operators.casting import find_cast_failures
from tests.building import make_df
from tests.comparing import collect_sorted_rows

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"position int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("position", column_fn(F.col("value")))
        )
    ]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def text_list_strategy(*tokens):
    text = st.lists(st.sampled_from(tokens), max_size=6).map("".join)
    return st.lists(text, min_size=200, max_size=200)


def test_decimal_parsing(spark):
    valid = {
        "8,4": 8.4,
        "-0,5": -0.5,
        "12": 12.0,
        " 7.5 ": 7.5,
        ",5": 0.5,
        "1e2": 100.0,
    }
    invalid = [
        "ip",
        "Ip ",
        "Acum",
        "",
        " ",
        "1.234,5",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        None,
    ]

    assert_maps(
        spark, parsing.decimal_reading, {**valid, "Ip": 0.0, **dict.fromkeys(invalid)}
    )


def test_integer_parsing(spark):
    valid = {"58": 58, " +7 ": 7, "-3": -3, "007": 7, "2147483647": 2**31 - 1}
    invalid = ["58.0", "61,5", "", "Ip", "2147483648", "1 2", "5\n", "٣", None]

    assert_maps(spark, parsing.whole_number, {**valid, **dict.fromkeys(invalid)})


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_date_parsing_ignores_time_and_offset(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    valid = {
        "2026-07-01T00:00:00.000+02:00": date(2026, 7, 1),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "05/01/2024",
        "",
        None,
    ]

    assert_maps(spark, parsing.written_date, {**valid, **dict.fromkeys(invalid)})


@few_large_examples
@given(
    text_list_strategy(
        "0", "1", "59", "999", ",", ".", "-", "+", " ", "e", "Ip", "d", ";", "="
    )
)
def test_decimal_parsing_and_cast_failures_match_python_reference(spark, values):
    def parse_decimal(text):
        try:
            number = 0.0 if text == "Ip" else float(text.replace(",", "."))
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    df = make_df(spark, "a string, b string", [(text, None) for text in values])
    cast_failures = find_cast_failures(df, {"a": "double", "b": "int"}, keep=[])

    assert evaluate(spark, parsing.decimal_reading, values) == list(
        map(parse_decimal, values)
    )
    assert collect_sorted_rows(cast_failures, "raw_value") == sorted(
        (v,) for v in values if parse_decimal(v) is None
    )


def test_is_json_accepts_only_a_single_standard_json_value(spark):
    valid = [
        "{}",
        " [] \n",
        "7",
        "null",
        '"a"',
        '{"a": 1, "a": 2}',
        '{"reached": false}',
    ]
    invalid = [
        "",
        " ",
        None,
        "{} {}",
        "[1],[2]",
        "[] x",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        "[01]",
        "{",
    ]
    injections = ['1,"reached":true} x', "1] x", '1,"a":2']

    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, *injections], False
    )
    assert_maps(spark, json_text.is_json, expected)


@few_large_examples
@given(
    text_list_strategy(
        "{", "}", "[", "]", ",", ":", '"a"', "1", "true", " ", '"reached":true'
    )
)
def test_is_json_matches_python_json_parser(spark, values):
    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    assert evaluate(spark, json_text.is_json, values) == list(
        map(is_valid_json, values)
    )


def test_has_keys_checks_top_level_only_and_allows_null_values(spark):
    expected = {
        '{"a": null, "b": []}': True,
        '{"b": 1, "\\u0061": 2}': True,
        '{"a": {"b": 1}}': False,
        '{"A": 1, "b": 1}': False,
        '["a", "b"]': False,
    }

    assert_maps(spark, lambda text: json_text.has_keys(text, "a", "b"), expected)


def test_partition_date_parsing(spark):
    expected = {
        "z/d/year=2024/month=01/day=05/data.json": date(2024, 1, 5),
        "z/d/year=2024/month=1/day=5/metadata.json": date(2024, 1, 5),
        "z/d/year=2024/month=02/day=30/data.json": None,
        "z/d/year=24/month=01/day=05/data.json": None,
        "z/d/year=2024/month=01/day=05/old/data.json": None,
        "readme.txt": None,
    }

    assert_maps(spark, paths.folder_date, expected)


def test_escaped_names_are_non_hidden_path_segments_and_round_trip(spark):
    names = [
        "z1",
        "año 2+",
        "a/b",
        "..",
        "_x",
        "",
        "50%",
        "%41",
        "c:d",
        "source=x y",
        "a\nb",
    ]

    segments = evaluate(spark, paths.escape_name, names)

    assert segments[:2] == names[:2]
    assert all(re.fullmatch(r"[^._/:=\n][^/:=\n]*", segment) for segment in segments)
    assert evaluate(spark, paths.unescape_name, segments) == names


def test_utc_functions_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    instant = datetime(2025, 1, 9, 23, 59, 58, 999_000, UTC)

    assert_maps(spark, times.utc_text, {instant: "2025-01-09T23:59:58Z"}, "timestamp")
    assert_maps(spark, times.utc_date, {instant: date(2025, 1, 9)}, "timestamp")


def test_correlation_is_null_when_undefined(spark):
    groups = {
        "falling": [(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (9.0, None)],
        "constant": [(0.1 + 0.2, 1.0), (0.3, 2.0), (0.3, 5.0)],
        "single": [(1.0, 1.0), (None, 2.0)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    grouped = make_df(spark, "name string, x double, y double", rows).groupBy("name")

    correlations = dict(
        collect_sorted_rows(grouped.agg(stats.pearson(F.col("x"), F.col("y"))))
    )

    assert correlations == {
        "falling": pytest.approx(-1),
        "constant": None,
        "single": None,
    }
