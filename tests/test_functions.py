"""Tests for column expressions on hand-picked values. Malformed CSV and JSON is synthetic."""

import csv
import io
import json
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from linernotes.functions import arrays, dates, json_values, numbers, text
from linernotes.functions.names import normalise_name
from linernotes.schemas import ARTIST_RECORD
from tests.awkward import make_record
from tests.compare import assert_rows_equal


def assert_maps(spark, column_fn, cases, data_type="string"):
    """Assert that ``column_fn`` returns the expected value for each (input, expected) pair."""
    input_df = spark.createDataFrame(
        [(value,) for value, _ in cases], f"value {data_type}"
    )
    results = [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]
    assert [(value, result) for (value, _), result in zip(cases, results)] == cases


def test_split_trim_list_strips_only_surrounding_whitespace(spark):
    cases = [
        ("a,  b,a\n", ["a", "b", "a"]),
        (" a b\t,", ["a b", ""]),
        (" ", [""]),
        ("", None),
    ]
    assert_maps(spark, text.split_trim_list, cases)


def test_unwrap_split_list_strips_only_quotes(spark):
    cases = [
        ('"a, b"', ["a", "b"]),
        ("a, b", ["a", "b"]),
        ('"a,  b, "', ["a", " b", ""]),
        ('""', None),
    ]
    assert_maps(spark, text.unwrap_split_list, cases)


def test_join_non_blank_skips_blanks_without_trimming(spark):
    cases = [([" a", None, "\t", "", " "], " a |  "), ([" ", ""], "")]
    assert_maps(
        spark, lambda values: text.join_non_blank(values, " | "), cases, "array<string>"
    )


def test_is_artist_id_rejects_trailing_newline(spark):
    cases = [
        ("a" * 22, True),
        ("a" * 22 + "\n", False),
        ("é" * 22, False),
        ("a" * 21, False),
    ]
    assert_maps(spark, text.is_artist_id, cases)


def test_chunk_array_keeps_partial_chunk_and_adds_no_empty_chunk(spark):
    cases = [([1, 2, 3], [[1, 2], [3]]), ([1, 2], [[1, 2]]), ([], None)]
    assert_maps(
        spark, lambda values: arrays.chunk_array(values, 2), cases, "array<int>"
    )


def test_floor_div_is_exact_at_int64_bounds(spark):
    cases = [(n, n // 60) for n in (0, 59, 60, -1, -60, -61, 2**63 - 1, -(2**63))]
    assert_maps(spark, lambda n: numbers.floor_div(n, 60), cases, "long")


def test_year_extraction_ignores_calendar_validity_and_time_zone(spark):
    cases = [
        ("1990-01-01T00:00:00Z", 1990),
        ("-0500-01-01T00:00:00Z", -500),
        ("1685-13-41T00:00:00Z", 1685),
        ("1950", None),
        ("t123", None),
    ]
    assert_maps(spark, dates.year_of_datetime, cases)


def test_age_is_year_difference_and_null_for_unparseable_death_date(spark):
    born = "1950-12-31T00:00:00Z"
    died = "1980-01-01T00:00:00Z"
    cases = [
        ([born, died], 30),
        ([born, None], 71),
        ([None, died], None),
        ([born, "t123"], None),
    ]
    assert_maps(
        spark, lambda d: dates.age_in_years(d[0], d[1], 2021), cases, "array<string>"
    )
    current_year_cases = [([born, None], datetime.now(UTC).year - 1950)]
    assert_maps(
        spark,
        lambda d: dates.age_in_years(d[0], d[1]),
        current_year_cases,
        "array<string>",
    )


def test_weeks_start_on_monday_in_utc(spark):
    cases = [
        (datetime(2021, 1, 11, tzinfo=UTC), date(2021, 1, 11)),
        (datetime(2021, 1, 10, 23, 59, tzinfo=UTC), date(2021, 1, 4)),
        (datetime(1969, 12, 28, 23, tzinfo=UTC), date(1969, 12, 22)),
    ]
    assert_maps(
        spark, lambda ts: dates.week_start(dates.utc_day(ts)), cases, "timestamp"
    )


def test_normalises_name_case_accents_ligatures_and_whitespace(spark):
    cases = [
        (" Zoë  MARLOWE ", "zoe marlowe"),
        ("ﬁn", "fin"),
        ("Łódź", "łodz"),
        (None, None),
    ]
    assert_maps(spark, normalise_name, cases)


def test_parses_only_single_complete_json_object(spark):
    valid = ["{}", ' {"a": [1]}\n']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    input_df = spark.createDataFrame(
        [(value,) for value in valid + invalid], "text string"
    )
    parsed = json_values.with_json_object(input_df, "text", "json").filter(
        "json IS NOT NULL"
    )
    assert_rows_equal(parsed.select("text"), [(value,) for value in valid])


def test_schema_regex_matches_only_valid_records(spark):
    valid_json = json.dumps(
        make_record("a", 'é "quoted" \\ \n', 5, genres=["x", None], images=[None])
    )
    cases = [
        (valid_json, True),
        (valid_json.replace('"total": 5', '"total": "5"'), False),
        (valid_json.replace('"total": 5', '"total": 05'), False),
        (valid_json.replace('"total": 5', '"total": 5.0'), False),
        (valid_json.replace("\\n", "\n"), False),
        (valid_json.replace("\\n", "\\x"), False),
        (valid_json.replace("null]", "null,]"), False),
    ]
    pattern = rf"\A{json_values.build_schema_regex(ARTIST_RECORD)}\z"
    assert_maps(spark, lambda value: value.rlike(pattern), cases)
