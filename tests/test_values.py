"""Tests for number, date, phone, regex and key=value column functions. Phone numbers are synthetic."""

import random

import pytest
from pyspark.sql.functions import map_from_entries
from pyspark.sql.types import DoubleType

from sparkwrangle import functions as fn
from tests.support import assert_results, day, evaluate_column_function, moment


def test_parse_int_strips_only_non_ascii_characters(spark):
    cases = {
        "1\xa0234": 1234,
        "1 234": None,
        "-2.7": -2,
        "−3": -3,
        "1.2e+03": 1200,
        " 5\xa0шт ": 5,
        "12d": None,
    }
    boundary_cases = {
        "2147483647.9": 2147483647,
        "-2147483647.9": -2147483647,
        "-2147483648": None,
        "3000000000": None,
    }
    assert_results(
        spark, fn.parse_int, {**cases, **boundary_cases, "": None, None: None}
    )


def test_parse_rounded_int_rounds_half_to_even(spark):
    cases = {
        "1 234,56": 1235,
        "2,5": 2,
        "3,5": 4,
        "-0,5": 0,
        "1,234": 1,
        "1\xa0200 ₽": 1200,
        "−7,2": -7,
    }
    invalid = dict.fromkeys(
        ["1,234.5", "NaN", "$5", "5 руб. 10 коп.", "2147483647,5", "", None]
    )
    assert_results(spark, fn.parse_rounded_int, {**cases, **invalid})


def test_parse_rounded_int_can_reject_non_ascii_text(spark):
    expected = {"1 234,5": 1234, "1\xa0234": None, "−1": None}
    assert_results(
        spark, lambda text: fn.parse_rounded_int(text, drop_non_ascii=False), expected
    )


def test_parse_number_is_stricter_than_a_cast(spark):
    invalid = dict.fromkeys(
        [
            "12d",
            "12f",
            "0x1p3",
            "NaN",
            "Infinity",
            "1e999",
            "-1e999",
            "1,5",
            ".",
            "1e",
            "١",
        ]
    )
    assert_results(
        spark,
        fn.parse_number,
        {" 1.5\n": 1.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01, **invalid},
    )


def test_parse_date_accepts_dashes_or_slashes_and_ignores_trailing_text(spark):
    valid = dict.fromkeys(
        ["2024-02-03", "2024/2/3", "2024-2-03T10:00+03:00", "2024-02-03x"],
        day("2024-02-03"),
    )
    invalid = dict.fromkeys(
        [
            "2024-02-30",
            "2023-02-29",
            "2024-02/03",
            "2024-02",
            "2024",
            " 2024-02-03",
            "0000-01-01",
        ]
    )
    assert_results(spark, fn.parse_date, {**valid, **invalid})


def test_epoch_day_key(spark):
    expected = {moment("2024-03-15 23:59"): "19797", moment("1969-12-31 12:00"): "-1"}
    assert_results(spark, fn.epoch_day_key, expected, "timestamp_ntz")


def test_casts_from_numbers(spark):
    double = DoubleType()
    assert_results(
        spark,
        lambda x: fn.to_text(x, double),
        {3.0: "3", 1e5: "100000", 2.5: "2.5", None: None},
        "double",
    )
    assert_results(
        spark,
        lambda x: fn.to_boolean(x, double),
        {0.0: False, -2.0: True, float("nan"): None},
        "double",
    )
    assert_results(
        spark,
        lambda x: fn.to_date(x, double),
        {19797.5: day("2024-03-15"), float("nan"): None},
        "double",
    )
    assert_results(
        spark,
        lambda x: fn.to_integer(x, double),
        {2.7: 2, float("inf"): None, float("nan"): None},
        "double",
    )


def test_count_matches(spark):
    assert_results(
        spark,
        lambda text: fn.count_matches(text, "."),
        {"a.b.c": 5, "a\n🏠": 3, "": 0, None: 0},
    )
    assert_results(
        spark, lambda text: fn.count_matches(text, "aa"), {"aaaaa": 2, "AA": 0}
    )


def test_query_value_matches_reference_implementation(spark):
    rng = random.Random(1)
    urls = [
        "".join(
            rng.choices(
                ["k", "k", "k=", "&k", "&k=", "&", "=", "x", "?", "?", "#"], k=9
            )
        )
        for _ in range(3000)
    ]

    def get_expected_value(url):
        tokens = [
            token.partition("=")
            for token in url.partition("#")[0].partition("?")[2].split("&")
        ]
        return {
            key: value if separator else None for key, separator, value in tokens
        }.get("k")

    assert evaluate_column_function(
        spark, lambda url: fn.query_value(fn.url_query(url), "k"), urls
    ) == list(map(get_expected_value, urls))


def test_token_entries_keeps_last_value_per_key_in_large_input(spark):
    tokens = [f"key{i % 20_000}={i}" for i in range(60_000)]
    (entries,) = evaluate_column_function(
        spark,
        lambda tokens_col: map_from_entries(fn.token_entries(tokens_col)),
        [tokens],
        "array<string>",
    )
    assert dict(entries) == dict(token.split("=") for token in tokens)
