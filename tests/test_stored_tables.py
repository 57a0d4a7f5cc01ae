"""Tests for snapshot schema evolution and history, reconciliation, time ranges and interrupted table swaps."""

import contextlib
import datetime as dt
import itertools
import random
import re
from pathlib import Path

import pytest
from sparkwrangle.operators.widening import union_versions
from tests.support import assert_rows, day, frame, moment

DAYS = [day(f"2023-0{month}-01") for month in range(1, 7)]


class SimulatedCrash(BaseException):
    """Simulates an application crash."""


def test_union_versions_widens_to_double_only_when_lossless(spark):
    old_df = frame(
        spark,
        "few long, many array<long>, keyed map<int,int>, at date",
        [(3, [2**53 + 1], {1: 2}, DAYS[0])],
    )
    schema = (
        "few double, many array<double>, keyed map<string,double>, at timestamp_ntz"
    )
    new_df = frame(
        spark, schema, [(0.5, [0.5], {"k": 0.5}, moment("2023-01-01 10:00:00.5"))]
    )
    expected = [(3.0, [str(2**53 + 1)], [("1", 2.0)], moment("2023-01-01"))]
    assert_rows(
        union_versions([old_df, new_df]),
        [*expected, (0.5, ["0.5"], [("k", 0.5)], moment("2023-01-01 10:00:00.5"))],
    )


def create_calls_df(spark, rows):
    timestamped_rows = [
        (row_id, day_of_month and moment(f"2023-01-0{day_of_month} 10:00"), tags)
        for row_id, day_of_month, tags in rows
    ]
    return frame(
        spark, "row int, at timestamp_ntz, tags array<string>", timestamped_rows
    )


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


SOURCE_ROWS = [
    (1, 1, ["a"]),
    (1, 1, ["a"]),
    (2, 2, []),
    (3, 3, ["a", "b"]),
    (4, 4, None),
    (5, 5, [None]),
    (6, None, None),
]
MISMATCHED_ROWS = [
    *SOURCE_ROWS[:2],
    (2, 2, None),
    (3, 3, ["b", "a"]),
    *[(4, 4, None)] * 3,
    (7, 6, None),
    (6, None, [""]),
]


TIMESTAMPS = [moment("2022-12-30") + dt.timedelta(hours=5 * n) for n in range(24)]
