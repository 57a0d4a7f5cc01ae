"""Tests for monthly-to-daily allocation, report calendars and reporting periods."""

import pytest

from sparkwrangle import operators as ops
from sparkwrangle.functions.dates import yesterday
from tests.support import assert_results, assert_rows, day

PLAN_SCHEMA = "channel string, budget double, clicks int, note string"
PLAN_ROWS = [
    ("search", 2900.0, 58, "x"),
    (None, 290.0, None, "x"),
    ("same", 29.0, 29, "x"),
    ("same", 29.0, 29, "y"),
    ("diff", 29.0, 0, "x"),
    ("diff", 58.0, 0, "y"),
]


def test_default_calendar(spark):
    calendar = [
        tuple(map(str, row)) for row in ops.ReportSchedule().calendar(spark).collect()
    ]
    assert len(calendar) == 274
    assert calendar[0] == ("2023-06-01", "2023-05-30", "2023-06-01")
    assert calendar[-7:-5] == [
        ("2022-09-07", "2022-09-13", "2022-09-15"),
        ("2022-09-06", "2022-09-06", "2022-09-08"),
    ]
    assert calendar[-1] == ("2022-09-01", "2022-09-06", "2022-09-08")


def test_report_week_is_null_outside_date_range(spark):
    expected = {
        day("2022-08-31"): None,
        day("2023-06-01"): day("2023-06-01"),
        day("2023-06-02"): None,
        None: None,
    }
    assert_results(spark, ops.ReportSchedule().report_week, expected, "date")


def test_cutoff_lag_wraps_across_week_boundary(spark):
    calendar_df = ops.ReportSchedule(
        "MONDAY", 2, day("2024-03-01"), day("2024-03-03")
    ).calendar(spark)
    assert_rows(
        calendar_df.drop("calendar_date"), [(day("2024-03-02"), day("2024-03-04"))] * 3
    )


def test_report_week_is_null_when_range_has_no_cutoff(spark):
    calendar_df = ops.ReportSchedule(
        "Monday", 2, day("2024-03-03"), day("2024-03-04")
    ).calendar(spark)
    assert_rows(calendar_df.drop("calendar_date"), [(None, None)] * 2)


@pytest.mark.parametrize(
    "arguments", [{"control_day": "Thu"}, {"start": day("2030-01-01")}]
)
def test_rejects_invalid_schedules(arguments):
    with pytest.raises(ValueError):
        ops.ReportSchedule(**arguments)


def test_periods_on_new_years_day(spark):
    assert_rows(
        ops.report_periods(spark.range(1), day("2024-01-01")).drop("id"),
        [
            (1, day("2023-12-01"), day("2023-12-31")),
            (2, day("2024-01-01"), day("2024-01-01")),
        ],
    )


def test_tag_project_applies_one_project_to_all_rows(spark):
    tagged_df = ops.tag_project(spark.range(1), ("Альфа", "Дом"), day("2024-02-15"))
    assert_rows(tagged_df, [(0, "Альфа", "Дом", day("2024-02-01"), day("2024-02-29"))])
