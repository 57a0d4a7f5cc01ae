"""Date parsing and helpers for months, reporting periods and report weeks. All are time zone independent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    date_add,
    date_sub,
    dayofmonth,
    last_day,
    least,
    lit,
    lower,
    nullif,
    pmod,
    regexp_substr,
    replace,
    struct,
    trunc,
    unix_date,
    when,
)

from sparkwrangle.functions.columns import ColumnOrName, as_column

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def yesterday() -> dt.date:
    """Return the last complete day, the default reporting date for scheduled jobs."""
    return dt.date.today() - dt.timedelta(days=1)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a leading ``yyyy-M-d`` or ``yyyy/M/d`` date, ignoring trailing text; return null if missing or invalid."""
    date_prefix = regexp_substr(
        text, lit(r"\A(?!0000)[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}")
    )
    return replace(date_prefix, lit("/"), lit("-")).try_cast("date")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a string that is exactly a valid ``yyyy-MM-dd`` date; return null otherwise."""
    return regexp_substr(text, lit(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")).try_cast(
        "date"
    )


def day_of(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def start_of_day(day: dt.date) -> Column:
    """Return the start of a day as ``timestamp_ntz``, so comparisons with it are pushed down to the Parquet scan."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def month_start(moment: ColumnOrName) -> Column:
    return trunc(day_of(moment), "month")


def month_length(moment: ColumnOrName) -> Column:
    return dayofmonth(last_day(day_of(moment)))


def epoch_day_key(moment: ColumnOrName) -> Column:
    """Return the number of days since 1970-01-01 as a string, e.g. ``19797`` for 2024-03-15."""
    return unix_date(day_of(moment)).cast("string")


def weekday_number(name: ColumnOrName) -> Column:
    """Map a full English weekday name (case-insensitive) to 0 (Monday) through 6 (Sunday); return null otherwise."""
    position = array_position(lit(list(WEEKDAYS)), lower(name))
    return (nullif(position, lit(0)) - 1).cast("int")


def weekday_on_or_after(day: Column, weekday: Column) -> Column:
    return date_add(day, pmod(weekday - F.weekday(day), lit(7)))


def weekday_on_or_before(day: Column, weekday: Column) -> Column:
    return date_sub(day, pmod(F.weekday(day) - weekday, lit(7)))


def weekly_cutoff(
    day: Column, report_weekday: Column, lag_days: Column, start: Column, end: Column
) -> Column:
    """Return the weekly cutoff date that ``day`` is reported under, within the range ``start`` to ``end``.

    Cutoffs fall ``lag_days`` days before the report weekday. Each day maps to the first cutoff on or after it, capped
    at the last cutoff in the range. Return null if the day is outside the range or the range contains no cutoff.
    """
    weekday = report_weekday - pmod(lag_days, lit(7))
    last_cutoff = weekday_on_or_before(end, weekday)
    return when(
        day.between(start, end) & (last_cutoff >= start),
        least(weekday_on_or_after(day, weekday), last_cutoff),
    )


def reporting_periods(as_of: Column) -> Column:
    """Return the previous full month and the month to date as two ``period_no, period_start, period_end`` structs."""
    first_of_month = trunc(as_of, "month")
    bounds = [
        (add_months(first_of_month, -1), date_sub(first_of_month, 1)),
        (first_of_month, as_of),
    ]
    return array(
        *(
            struct(
                lit(period_no).alias("period_no"),
                start.alias("period_start"),
                end.alias("period_end"),
            )
            for period_no, (start, end) in enumerate(bounds, start=1)
        )
    )
