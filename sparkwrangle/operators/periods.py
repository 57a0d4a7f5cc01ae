"""Reporting calendars, reporting periods and gaps in daily time series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    inline,
    isnull,
    last_day,
    lit,
    struct,
    when,
)

from sparkwrangle.functions import dates
from sparkwrangle.functions.columns import named
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.rows import check_choice, repartition_evenly
from sparkwrangle.operators.spreading import with_each_day


@dataclass(frozen=True)
class ReportSchedule:
    """Weekly reports on ``control_day`` with a data cutoff ``lag`` days earlier, over an inclusive date range."""

    control_day: str = "Thursday"
    lag: int = 2
    start: dt.date = dt.date(2022, 9, 1)
    end: dt.date = dt.date(2023, 6, 1)

    def __post_init__(self) -> None:
        check_choice("control_day", self.control_day.lower(), dates.WEEKDAYS)
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    def covers(self, day: Column) -> Column:
        return day.between(self.start, self.end)

    def cutoff(self, day: Column) -> Column:
        weekday = lit(dates.WEEKDAYS.index(self.control_day.lower()))
        return dates.weekly_cutoff(
            day, weekday, lit(self.lag), lit(self.start), lit(self.end)
        )

    def report_week(self, day: Column) -> Column:
        """Return the date of the report covering ``day``, or null outside the range. Requires no calendar join."""
        return date_add(self.cutoff(day), self.lag)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return ``calendar_date, cutoff_date, report_week`` for every date in the range, in descending order."""
        day = date_sub(lit(self.end), col("id").cast("int"))
        return spark.range((self.end - self.start).days + 1).select(
            day.alias("calendar_date"),
            self.cutoff(day).alias("cutoff_date"),
            self.report_week(day).alias("report_week"),
        )


DEFAULT_SCHEDULE = ReportSchedule()
_SCHEDULE = "_schedule"


def _validate_schedules(schedules: DataFrame, defaults: ReportSchedule) -> DataFrame:
    filled_df = schedules.withColumns(
        {
            "control_lag": coalesce("control_lag", lit(defaults.lag)),
            "start_date": coalesce("start_date", lit(defaults.start)),
            "end_date": coalesce("end_date", lit(defaults.end)),
            "_weekday": dates.weekday_number("control_day"),
        }
    )
    return filled_df.withColumn(
        "reason",
        when(col("_weekday").isNull(), "control day is no English weekday name").when(
            col("start_date") > col("end_date"), "range starts after its end"
        ),
    )


def _select_valid_schedules(
    schedules: DataFrame, keys: Sequence[str], defaults: ReportSchedule
) -> DataFrame:
    valid_df = _validate_schedules(schedules, defaults).filter(isnull("reason"))
    schedule = struct("_weekday", "control_lag", "start_date", "end_date")
    return valid_df.select(*map(named, keys), schedule.alias(_SCHEDULE))


def _with_report_week(df: DataFrame, day: Column) -> DataFrame:
    """Replace each row's schedule struct with the ``cutoff_date`` and ``report_week`` it defines for ``day``."""
    weekday, lag, start, end = (
        col(_SCHEDULE)[name] for name in df.schema[_SCHEDULE].dataType.names
    )
    with_cutoff_df = df.withColumn(
        "cutoff_date", dates.weekly_cutoff(day, weekday, lag, start, end)
    )
    return with_cutoff_df.withColumn("report_week", date_add("cutoff_date", lag)).drop(
        _SCHEDULE
    )


def report_calendar(
    schedules: DataFrame,
    keys: Sequence[str],
    defaults: ReportSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Build one calendar per row of ``control_day, control_lag, start_date, end_date``; the last three may be null.

    Returns the keys and ``calendar_date, cutoff_date, report_week``. See ``weekly_cutoff`` for the cutoff rule, and
    ``rejected_schedules`` for the invalid rows that are skipped.
    """
    valid_df = repartition_evenly(_select_valid_schedules(schedules, keys, defaults))
    schedule = col(_SCHEDULE)
    daily_df = with_each_day(
        valid_df, "calendar_date", schedule["start_date"], schedule["end_date"]
    )
    return _with_report_week(daily_df, col("calendar_date"))


def with_report_week(
    df: DataFrame,
    schedules: DataFrame,
    keys: Sequence[str],
    date_column: str,
    defaults: ReportSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Add ``cutoff_date`` and ``report_week`` from each key's schedule; both are null for dates it doesn't cover.

    This looks up one schedule per key. A join with ``report_calendar`` would transfer hundreds of rows per key.
    """
    return _with_report_week(
        join_lookup(df, _select_valid_schedules(schedules, keys, defaults), keys),
        dates.day_of(named(date_column)),
    )


def rejected_schedules(
    schedules: DataFrame, defaults: ReportSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return the invalid rows that ``report_calendar`` skips, each with a ``reason``."""
    return (
        _validate_schedules(schedules, defaults)
        .filter(col("reason").isNotNull())
        .drop("_weekday")
    )


def _day(value: str | dt.date | None) -> Column:
    return (
        dates.day_of(named(value))
        if isinstance(value, str)
        else lit(value or dates.yesterday())
    )


def report_periods(df: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Explode each row into period 1 (previous month) and period 2 (month to date), relative to ``as_of``.

    ``as_of`` is a date column name or a date, and defaults to yesterday. Adds ``period_no, period_start, period_end``.
    """
    return df.select("*", inline(dates.reporting_periods(_day(as_of))))


def tag_project(
    df: DataFrame,
    projects: DataFrame | tuple[str, str],
    day: str | dt.date | None = None,
    *,
    on: str = "project_id",
) -> DataFrame:
    """Add ``client``, ``object_name``, and the first and last day of the month as ``period_start, period_end``.

    ``projects`` is a project lookup table, or a single ``(client, object_name)`` pair for all rows.
    ``day`` is a date column name or a date, and defaults to yesterday.
    """
    if isinstance(projects, DataFrame):
        tagged_df = join_lookup(
            df, projects.select(named(on), "client", "object_name"), [on]
        )
    else:
        tagged_df = df.withColumns(
            {"client": lit(projects[0]), "object_name": lit(projects[1])}
        )
    return tagged_df.withColumns(
        {
            "period_start": dates.month_start(_day(day)),
            "period_end": last_day(_day(day)),
        }
    )


def missing_day_ranges(
    df: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Return the missing date ranges between each key's first and last date as ``gap_start, gap_end, n_days``."""
    # After deduplication, a key has at most one row per calendar day, so window partitions stay small.
    distinct_dates = (
        df.filter(named(date_column).isNotNull())
        .select(*map(named, keys), named(date_column).alias("_day"))
        .distinct()
    )
    previous_date = F.lag("_day").over(
        Window.partitionBy(*map(named, keys)).orderBy("_day")
    )
    return (
        distinct_dates.withColumn("_previous", previous_date)
        .select(
            *map(named, keys),
            date_add("_previous", 1).alias("gap_start"),
            date_sub("_day", 1).alias("gap_end"),
            (datediff("_day", "_previous") - 1).alias("n_days"),
        )
        .filter(col("n_days") > 0)
    )
