"""Predict the daily distribution of a monthly total from the weekly seasonality of historical amounts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    floor,
    greatest,
    last_day,
    lit,
    posexplode,
    try_divide,
    var_samp,
    weekday,
    when,
)

from sparkwrangle.functions.columns import named
from sparkwrangle.functions.dates import weekday_on_or_after
from sparkwrangle.operators.spreading import with_each_day

MIN_HISTORY_DAYS = 14


def weekday_factors(
    history: DataFrame, by: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Compute a seasonal ``factor`` per group and ``weekday`` (0 is Monday): positive amounts relative to the average.

    Applies James-Stein style shrinkage, reducing the differences between weekdays by the fraction of their variance
    attributable to noise. Groups with few rows or no weekly seasonality therefore get factors close to 1.
    """
    group_cols = [named(name) for name in by]
    value = named(amount_col).cast("double")
    grouped = history.filter(value > 0).groupBy(*group_cols)
    weekday_totals = grouped.agg(
        array(
            *(
                F.sum(when(weekday(named(date_col)) == i, value).otherwise(0))
                for i in range(7)
            )
        ).alias("sums"),
        (7 * F.sum(value**2) / F.sum(value) ** 2).alias("chance_variance"),
        F.min(named(date_col)).alias("first"),
        F.max(named(date_col)).alias("last"),
    ).select("*", posexplode("sums").alias("weekday", "total"))

    window = Window.partitionBy(*group_cols)
    occurrences = (
        floor(datediff("last", weekday_on_or_after(col("first"), col("weekday"))) / 7)
        + 1
    )
    rate = when(
        datediff("last", "first") + 1 >= MIN_HISTORY_DAYS, col("total") / occurrences
    ).otherwise(1.0)
    raw_factors = weekday_totals.withColumn("observed", rate / avg(rate).over(window))
    signal_weight = greatest(
        1 - try_divide("chance_variance", var_samp("observed").over(window)), lit(0.0)
    )
    return raw_factors.select(
        *group_cols,
        "weekday",
        (1 + signal_weight * (col("observed") - 1)).alias("factor"),
    )


def predict_day_shares(
    history: DataFrame,
    by: Sequence[str],
    date_col: str,
    amount_col: str,
    month: dt.date,
) -> DataFrame:
    """Predict ``day_share`` per ``day`` of the month for each group with positive amounts. Shares sum to 1 per group."""
    group_cols = [named(name) for name in by]
    month_start = lit(month.replace(day=1))
    factors = weekday_factors(history, by, date_col, amount_col)
    days = with_each_day(
        factors,
        "day",
        weekday_on_or_after(month_start, col("weekday")),
        last_day(month_start),
        step=7,
    )
    share = col("factor") / F.sum("factor").over(Window.partitionBy(*group_cols))
    return days.select(*group_cols, "day", share.alias("day_share"))
