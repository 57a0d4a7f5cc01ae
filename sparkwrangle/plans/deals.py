"""Jobs for the CRM change log, where each row is a partial update containing only the values it sets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    last,
    last_day,
    lead,
    lit,
    stack,
    trunc,
    when,
)

from sparkwrangle import operators as ops
from sparkwrangle.functions.dates import day_of
from sparkwrangle.operators.periods import DEFAULT_SCHEDULE, ReportSchedule
from sparkwrangle.operators.spreading import with_each_day
from sparkwrangle.plans.outputs import resolve_output_folder
from sparkwrangle.sinks import snapshots
from sparkwrangle.sinks.history import snapshot_history
from sparkwrangle.sinks.tables import publish
from sparkwrangle.sources.tables import read_table

CHANGE_ORDER = ("changed_at", "change_id")
CLOSING_DAYS = (dt.date(2022, 12, 31), dt.date(2023, 3, 31), dt.date(2023, 5, 31))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill stage, phone and amount within each deal, and add the backward-filled ``next_amount``."""
    filled = ops.fill_gaps(
        read_table(spark, data_dir, "crm_deals"),
        CHANGE_ORDER,
        forward=["stage", "phone", "amount"],
        backward={"next_amount": "amount"},
        partition_by=["deal_id"],
    )
    return filled.select(
        "change_id", "deal_id", "stage", "phone", "amount", "next_amount"
    )


def _stage_deltas(changes: DataFrame, schedule: ReportSchedule) -> DataFrame:
    """Return delta rows with ``sign`` 1 at the cut-off where a deal enters a state and -1 where it leaves."""
    state_columns = ("project_id", "stage", "amount")
    cutoff = schedule.cutoff(greatest(day_of("changed_at"), lit(schedule.start)))
    changes_in_range = changes.withColumn("cutoff", cutoff).filter(
        day_of("changed_at") <= col("cutoff")
    )
    # Reduce to one row per deal and week, regardless of the number of changes.
    weekly_changes = ops.last_stated(
        changes_in_range, ["deal_id", "cutoff"], CHANGE_ORDER, state_columns
    )
    deal_window = Window.partitionBy("deal_id").orderBy("cutoff")
    states = weekly_changes.select(
        *(
            last(name, ignorenulls=True).over(deal_window).alias(name)
            for name in state_columns
        ),
        col("cutoff").alias("entered"),
        lead("cutoff").over(deal_window).alias("left"),
    )
    deltas = stack(lit(2), "entered", lit(1), "left", lit(-1)).alias("cutoff", "sign")
    return states.select(*state_columns, deltas).filter(col("cutoff").isNotNull())


def deal_stages_by_report_week(
    spark: SparkSession, data_dir: str, schedule: ReportSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return the deal count and total amount per project and stage at each weekly cut-off.

    Uses running sums of stage deltas to avoid exploding each deal into one row per week.
    """
    sign = col("sign")
    group_keys = ("project_id", "stage")
    net_deltas = (
        _stage_deltas(read_table(spark, data_dir, "crm_deals"), schedule)
        .groupBy(*group_keys, "cutoff")
        .agg(
            F.sum(sign).alias("n_deals"),
            F.sum(when(col("amount").isNotNull(), sign)).alias("n_amounts"),
            F.sum(when(sign > 0, col("amount")).otherwise(-col("amount"))).alias(
                "amount"
            ),
        )
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("cutoff")
    running_totals = net_deltas.select(
        *group_keys,
        "cutoff",
        coalesce(
            date_sub(lead("cutoff").over(cumulative_window), 1), lit(schedule.end)
        ).alias("until"),
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("n_deals", "n_amounts", "amount")
        ),
    ).filter(col("n_deals") > 0)
    return with_each_day(
        running_totals, "week", col("cutoff"), col("until"), step=7
    ).select(
        date_add("week", schedule.lag).alias("report_week"),
        *group_keys,
        "n_deals",
        when(col("n_amounts") > 0, col("amount")).cast("decimal(24,2)").alias("amount"),
    )


def _explode_days_from(days: Sequence[dt.date], start_column: str) -> Column:
    """Explode ``days`` into one row per date on or after the date in ``start_column``."""
    date_array = lit([day.isoformat() for day in days]).cast("array<date>")
    return explode(F.filter(date_array, lambda day: day >= col(start_column)))


def latest_changes(changes: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Return each deal's latest change extracted on or before each ``snapshot_date`` in ``days``."""
    changes_as_of = changes.select(
        _explode_days_from(days, "extracted_on").alias("snapshot_date"),
        "deal_id",
        *CHANGE_ORDER,
        "stage",
        "amount",
    )
    return ops.latest_rows(
        changes_as_of, ["deal_id", "snapshot_date"], CHANGE_ORDER
    ).drop("changed_at")


def deal_states(changes: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Return each deal's last non-null stage, priority and amount extracted by each ``snapshot_date`` in ``days``."""
    changes_as_of = changes.withColumn(
        "snapshot_date", _explode_days_from(days, "extracted_on")
    )
    return ops.last_stated(
        changes_as_of,
        ["deal_id", "snapshot_date"],
        CHANGE_ORDER,
        ["stage", "priority", "amount"],
    )


def publish_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    name: str = "deals",
    key: str = "deal_id",
) -> DataFrame:
    """Publish all snapshots of ``name`` in ``data_dir`` as ``<name>_history``, with validity ranges (SCD Type 2).

    ``key`` is a comma-separated list of primary key columns. The source snapshots are not modified.
    """
    return publish(
        snapshot_history(spark, data_dir, name, key.split(",")),
        f"{out_dir}/{name}_history",
    )


def snapshot_save(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[dt.date] = CLOSING_DAYS,
    priced_only_on: dt.date = dt.date(2023, 3, 31),
) -> DataFrame:
    """Write deal snapshots for ``days``, overwrite ``priced_only_on`` with priced deals, and return all snapshots."""
    snapshot_dir = resolve_output_folder(spark, out_dir, "snapshot_save")
    changes = read_table(spark, data_dir, "crm_deals")
    snapshots.write_snapshots(latest_changes(changes, days), snapshot_dir, "deals")
    priced_deals = latest_changes(changes, [priced_only_on]).filter(
        col("amount").isNotNull()
    )
    snapshots.write_snapshot(
        priced_deals.drop("snapshot_date"), snapshot_dir, "deals", priced_only_on
    )
    return snapshots.read_snapshots(spark, snapshot_dir, "deals").select(
        *priced_deals.columns
    )


def snapshot_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write quarter-end snapshots of deal activity, then restore the latest and earliest snapshots."""
    snapshot_dir = resolve_output_folder(spark, out_dir, "snapshot_restore")
    quarter_end = last_day(add_months(trunc("extracted_on", "quarter"), 2))
    changes = read_table(spark, data_dir, "crm_deals").withColumn(
        "quarter_end", quarter_end
    )
    quarter_ends = [
        row[0] for row in changes.select("quarter_end").distinct().collect()
    ]
    activity = (
        changes.withColumn(
            "snapshot_date", _explode_days_from(quarter_ends, "quarter_end")
        )
        .groupBy("deal_id", "snapshot_date")
        .agg(
            count("*").alias("n_changes"), F.max("changed_at").alias("last_changed_at")
        )
    )
    snapshots.write_snapshots(activity, snapshot_dir, "deal_activity")

    def restore_activity(mode: str) -> DataFrame:
        snapshot = (
            snapshots.read_snapshot(spark, snapshot_dir, "deal_activity", mode)
            if quarter_ends
            else activity
        )
        return snapshot.select(lit(mode).alias("restore_mode"), *activity.columns)

    return restore_activity("max").union(restore_activity("min"))


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: dt.date = dt.date(2023, 2, 28),
    new: dt.date = dt.date(2023, 3, 31),
) -> DataFrame:
    """Return the deals whose stage, priority or amount differs between two extraction dates."""
    return ops.diff_history(
        read_table(spark, data_dir, "crm_deals"),
        ["deal_id"],
        CHANGE_ORDER,
        ["stage", "priority", "amount"],
        in_old=col("extracted_on") <= old,
        in_new=col("extracted_on") <= new,
    )
