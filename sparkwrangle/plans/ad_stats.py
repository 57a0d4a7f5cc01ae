"""Clean, deduplicate and upsert daily ad platform statistics, including later restatements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    equal_null,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from sparkwrangle import functions as fn
from sparkwrangle import operators as ops
from sparkwrangle.functions.dates import day_of, start_of_day, yesterday
from sparkwrangle.operators.rows import with_column_no_pushdown
from sparkwrangle.plans.outputs import resolve_output_folder, write_findings
from sparkwrangle.session import run_concurrently
from sparkwrangle.sinks.tables import append_new_rows, by_month, publish
from sparkwrangle.sinks.versioned import VersionedTable, month_partition
from sparkwrangle.sources.tables import read_table, read_table_as_stored

EXPORT_COLUMNS = (
    "row_id",
    "project_id",
    "campaign_id",
    "campaign",
    "source_medium",
    "device",
    "stat_date",
    "impressions",
    "ad_clicks",
    "spend",
    "avg_position",
    "is_active",
    "loaded_at",
)
# Business key: a platform reports one record per key, and may restate it later.
STAT_KEY = ("campaign_id", "stat_day", "project_id", "device")
ARRIVAL_ORDER = ("loaded_at", "row_id")


def dated_stats(stats: DataFrame) -> DataFrame:
    """Keep rows with a campaign id and a parseable date, and add ``stat_day``. Summary rows have neither."""
    with_day = with_column_no_pushdown(
        stats.filter(col("campaign_id").isNotNull()),
        "stat_day",
        fn.parse_date("stat_date"),
    )
    return with_day.filter(col("stat_day").isNotNull())


def get_invalid_stats(stats: DataFrame) -> DataFrame:
    """Return the rows that ``dated_stats`` filters out, each with a rejection ``reason``."""
    no_campaign = col("campaign_id").isNull()
    no_date = fn.parse_date("stat_date").isNull()
    reason = when(no_campaign, "no campaign").otherwise("no readable date")
    return stats.filter(no_campaign | no_date).withColumn("reason", reason)


def stat_versions(stats: DataFrame, *extra_columns: str) -> DataFrame:
    """Return all versions of each daily record: key, arrival order, ``spend`` in roubles and ``extra_columns``."""
    spend = fn.parse_rounded_int("spend").alias("spend")
    return dated_stats(stats).select(
        "project_id",
        "campaign_id",
        "device",
        "stat_day",
        "row_id",
        "loaded_at",
        spend,
        *extra_columns,
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    return ops.latest_rows(versions, STAT_KEY, ARRIVAL_ORDER)


def current_stats(stats: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate ``stat_versions`` to the latest version per key. All spend reports are built on this."""
    return latest_versions(stat_versions(stats, *extra_columns))


def stats_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the statistics table, partitioned by month so that a late batch rewrites only the affected partitions."""
    return VersionedTable(spark, f"{out_dir}/stats", month_partition(col("stat_day")))


def merge_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge stored and incoming rows, keeping the latest version per key.

    A redelivered row overwrites its stored copy, since it may have been corrected.
    """
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        arrived.withColumn("is_new", lit(True))
    )
    return ops.latest_rows(combined, STAT_KEY, (*ARRIVAL_ORDER, "is_new")).drop(
        "is_new"
    )


def upsert_stats(batch: DataFrame, out_dir: str) -> None:
    """Upsert valid rows into ``stats`` and append invalid ones to ``quarantine``. Idempotent and order-independent."""
    spark = batch.sparkSession
    run_concurrently(
        spark,
        lambda: stats_table(spark, out_dir).update(
            stat_versions(batch), merge_versions
        ),
        lambda: append_new_rows(
            get_invalid_stats(batch),
            f"{out_dir}/quarantine",
            ["row_id"],
            by_month("loaded_at"),
        ),
    )


def ad_stats_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the all-string export into the ``typed`` table, and write summary and undated rows to ``quarantine``."""
    output_path = resolve_output_folder(spark, out_dir, "ad_stats_repair")
    export = ops.conform_columns(
        read_table_as_stored(spark, data_dir, "ad_stats"), EXPORT_COLUMNS
    )
    typed = dated_stats(export).select(
        "row_id",
        "project_id",
        "campaign_id",
        "source_medium",
        "device",
        "stat_day",
        fn.parse_int("impressions").alias("impressions"),
        fn.parse_int("ad_clicks").alias("ad_clicks"),
        fn.parse_rounded_int("spend").alias("spend"),
        fn.parse_boolean("is_active").alias("is_active"),
    )
    published, _ = run_concurrently(
        spark,
        lambda: publish(typed, f"{output_path}/typed"),
        lambda: write_findings(get_invalid_stats(export), f"{output_path}/quarantine"),
    )
    return published


def ad_stats_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_from: dt.date = dt.date(2022, 12, 1),
    backfill_until: dt.date = dt.date(2023, 3, 1),
) -> DataFrame:
    """Build the current statistics table by upserting three batches, loading the middle one last as a backfill."""
    output_path = resolve_output_folder(spark, out_dir, "ad_stats_upsert")
    stats = read_table(spark, data_dir, "ad_stats")
    before_backfill = col("loaded_at") < start_of_day(backfill_from)
    after_backfill = col("loaded_at") >= start_of_day(backfill_until)
    for batch_filter in (
        before_backfill,
        after_backfill,
        ~before_backfill & ~after_backfill,
    ):
        upsert_stats(stats.filter(batch_filter), output_path)
    return stats_table(spark, output_path).read()


def reload_recent_periods(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Overwrite the stored rows from the start of the previous month through ``as_of`` (default: yesterday).

    This is the job to schedule: ``sparkwrangle reload_recent_periods data_dir=... out_dir=... as_of=2023-03-15``.
    It rewrites two monthly partitions in one atomic commit, so it is safe to interrupt or rerun.
    """
    end_date = as_of or yesterday()
    start_date = (end_date.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    in_reload_window = col("stat_day").between(start_date, end_date)
    reloaded = latest_versions(
        stat_versions(read_table(spark, data_dir, "ad_stats")).filter(in_reload_window)
    )
    table = stats_table(spark, out_dir)
    table.update(
        reloaded,
        lambda stored, incoming: stored.filter(~in_reload_window).unionByName(incoming),
        partitions=[int(f"{day:%Y%m}") for day in (start_date, end_date)],
    )
    return table.read().select(
        "row_id", "project_id", "campaign_id", "device", "stat_day", "spend"
    )


def rolling_period_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: dt.date = dt.date(2023, 3, 15),
    history_until: dt.date = dt.date(2023, 3, 1),
) -> DataFrame:
    """Initialize the table, if missing, with rows loaded before ``history_until``, then run ``reload_recent_periods``."""
    output_path = resolve_output_folder(spark, out_dir, "rolling_period_reload")
    table = stats_table(spark, output_path)
    if not table.exists():
        history = read_table(spark, data_dir, "ad_stats").filter(
            col("loaded_at") < start_of_day(history_until)
        )
        table.update(stat_versions(history), DataFrame.unionByName)
    return reload_recent_periods(spark, data_dir, output_path, as_of)


def missing_stat_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each campaign's statistics, so that they can be backfilled."""
    return ops.missing_day_ranges(
        dated_stats(read_table(spark, data_dir, "ad_stats")),
        ["campaign_id"],
        "stat_day",
    )


def restatement_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record counts and absolute spend change by the delay in days from ``stat_day`` to the final version.

    Use this to size the lookback window of a scheduled reload. A record counts as restated if spend differs between
    its first and last versions.
    """
    arrival_order = struct(*ARRIVAL_ORDER)
    version_summary = (
        stat_versions(read_table(spark, data_dir, "ad_stats"))
        .groupBy(*STAT_KEY)
        .agg(
            F.max("loaded_at").alias("final_at"),
            min_by("spend", arrival_order).alias("first_spend"),
            max_by("spend", arrival_order).alias("last_spend"),
        )
    )
    spend_change = F.abs(
        zeroifnull("last_spend").cast("long") - zeroifnull("first_spend")
    )
    return version_summary.groupBy(
        datediff(day_of("final_at"), "stat_day").alias("delay_days")
    ).agg(
        count("*").alias("n_figures"),
        count_if(~equal_null("first_spend", "last_spend")).alias("n_restated"),
        F.sum(spend_change).alias("spend_moved"),
    )
