"""Track each project's monthly spend against its budget as ad stats arrive and are restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from sparkwrangle.functions.dates import month_start
from sparkwrangle.plans.ad_stats import (
    ARRIVAL_ORDER,
    STAT_KEY,
    latest_versions,
    stat_versions,
)
from sparkwrangle.plans.budgets import monthly_budgets
from sparkwrangle.plans.spend import spent_share
from sparkwrangle.sinks.tables import publish
from sparkwrangle.sinks.versioned import AccumulatingTable, month_partition
from sparkwrangle.streaming.batches import start_foreach_batch

_MONTH_KEYS = ["project_id", "spend_month"]
# Stored stats are sorted by day and campaign hash bucket, so each batch's scan can skip most unrelated data.
_NUM_BUCKETS = 1_024


def _aggregate_monthly_spend(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_MONTH_KEYS).agg(
        F.sum("spend").alias("spend"), F.max("last_day").alias("last_day")
    )


def _get_burn_table(spark: SparkSession, out_dir: str) -> AccumulatingTable:
    return AccumulatingTable(spark, f"{out_dir}/burn", _aggregate_monthly_spend)


def _nearby_figures(figures: AccumulatingTable, arrived: DataFrame) -> DataFrame:
    """Read stored stats for the incoming days and buckets. Other days are pruned regardless of campaign count."""
    filter_cols = month_partition(col("stat_day")), unix_date("stat_day"), col("bucket")
    months, days, buckets = arrived.agg(*map(collect_set, filter_cols)).first()
    if not days or not figures.exists():
        return arrived.limit(0)
    day_filter = expr(
        f"stat_day IN ({', '.join(f'date_from_unix_date({day})' for day in days)})"
    )
    return figures.deltas(months).filter(
        day_filter & expr(f"bucket IN ({', '.join(map(str, buckets))})")
    )


def _get_previous_versions(figures: AccumulatingTable, arrived: DataFrame) -> DataFrame:
    """Return the versions that earlier batches stored for the incoming stat keys."""
    stored_df = _nearby_figures(figures, arrived)
    return stored_df.join(
        arrived,
        [stored_df[name].eqNullSafe(arrived[name]) for name in STAT_KEY],
        "left_semi",
    )


def _compute_spend_deltas(previous_df: DataFrame, arrived: DataFrame) -> DataFrame:
    """Compute the change in monthly ``spend`` for each incoming stat key. Stale versions produce a zero delta."""
    versions_df = previous_df.withColumn("is_earlier", lit(True)).unionByName(
        arrived, allowMissingColumns=True
    )
    order_key = struct(*ARRIVAL_ORDER)
    latest_spend = max_by("spend", order_key)
    previous_spend = max_by("spend", when(col("is_earlier"), order_key))
    deltas_df = versions_df.groupBy(*STAT_KEY).agg(
        (zeroifnull(latest_spend).cast("long") - zeroifnull(previous_spend)).alias(
            "spend"
        )
    )
    return deltas_df.select(
        "project_id", month_start("stat_day"), "spend", "stat_day"
    ).toDF(*_MONTH_KEYS, "spend", "last_day")


def follow_budget_burn(
    stats: DataFrame, plans: DataFrame, out_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly spend totals in ``burn`` from a stream of ad stats, and snapshot ``budgets`` at startup.

    A restatement replaces the previous value, so each batch adds only its delta against the stored ``figures`` to the
    totals and is then appended to ``figures``. Write volume scales with the batch size, not the full history.
    """
    spark = stats.sparkSession
    layout = {
        "partition": month_partition(col("stat_day")),
        "sort_by": ["stat_day", "bucket"],
    }
    figures = AccumulatingTable(spark, f"{out_dir}/figures", latest_versions, **layout)
    publish(
        monthly_budgets(plans, "project_id").withColumnRenamed("month", "spend_month"),
        f"{out_dir}/budgets",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the totals first: the deltas must be computed before this batch is added to ``figures``.
        _get_burn_table(spark, out_dir).add(
            _compute_spend_deltas(_get_previous_versions(figures, batch_df), batch_df),
            batch_id=batch_id,
        )
        figures.add(batch_df, batch_id=batch_id)

    bucket = pmod(xxhash64("campaign_id"), lit(_NUM_BUCKETS)).cast("int")
    return start_foreach_batch(
        stat_versions(stats).withColumn("bucket", bucket), write_batch, out_dir, every
    )


def read_budget_burn(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return ``spend, last_day, budget, spent_share`` for each project and month that has stats."""
    burn_df = (
        _get_burn_table(spark, out_dir)
        .read()
        .join(spark.read.parquet(f"{out_dir}/budgets"), _MONTH_KEYS, "left")
    )
    return burn_df.withColumn("spent_share", spent_share("spend", "budget"))
