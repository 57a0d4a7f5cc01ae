"""Call totals per project and report week, including calls that arrived late, after the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from sparkwrangle.functions.dates import day_of
from sparkwrangle.functions.numbers import total
from sparkwrangle.operators.periods import DEFAULT_SCHEDULE, ReportSchedule
from sparkwrangle.session import changed_settings
from sparkwrangle.sinks.versioned import AccumulatingTable
from sparkwrangle.streaming.batches import deduplicate_stream, start_foreach_batch

_WEEK_KEYS = ("project_id", "report_week")
_METRIC_COLUMNS = ("n_calls", "n_target", "talk_seconds", "n_late")
# RocksDB keeps state off the executor heap; changelog checkpointing saves only each batch's state changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _aggregate_weekly_calls(calls: DataFrame) -> DataFrame:
    return calls.groupBy(*_WEEK_KEYS).agg(
        *(total(name).alias(name) for name in _METRIC_COLUMNS)
    )


def _get_weekly_calls_table(spark: SparkSession, out_dir: str) -> AccumulatingTable:
    return AccumulatingTable(spark, f"{out_dir}/weekly_calls", _aggregate_weekly_calls)


def follow_weekly_calls(
    calls: DataFrame,
    out_dir: str,
    *,
    schedule: ReportSchedule = DEFAULT_SCHEDULE,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that deduplicates calls and adds them to the totals in ``weekly_calls``.

    A call may be redelivered at any time, so there is no watermark. The state store holds two narrow rows per call
    in the schedule's date range, and stops growing once that range ends.
    """
    call_date = day_of("started_at")
    metrics = (
        lit(1),
        col("is_target"),
        col("talk_seconds"),
        day_of("received_at") > col("report_week"),
    )
    in_range_df = calls.filter(schedule.covers(call_date)).withColumn(
        "report_week", schedule.report_week(call_date)
    )
    metrics_df = in_range_df.select(
        "call_id",
        *_WEEK_KEYS,
        *(
            metric.cast("long").alias(name)
            for metric, name in zip(metrics, _METRIC_COLUMNS)
        ),
    )
    table = _get_weekly_calls_table(calls.sparkSession, out_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation so that Spark commits the state, even for a replayed batch that the table skips.
        batch_df.count()
        table.add(batch_df, batch_id=batch_id)

    with changed_settings(calls.sparkSession, _ROCKSDB_STATE_CONF):
        return start_foreach_batch(
            deduplicate_stream(metrics_df).drop("call_id"), write_batch, out_dir, every
        )


def read_weekly_calls(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return ``n_calls, n_target, talk_seconds, n_late`` for each project and report week."""
    return _get_weekly_calls_table(spark, out_dir).read()
