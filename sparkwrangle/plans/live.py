"""Entry point for running streaming jobs from a scheduler or the command line, in the same way as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwrangle import streaming
from sparkwrangle.operators.rows import check_choice
from sparkwrangle.sources.tables import read_table
from sparkwrangle.streaming.batches import FILES_PER_BATCH

# Maps each streaming source table to (streaming job, result reader, static input tables).
STREAMS = {
    "ad_stats": (
        streaming.follow_budget_burn,
        streaming.read_budget_burn,
        ["media_plans"],
    ),
    "call_log": (streaming.follow_weekly_calls, streaming.read_weekly_calls, []),
    "crm_deals": (streaming.follow_deal_state, streaming.read_deal_state, []),
    "drive_files": (streaming.follow_newest_files, streaming.read_newest_files, []),
    "lead_records": (streaming.follow_lead_intake, streaming.read_leads, ["projects"]),
}


def follow_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    table: str,
    landing_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Process a table's new files in ``landing_dir`` and return the updated result.

    If ``every`` specifies a trigger interval, the query keeps polling the directory until it is stopped.
    """
    check_choice("table", table, STREAMS)
    start_query, read_result, static_tables = STREAMS[table]
    stream_df = streaming.read_landing_folder(
        spark, landing_dir, table, files_per_batch=files_per_batch
    )
    static_dfs = [read_table(spark, data_dir, name) for name in static_tables]
    start_query(stream_df, *static_dfs, out_dir, every=every).awaitTermination()
    return read_result(spark, out_dir)
