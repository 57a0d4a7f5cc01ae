"""Data quality reports for the raw ad stats export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwrangle import operators as ops
from sparkwrangle.sources.tables import read_table

METRIC_COLUMNS = ("impressions", "ad_clicks", "spend", "avg_position")


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that fail a plain cast and those recovered by locale normalisation, per channel and metric."""
    return ops.cast_losses(
        read_table(spark, data_dir, "ad_stats"), ["source_medium"], METRIC_COLUMNS
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column's cardinality and lengths to help choose categories and database column widths."""
    return ops.profile_text_columns(read_table(spark, data_dir, "ad_stats"))
