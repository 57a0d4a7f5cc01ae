"""Reports built from the web analytics feed, which re-emits a visit whenever its page view count increases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from sparkwrangle import operators as ops
from sparkwrangle.functions.dates import day_of
from sparkwrangle.functions.numbers import total
from sparkwrangle.sources.tables import read_table


def weekly_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, page views and bounces by project and report week, using each project's calendar.

    Visits are deduplicated, keeping the highest page view count. ``report_week`` is null outside the calendar.
    """
    daily_traffic = (
        read_table(spark, data_dir, "site_visits")
        .groupBy("visit_id", "project_id", day_of("visited_at").alias("day"))
        .agg(F.max("page_views").alias("page_views"))
        .groupBy("project_id", "day")
        .agg(
            count("*").alias("n_visits"),
            F.sum("page_views").alias("page_views"),
            count_if(col("page_views") == 1).alias("n_bounces"),
        )
    )
    return (
        ops.with_report_week(
            daily_traffic,
            read_table(spark, data_dir, "projects"),
            ["project_id"],
            "day",
        )
        .groupBy("project_id", "report_week")
        .agg(
            *(
                total(name).alias(name)
                for name in ("n_visits", "page_views", "n_bounces")
            )
        )
    )
