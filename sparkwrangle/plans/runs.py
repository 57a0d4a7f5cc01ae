"""Reports built from the run log of scheduled jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_sub

from sparkwrangle import operators as ops
from sparkwrangle.functions.dates import day_of
from sparkwrangle.sources.tables import read_table


def run_periods(runs: DataFrame) -> DataFrame:
    """Return two rows per run, one per reporting period, with ``as_of`` set to the day before the run started."""
    return ops.report_periods(
        runs.withColumn("as_of", date_sub(day_of("started_at"), 1)), "as_of"
    )


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous full month and the month-to-date period for each run."""
    periods = run_periods(read_table(spark, data_dir, "job_runs"))
    return periods.select("run_id", "period_no", "as_of", "period_start", "period_end")


def parse_run_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's ``key=value`` arguments into typed values, one row per argument."""
    arguments = read_table(spark, data_dir, "job_runs").select("run_id", "args")
    return ops.explode_key_values(arguments, "args").withColumnRenamed(
        "key", "arg_name"
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded chunk's share of its run's rows and the number of successful chunks per run."""
    return ops.load_report_from_arrays(
        read_table(spark, data_dir, "job_runs").select("run_id", "chunks"), "chunks"
    )


def parse_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot run arguments into one typed column per argument name found in any run."""
    return ops.parse_key_values(
        read_table(spark, data_dir, "job_runs").select("run_id", "args"), "args"
    )
