"""Helpers for resolving job output directories, publishing tables and quarantining invalid data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from sparkwrangle.session import run_concurrently
from sparkwrangle.sinks.tables import publish
from sparkwrangle.sources.stacking import StackedFiles
from sparkwrangle.storage import scratch_folder

log = logging.getLogger(__name__)


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """The caller's folder, or for a trial run a new one below ``spark.checkpoint.dir``."""
    output_path = out_dir.rstrip("/") if out_dir else scratch_folder(spark, job_name)
    log.info("%s writes to %s", job_name, output_path)
    return output_path


def write_findings(findings: DataFrame, path: str) -> int:
    """Overwrite a table of quarantined rows or other data quality findings, then log and return the row count."""
    observation = Observation()
    publish(findings.observe(observation, count("*").alias("rows")), path)
    row_count = observation.get["rows"]
    log.log(
        logging.WARNING if row_count else logging.INFO,
        "%d findings in %s",
        row_count,
        path,
    )
    return row_count


def publish_stacked(stacked: StackedFiles, out_dir: str, table: str) -> DataFrame:
    """Publish the combined file rows as ``table``, along with the ``quarantine`` and ``stray_cells`` tables."""
    published, *_ = run_concurrently(
        stacked.rows.sparkSession,
        lambda: publish(stacked.rows, f"{out_dir}/{table}"),
        lambda: write_findings(stacked.rejects, f"{out_dir}/quarantine"),
        lambda: write_findings(stacked.strays, f"{out_dir}/stray_cells"),
    )
    return published
