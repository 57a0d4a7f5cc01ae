"""Track the latest readable version of each file that arrives in the project folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bitwise_not,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sparkwrangle.functions.text import non_empty_lines
from sparkwrangle.plans.outputs import write_findings
from sparkwrangle.session import run_concurrently
from sparkwrangle.sinks.versioned import AccumulatingTable
from sparkwrangle.sources.files import is_text_file
from sparkwrangle.streaming.batches import start_foreach_batch

_FILE_KEYS = ("project_id", "file_name")
_VERSION_COLUMNS = ("file_id", "modified_at", "n_lines")


def _merge_versions(versions: DataFrame) -> DataFrame:
    # Bitwise NOT reverses the sort order, so ties are broken by the smallest file_id.
    latest_version = max_by(
        struct(*_VERSION_COLUMNS), struct("modified_at", bitwise_not("file_id"))
    )
    latest_cols = (latest_version[name].alias(name) for name in _VERSION_COLUMNS)
    return versions.groupBy(*_FILE_KEYS).agg(
        *latest_cols, F.sum("n_versions").alias("n_versions")
    )


def _get_files_table(spark: SparkSession, out_dir: str) -> AccumulatingTable:
    return AccumulatingTable(spark, f"{out_dir}/files", _merge_versions)


def follow_newest_files(
    files: DataFrame, out_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of drive files into ``files``, and record those that can't be read in ``unreadable``."""
    spark = files.sparkSession
    table = _get_files_table(spark, out_dir)
    metadata_df = files.withColumns(
        {
            "n_lines": array_size(non_empty_lines("body")).cast("long"),
            "reason": when(~is_text_file(), "not a text file").when(
                isnull("body"), "no content"
            ),
        }
    ).select(*_FILE_KEYS, *_VERSION_COLUMNS, "mime_type", "reason")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        readable_df = batch_df.filter(isnull("reason")).select(
            *_FILE_KEYS, *_VERSION_COLUMNS, lit(1).cast("long").alias("n_versions")
        )
        run_concurrently(
            spark,
            lambda: table.add(readable_df, batch_id=batch_id),
            lambda: write_findings(
                batch_df.filter(isnotnull("reason")),
                f"{out_dir}/unreadable/batch={batch_id}",
            ),
        )

    return start_foreach_batch(metadata_df, write_batch, out_dir, every)


def read_newest_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the latest readable version per project and file name, with its non-empty line count and version count."""
    return _get_files_table(spark, out_dir).read()
