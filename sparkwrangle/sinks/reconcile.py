"""Reconcile a time-partitioned table with its source and reload the partitions that differ.

The first pass aggregates both sides to a row count and checksum per partition, without shuffling full rows. Only
mismatched partitions are compared row by row, and only those with unmatched rows are rewritten.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sparkwrangle.functions.columns import named
from sparkwrangle.functions.json_records import to_json_text
from sparkwrangle.sinks.replacing import (
    replace_folder,
    replace_partitions,
    detach_partition,
)
from sparkwrangle.sinks.tables import (
    FolderTable,
    TimePartitioning,
    rebalance_by_partition,
    partition_value,
    publish,
    table_writer,
)
from sparkwrangle.sinks.warehouse import check_same_columns
from sparkwrangle.storage import materialize

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ["n_source", "n_stored", "n_missing", "n_surplus"]


def _union_with_sign(
    source: DataFrame, stored: DataFrame, partitioning: TimePartitioning
) -> DataFrame:
    """Union as ``partition, row, sign`` (source 1, stored -1). Stored rows keep their physical partition value."""
    columns = named(partitioning.name).alias("partition"), struct(
        *map(named, source.columns)
    ).alias("row")
    signed_source = partitioning.add_to(source).select(*columns, lit(1).alias("sign"))
    return signed_source.union(stored.select(*columns, lit(-1)))


def _counts_and_checksums(signed_df: DataFrame) -> DataFrame:
    """Count each side's rows per partition and flag count or checksum mismatches.

    The checksum is a sum of 64-bit hashes, so it ignores row order but is sensitive to duplicates. Rows are hashed
    as JSON to distinguish nulls from empty values.
    """
    checksum = F.sum(xxhash64(to_json_text("row")).cast("decimal(20,0)") * col("sign"))
    return signed_df.groupBy("partition").agg(
        count_if(col("sign") > 0).alias("n_source"),
        count_if(col("sign") < 0).alias("n_stored"),
        ((checksum != 0) | (F.sum("sign") != 0)).alias("is_suspect"),
    )


def _collect_partition_values(partitions: DataFrame) -> set[str | None]:
    """Collect partition values to the driver. The result is bounded by the number of time periods."""
    return {
        value
        for (value,) in partitions.select(col("partition").cast("string")).collect()
    }


def _partition_in(partition: Column, values: set[str | None]) -> Column:
    values_array = split(lit(" ".join(filter(None, values))), " ")
    return coalesce(
        array_contains(values_array, partition.cast("string")), lit(None in values)
    )


def _find_unmatched_rows(signed_df: DataFrame) -> DataFrame:
    count_diff = F.sum("sign")
    finding = (
        when(count_diff > 0, "missing").when(count_diff < 0, "surplus").alias("finding")
    )
    return (
        signed_df.groupBy("partition", "row")
        .agg(finding, F.abs(count_diff).alias("n_rows"))
        .filter("n_rows > 0")
    )


def _join_partition_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the per-partition counts of both DataFrames, filling missing counts with zero."""
    counts = left.unionByName(right, allowMissingColumns=True)
    return counts.groupBy("partition").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
    )


def _reload_partitions(
    source: DataFrame,
    table: FolderTable,
    partitioning: TimePartitioning,
    mismatches: DataFrame,
) -> None:
    """Rewrite the mismatched partitions that have source rows in a single job, and detach those that have none."""
    spark = table.spark
    if reload_values := _collect_partition_values(mismatches.filter("n_source > 0")):
        reload_df = rebalance_by_partition(
            source.filter(_partition_in(partitioning.value, reload_values)),
            partitioning,
        )
        replace_partitions(
            spark, table.path, table_writer(reload_df, partitioning).save
        )
    stale_values = _collect_partition_values(mismatches.filter("n_source = 0"))
    folders = table.partition_folders()
    stale_folders = [
        folder for folder in folders if partition_value(folder) in stale_values
    ]
    if stale_folders == folders:
        # Keep one empty partition so the partitioning can still be inferred.
        replace_folder(
            spark, table.path, source.limit(0).write.parquet, stale_folders.pop()
        )
    for folder in stale_folders:
        detach_partition(spark, table.path, folder)


def reconcile_table(
    source: DataFrame, path: str, report_path: str, *, repair: bool = True
) -> DataFrame:
    """Sync the table at ``path`` with its source, including duplicates, and report the differences.

    Rows are compared on all columns, including nested ones, using null-safe equality. Unmatched rows are written to
    ``report_path`` as ``partition, row, finding, n_rows``; a modified row is both ``missing`` and ``surplus``. Returns
    ``partition, n_source, n_stored, n_missing, n_surplus, reloaded, n_after`` for each partition on either side.

    Partitioning is inferred from the table. Only mismatched partitions are modified, and only if ``repair`` is true.
    An interrupted run loses no partitions and is completed by the next run. The source is read up to three times and
    must not change during the run, and no load may run concurrently. Replaced data is kept in ``replaced_folders``.
    """
    table = FolderTable(source.sparkSession, path)
    partitioning = table.partitioning() if table.exists() else None
    if partitioning is None:
        raise ValueError(f"{path} is not a time-partitioned table")
    check_same_columns(table.data_schema(), source.schema)
    schema = partitioning.add_to(source).schema
    signed_df = _union_with_sign(source, table.read(schema), partitioning)

    totals = materialize(_counts_and_checksums(signed_df))
    mismatched = _collect_partition_values(totals.filter("is_suspect"))
    candidate_df = signed_df.filter(
        _partition_in(col("partition"), mismatched) if mismatched else lit(False)
    )
    findings = (
        publish(_find_unmatched_rows(candidate_df), report_path)
        .groupBy("partition")
        .pivot("finding", ["missing", "surplus"])
    )
    unmatched_counts = findings.sum("n_rows").toDF(
        "partition", "n_missing", "n_surplus"
    )
    partition_counts = materialize(
        _join_partition_counts(totals.drop("is_suspect"), unmatched_counts)
    )

    has_diff = col("n_missing") + col("n_surplus") > 0
    if repair:
        _reload_partitions(
            source, table, partitioning, partition_counts.filter(has_diff)
        )
    log.log(
        logging.WARNING if mismatched else logging.INFO,
        "%d partitions of %s differed",
        len(mismatched),
        path,
    )
    counts_after = (
        table.read(schema)
        .groupBy(named(partitioning.name).alias("partition"))
        .agg(count("*").alias("n_after"))
    )
    summary_df = _join_partition_counts(partition_counts, counts_after)
    return materialize(
        summary_df.select(
            "partition",
            *_COUNT_COLUMNS,
            (has_diff & lit(repair)).alias("reloaded"),
            "n_after",
        )
    )
