"""Maintain a time-partitioned table by expiring old partitions and compacting the small files from repeated loads."""

from __future__ import annotations

import datetime as dt
import functools
import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sparkwrangle import storage
from sparkwrangle.operators.sizing import DEFAULT_BUDGET, ChunkBudget
from sparkwrangle.session import run_concurrently
from sparkwrangle.sinks.replacing import replace_folder, detach_partition
from sparkwrangle.sinks.tables import FolderTable

log = logging.getLogger(__name__)

# Compact a partition when its file count exceeds this multiple of the target count for its size.
MAX_FRAGMENTATION = 1.25


@dataclass(frozen=True)
class PartitionMaintenanceResult:
    folder: str
    expired: bool
    files_before: int
    files_after: int
    files_set_aside: int
    bytes_set_aside: int


def _count_files_and_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    n_files, n_bytes = storage.folder_size(spark, folder)
    return n_files - storage.count_entries(spark, f"{folder}/_SUCCESS"), n_bytes


def _compact_files(
    spark: SparkSession, path: str, folder: str, budget: ChunkBudget
) -> PartitionMaintenanceResult:
    """Compact a partition. Compacted files compress better, so more than one pass may be needed."""
    sizes = [_count_files_and_bytes(spark, f"{path}/{folder}")]
    while sizes[-1][0] > MAX_FRAGMENTATION * budget.chunks(sizes[-1][1]):
        compacted_df = spark.read.parquet(f"{path}/{folder}").repartition(
            budget.chunks(sizes[-1][1])
        )
        replace_folder(
            spark,
            path,
            compacted_df.write.option("maxRecordsPerFile", 0).parquet,
            folder,
        )
        sizes.append(_count_files_and_bytes(spark, f"{path}/{folder}"))
    n_files, n_bytes = zip(*sizes)
    return PartitionMaintenanceResult(
        folder, False, n_files[0], n_files[-1], sum(n_files[:-1]), sum(n_bytes[:-1])
    )


def upkeep_table(
    spark: SparkSession,
    path: str,
    *,
    as_of: dt.date | None = None,
    retention_days: int | None = None,
    budget: ChunkBudget = DEFAULT_BUDGET,
) -> list[PartitionMaintenanceResult]:
    """Expire partitions that ended more than ``retention_days`` before ``as_of``, and compact the rest.

    Nothing expires if ``retention_days`` is ``None``, and ``as_of`` defaults to today. Partitioning is inferred from
    the table and preserved. Partitions whose files already fit the budget are skipped, so the operation is idempotent.
    An interrupted run is completed by the next run or load. Expired and replaced files move to ``replaced_folders``.
    Must not run concurrently with a load.
    """
    table = FolderTable(spark, path)
    partitioning = table.partitioning() if table.exists() else None
    if partitioning is None:
        raise ValueError(f"{path} is not a time-partitioned table")
    reference_date = as_of or dt.date.today()

    def maintain_partition(folder: str) -> PartitionMaintenanceResult:
        last_day = partitioning.last_day(folder)
        if (
            retention_days is not None
            and last_day
            and (reference_date - last_day).days > retention_days
        ):
            n_files, n_bytes = _count_files_and_bytes(spark, f"{path}/{folder}")
            detach_partition(spark, path, folder)
            return PartitionMaintenanceResult(
                folder, True, n_files, 0, n_files, n_bytes
            )
        return _compact_files(spark, path, folder, budget)

    results = run_concurrently(
        spark,
        *(
            functools.partial(maintain_partition, folder)
            for folder in table.partition_folders()
        ),
    )
    spark.catalog.refreshByPath(path)
    n_files = sum(result.files_set_aside for result in results)
    n_bytes = sum(result.bytes_set_aside for result in results)
    log.info(
        "%d files with %d bytes left %s and wait beside it to be removed",
        n_files,
        n_bytes,
        path,
    )
    return results
