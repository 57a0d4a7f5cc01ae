"""Replace a dataset or one of its partitions without risking data loss.

New files are staged next to the dataset and swapped in with two renames. Existing data is never deleted: it is moved
to the sibling backup folder ``_replaced/<name>/old``, which readers ignore, and stays until its owner removes it.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from sparkwrangle import storage


def _swap_path(path: str, kind: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "_replaced", name, kind)


def _utc_timestamp() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S}"


def _target(path: str, subfolder: str) -> str:
    return f"{path}/{subfolder}" if "=" in subfolder else path


def replace_folder(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    partition: str | None = None,
) -> None:
    """Replace the dataset or one ``key=value`` partition with the output of ``write``, which gets an unused path.

    A failed write leaves existing data unchanged. If the application crashes between the two renames,
    ``recover_pending_swaps`` completes the swap.
    """
    subfolder = partition or "all"
    target = _target(path, subfolder)
    if not storage.exists(spark, target):
        recover_pending_swaps(spark, path)
    if not storage.exists(spark, target):
        write(target)
        return
    with storage.working_folder(
        spark, _utc_timestamp(), _swap_path(path, "new")
    ) as staging:
        write(f"{staging}/{subfolder}")
        _swap_in(spark, path, staging, subfolder)
    spark.catalog.refreshByPath(path)


def replace_partitions(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` with a staging path, then swap each ``key=value`` partition it wrote into the dataset.

    Swaps start only after the write completes. If interrupted, each partition is either entirely old or entirely new.
    """
    recover_pending_swaps(spark, path)
    with storage.working_folder(
        spark, _utc_timestamp(), _swap_path(path, "new")
    ) as staging:
        write(staging)
        for partition in storage.list_names(spark, staging, "*=*"):
            if storage.exists(spark, _target(path, partition)):
                _swap_in(spark, path, staging, partition)
            else:
                storage.move(spark, f"{staging}/{partition}", _target(path, partition))
    spark.catalog.refreshByPath(path)


def _swap_in(spark: SparkSession, path: str, staging: str, subfolder: str) -> None:
    target = _target(path, subfolder)
    backup = f"{_swap_path(path, 'old')}/{posixpath.basename(staging)}/{subfolder}"
    storage.move(spark, target, backup)
    try:
        storage.move(spark, f"{staging}/{subfolder}", target)
    except BaseException:
        _move_into(spark, backup, target)
        raise


def _move_into(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, merging the contents if an append has recreated the target in the meantime."""
    if not storage.exists(spark, target):
        storage.move(spark, source, target)
        return
    for name in storage.list_names(spark, source, "[^_.]*"):
        _move_into(spark, f"{source}/{name}", f"{target}/{name}")


def recover_pending_swaps(spark: SparkSession, path: str) -> None:
    """Complete any swap that was interrupted after the old files were moved to the backup folder."""
    staging_root = _swap_path(path, "new")
    backup_root = _swap_path(path, "old")
    for swap_id in storage.list_names(spark, staging_root):
        for subfolder in storage.list_names(spark, f"{staging_root}/{swap_id}"):
            if storage.exists(spark, f"{backup_root}/{swap_id}/{subfolder}"):
                _move_into(
                    spark,
                    f"{staging_root}/{swap_id}/{subfolder}",
                    _target(path, subfolder),
                )


def detach_partition(spark: SparkSession, path: str, partition: str) -> None:
    """Move a ``key=value`` partition from the dataset to the backup folder."""
    storage.move(
        spark,
        f"{path}/{partition}",
        f"{_swap_path(path, 'old')}/{_utc_timestamp()}-{uuid.uuid4().hex}/{partition}",
    )


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """List a dataset's backup folders, oldest first. A retention job may delete them while no other job is running."""
    return [
        f"{_swap_path(path, 'old')}/{name}"
        for name in storage.list_names(spark, _swap_path(path, "old"))
    ]
