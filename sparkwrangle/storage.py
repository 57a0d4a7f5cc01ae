"""Cluster file system utilities for folders, marker files and temporary tables that survive executor loss."""

from __future__ import annotations

import contextlib
import contextvars
import datetime as dt
import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# Actions a writer can take when its target already exists.
CONFLICT_ACTIONS = ("rename", "overwrite", "skip", "error")

# Temporary folders created within the innermost ``temporaries_released`` block.
_TEMP_FOLDERS: contextvars.ContextVar[list[str]] = contextvars.ContextVar("temporaries")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so that it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of a folder's entries that match a glob, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def count_entries(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the file count and total bytes under a folder, using its content summary to avoid fetching a listing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


@contextlib.contextmanager
def working_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Makes a new folder, by default below ``spark.checkpoint.dir``, and removes it when the block ends."""
    path = f"{parent or _scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def timestamped_name(name: str, now: dt.datetime) -> str:
    """``sales.csv`` as ``sales_20240315_102030.csv``."""
    base, extension = re.fullmatch(r"(.*?)(\.[A-Za-z0-9]+)?", name, re.DOTALL).groups(
        ""
    )
    return f"{base}_{now:%Y%m%d_%H%M%S}{extension}"


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read the JSON value written by ``write_marker``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small JSON value to a new marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} was already written by another run")
    _, temp_path = _get_fs_and_path(
        spark, f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkwrangle-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, label: str) -> str:
    """Create a ``scratch_folder`` that is deleted when the application exits."""
    path = scratch_folder(spark, label)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _TEMP_FOLDERS.get([]).append(path)
    return path


@contextlib.contextmanager
def temporaries_released(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary folders and tables that this thread created within the context."""
    created_paths: list[str] = []
    token = _TEMP_FOLDERS.set(created_paths)
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for path in created_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, *, rows_per_group: int | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss and truncates the lineage. Scans load thousands of rows at a time, so
    for rows of a megabyte or more, set ``rows_per_group`` to limit the number of rows per Parquet row group.
    """
    path = temporary_folder(df.sparkSession, "stage")
    writer = df.write.mode("append")
    if rows_per_group:
        writer = writer.option("parquet.block.row.count.limit", rows_per_group)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
