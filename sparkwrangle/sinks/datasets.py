"""Dataset reads and writes, with configurable handling of existing output paths."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkwrangle import storage
from sparkwrangle.functions.json_records import LOSSLESS_JSON_OPTIONS
from sparkwrangle.operators.rows import check_choice
from sparkwrangle.sinks.replacing import replace_folder

_LOSSLESS_CSV = {
    **LOSSLESS_JSON_OPTIONS,
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMATS = {
    ".csv": ("csv", _LOSSLESS_CSV),
    ".tsv": ("csv", {**_LOSSLESS_CSV, "sep": "\t"}),
    ".json": ("json", LOSSLESS_JSON_OPTIONS),
}


def _infer_format(path: str) -> tuple[str, dict[str, str]]:
    return _FORMATS.get(posixpath.splitext(path)[1].lower(), ("parquet", {}))


def write_on_conflict(
    df: DataFrame, path: str, action: str = "rename", *, now: dt.datetime | None = None
) -> str:
    """Write a dataset as CSV, TSV or JSON based on its extension (Parquet by default) and return the output path.

    If the path exists, ``rename`` writes to a timestamped sibling path, ``overwrite`` replaces it after the new data
    is fully written, ``skip`` returns the path without writing, and ``error`` raises ``FileExistsError``.
    """
    check_choice("action", action, storage.CONFLICT_ACTIONS)
    spark, path = df.sparkSession, path.rstrip("/")
    if storage.exists(spark, path):
        if action == "error":
            raise FileExistsError(f"{path} exists already")
        if action == "skip":
            return path
        if action == "rename":
            parent_dir, name = posixpath.split(path)
            path = posixpath.join(
                parent_dir, storage.timestamped_name(name, now or dt.datetime.now())
            )
    file_format, options = _infer_format(path)
    writer = df.write.format(file_format).options(**options)
    if action == "overwrite":
        replace_folder(spark, path, writer.save)
    else:
        writer.save(path)
    return path


def read_dataset(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a dataset written by ``write_on_conflict``."""
    file_format, options = _infer_format(path)
    # A non-empty nullValue lets the CSV reader distinguish a quoted empty string from a null.
    return spark.read.load(path, file_format, schema, nullValue="\0", **options)
