"""Detect the encoding of saved files, convert them to UTF-8, and read them as tables.

Only two encodings can be detected reliably from bytes: UTF-16LE by its byte order mark (BOM), and UTF-8 because text
in a single-byte encoding is almost never valid UTF-8. All other files are assumed to use the fallback encoding.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnull, lit, some, substr, when

from sparkwrangle.functions.text import BYTE_ORDER_MARK
from sparkwrangle.operators.sizing import estimate_task_count
from sparkwrangle.sources.blocks import (
    BLOCK_BYTES,
    TextBlocks,
    byte_ranges,
    check_encoding,
    has_plain_line_feeds,
)
from sparkwrangle.sources.downloads import Row, TaskFolder, map_files
from sparkwrangle.sources.ragged import cells_to_columns, split_ragged
from sparkwrangle.storage import make_folder, materialize, qualify_path

FALLBACK_ENCODING = "windows-1251"
RANGE_BYTES = 16 << 20

# A UTF-8 character is a lead byte followed by up to three continuation bytes.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_MAX_CONTINUATION = 3
_DETECTION_SCHEMA = "is_marked boolean, is_utf8 boolean"


def _find_character_start(data: bytes, offset: int) -> int:
    lookahead = data[offset : offset + _MAX_CONTINUATION]
    return offset + len(lookahead) - len(lookahead.lstrip(_CONTINUATION_BYTES))


def _detect_range_encoding(source: TaskFolder, row: Row, range_bytes: int) -> Row:
    """Check a byte range for a UTF-16LE BOM and for valid UTF-8.

    The range is aligned to character boundaries so that adjacent ranges neither overlap nor skip a character.
    """
    with source.open(row["path"]) as file:
        file.seek(row["start"])
        data = file.read(
            min(range_bytes + _MAX_CONTINUATION, row["n_bytes"] - row["start"])
        )
    has_bom = row["start"] == 0 and data.startswith(codecs.BOM_UTF16_LE)
    try:
        data[
            (
                _find_character_start(data, 0) if row["start"] else 0
            ) : _find_character_start(data, range_bytes)
        ].decode()
    except UnicodeDecodeError:
        return {"is_marked": has_bom, "is_utf8": False}
    return {"is_marked": has_bom, "is_utf8": True}


def _estimate_num_tasks(manifest_df: DataFrame) -> int:
    """Estimate the task count from file sizes, adding a fixed per-file overhead for file system calls."""
    return estimate_task_count(
        manifest_df.sparkSession,
        manifest_df.agg(F.sum(col("n_bytes") + 16_384)).first()[0] or 0,
    )


def detect_encodings(
    manifest_df: DataFrame,
    folder: str,
    fallback: str = FALLBACK_ENCODING,
    *,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return the successful rows of the ``save_files`` result for ``folder``, with each file's ``encoding``.

    The encoding is ``UTF-16LE`` if the file starts with that BOM, ``UTF-8`` if the whole file is valid UTF-8, and
    ``fallback`` otherwise. Every byte is checked because an export may be plain ASCII up to its last line. Large files
    are split across tasks.
    """
    saved_df = manifest_df.filter("success")
    ranges_df = saved_df.select(
        "path", "n_bytes", byte_ranges(range_bytes).alias("start")
    )
    detect_range = partial(_detect_range_encoding, range_bytes=range_bytes)
    results_df = map_files(
        ranges_df.repartition(_estimate_num_tasks(saved_df), "path", "start"),
        folder,
        detect_range,
        _DETECTION_SCHEMA,
    )
    encoding = when(some("is_marked"), "UTF-16LE").when(every("is_utf8"), "UTF-8")
    encodings_df = results_df.groupBy("path").agg(
        encoding.otherwise(check_encoding(fallback)).alias("encoding")
    )
    return materialize(saved_df.join(encodings_df.hint("merge"), "path"))


def _with_encodings(
    manifest_df: DataFrame, folder: str, encoding: str | None, fallback: str
) -> DataFrame:
    if encoding is None:
        return detect_encodings(manifest_df, folder, fallback)
    codecs.lookup(encoding)
    return manifest_df.filter("success").withColumn("encoding", lit(encoding))


def read_text_blocks(
    spark: SparkSession,
    path: str,
    encoding: str | None,
    fallback: str = FALLBACK_ENCODING,
) -> TextBlocks:
    """Read a file, folder or glob as text blocks, detecting each file's encoding if ``encoding`` is None.

    Detection and wide encodings such as UTF-16LE use byte-range reads, so they don't support compressed files.
    """
    if encoding and has_plain_line_feeds(encoding):
        return TextBlocks.from_path(spark, path, encoding=encoding)
    folder = re.match(r"[^*?\[{]*/", qualify_path(spark, path))[0]
    files_df = spark.read.format("binaryFile").load(path)
    relative_path = substr("path", lit(len(folder) + 1)).alias("path")
    manifest_df = files_df.select(
        relative_path, col("length").alias("n_bytes"), lit(True).alias("success")
    )
    encodings_df = _with_encodings(manifest_df, folder, encoding, fallback)
    return TextBlocks.from_saved(
        encodings_df, folder, ["path"], encoding=col("encoding")
    )


def _transcode_to_utf8(file: BinaryIO, encoding: str) -> Iterator[bytes]:
    """Yield the file as UTF-8 chunks, stripping all leading BOMs so that the conversion is idempotent."""
    seen_content = False
    for text in codecs.iterdecode(iter(partial(file.read, BLOCK_BYTES), b""), encoding):
        text = text if seen_content else text.lstrip(BYTE_ORDER_MARK)
        seen_content = seen_content or bool(text)
        yield text.encode()


def convert_to_utf8(
    manifest_df: DataFrame,
    folder: str,
    target: str,
    *,
    encoding: str | None = None,
    fallback: str = FALLBACK_ENCODING,
) -> DataFrame:
    """Write a UTF-8 copy of each file that ``save_files`` wrote to ``folder``, at the same path under ``target``.

    An explicit ``encoding`` overrides detection. Leading BOMs are stripped; line endings and all other characters are
    preserved. Files are streamed, so they can be of any size. Files that fail to decode are not copied.

    Returns a manifest of the copies, with ``encoding`` and ``bytes_before``, that any reader of saved files accepts.
    """
    spark = manifest_df.sparkSession
    target_uri = qualify_path(spark, target)
    if target_uri == qualify_path(spark, folder):
        raise ValueError("the copies need a folder of their own")
    make_folder(spark, target)

    def convert_file(source: TaskFolder, row: Row) -> Row:
        try:
            with source.open(row["path"]) as file:
                return TaskFolder(target_uri).write(
                    row["path"], _transcode_to_utf8(file, row["encoding"])
                )
        except UnicodeError as error:
            return {
                "error_text": f"the file isn't {row['encoding']}: {getattr(error, 'reason', error)}"
            }

    files_df = _with_encodings(manifest_df, folder, encoding, fallback).repartition(
        _estimate_num_tasks(manifest_df), "path"
    )
    source_df = files_df.withColumnRenamed("n_bytes", "bytes_before").drop(
        "sha256", "error_text", "success"
    )
    converted_df = map_files(
        source_df,
        folder,
        convert_file,
        "n_bytes long, sha256 string, error_text string",
    )
    return materialize(converted_df.withColumn("success", isnull("error_text")))


def read_saved_table(
    manifest_df: DataFrame,
    folder: str,
    *,
    keep: Sequence[str] = (),
    encoding: str | None = None,
    fallback: str = FALLBACK_ENCODING,
    separator: str | None = None,
    skip: int = 0,
    missing: Sequence[str] = (),
) -> DataFrame:
    """Read saved files of any size and encoding as a table of string fields.

    Returns the ``keep`` columns, ``file_name``, ``line_no`` and ``V1`` to ``Vn``. Each file's encoding is detected
    unless ``encoding`` is set. See ``split_ragged`` for the parsing options.
    """
    files_df = _with_encodings(
        manifest_df, folder, encoding and check_encoding(encoding), fallback
    )
    blocks = TextBlocks.from_saved(
        files_df, folder, [*keep, "file_name"], encoding=col("encoding")
    )
    return cells_to_columns(
        materialize(
            split_ragged(blocks, separator=separator, skip=skip, missing=missing)
        )
    )
