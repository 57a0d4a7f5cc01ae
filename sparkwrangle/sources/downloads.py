"""Save one file per row from the executors, and read those files back.

Spark's built-in writers can't set file names or write raw bytes, so tasks write through Arrow file systems.
The results table serves as a manifest, so the folder never needs to be listed.
"""

from __future__ import annotations

import base64
import contextlib
import datetime as dt
import hashlib
import itertools
import posixpath
import re
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    nullif,
    pmod,
    regexp_replace,
    substr,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from sparkwrangle.functions.columns import named
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.rows import check_choice, repartition_evenly
from sparkwrangle.operators.sizing import ceil_div, estimate_task_count
from sparkwrangle.storage import (
    CONFLICT_ACTIONS,
    exists,
    materialize,
    qualify_path,
    timestamped_name,
)

TIMEOUT_SECONDS = 60
DOWNLOADS_PER_TASK = 1_000
_BLOCK_BYTES = 1 << 20
_FETCH_BATCH_BYTES = 8 << 20
_NUM_FOLDER_SHARDS = 4_096
_RESULT_SCHEMA = (
    "saved_name string, path string, n_bytes long, sha256 string, error_text string"
)

Row = Mapping[str, Any]
Opener = Callable[[Row, Mapping[str, str]], BinaryIO]


class FetchError(Exception):
    """A single file could not be fetched. Unlike an error writing to the target folder, this doesn't fail the task."""


def _blocks(open_source: Callable[[], BinaryIO]) -> Iterator[bytes]:
    try:
        with open_source() as source:
            while block := source.read(_BLOCK_BYTES):
                yield block
            # A truncated HTTP response doesn't raise, but its length attribute holds the number of missing bytes.
            if getattr(source, "length", None):
                raise ConnectionError("the response was cut off")
    except Exception as error:
        raise FetchError(f"{type(error).__name__}: {error}") from error


def _sanitize_file_name(name: str) -> str:
    """Escape a name into a single path segment that is valid on any file system and not hidden from Spark readers."""
    escaped = re.sub(
        r'^[._]|[\x00-\x1f/\\:*?"<>|%\[\]{}]',
        lambda match: f"%{ord(match[0]):02X}",
        name,
    ).encode()
    if len(escaped) > 200:
        escaped = (
            escaped[:120]
            + b"~"
            + hashlib.sha256(escaped).hexdigest()[:16].encode()
            + escaped[-40:]
        )
    return escaped.decode(errors="ignore") or "%"


class TaskFolder:
    """Executor-side access to the target folder. All paths are relative to it."""

    def __init__(self, uri: str):
        scheme, authority, path = re.fullmatch(r"(\w+):(//[^/]*)?(/.*)", uri).groups(
            "//"
        )
        scheme = "s3" if scheme == "s3a" else scheme
        filesystem, root = fs.FileSystem.from_uri(
            f"{scheme}:{authority}{urllib.parse.quote(path)}"
        )
        self._files = fs.SubTreeFileSystem(root, filesystem)

    def open(self, path: str) -> BinaryIO:
        return self._files.open_input_file(path)

    def exists(self, path: str) -> bool:
        return self._files.get_file_info(path).type != fs.FileType.NotFound

    @contextlib.contextmanager
    def create(self, path: str) -> Iterator[BinaryIO]:
        """Create or overwrite a file through a hidden temp file, so a failed task never exposes partial output."""
        parent = posixpath.dirname(path)
        temp_path = posixpath.join(parent, f"_draft-{uuid.uuid4().hex}")
        if parent:
            self._files.create_dir(parent)
        stream = self._files.open_output_stream(
            temp_path, compression=None, buffer_size=_BLOCK_BYTES
        )
        try:
            with stream:
                yield stream
        except Exception:
            self._files.delete_file(temp_path)
            raise
        self._files.move(temp_path, path)

    def write(self, path: str, blocks: Iterable[bytes]) -> Row:
        """Write the blocks to a file and return its ``n_bytes`` and ``sha256``."""
        with self.create(path) as stream:
            return _compute_size_and_checksum(blocks, stream.write)


def _compute_size_and_checksum(
    blocks: Iterable[bytes], consume: Callable[[bytes], object] = len
) -> Row:
    digest, size = hashlib.sha256(), 0
    for block in blocks:
        consume(block)
        digest.update(block)
        size += len(block)
    return {"n_bytes": size, "sha256": digest.hexdigest()}


def map_files(
    df: DataFrame,
    folder: str,
    func: Callable[[TaskFolder, Row], Row],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``func(task_folder, row)`` on the executors and append its results to the ``keep`` columns (default: all)."""
    uri = qualify_path(df.sparkSession, folder)
    result_schema = StructType.fromDDL(schema)
    keep_cols = list(df.columns if keep is None else keep)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = TaskFolder(uri)
        for batch in batches:
            start, size, results = 0, 0, []
            for end, row in enumerate(batch.to_pylist(), start=1):
                results.append(func(task_folder, row))
                size += sum(
                    len(value)
                    for value in results[-1].values()
                    if isinstance(value, str)
                )
                if size >= _FETCH_BATCH_BYTES or end == batch.num_rows:
                    columns = pa.RecordBatch.from_pylist(
                        results, to_arrow_schema(result_schema)
                    ).columns
                    yield pa.record_batch(
                        batch.select(keep_cols)[start:end].columns + columns,
                        names=keep_cols + result_schema.names,
                    )
                    start, size, results = end, 0, []

    return df.mapInArrow(
        process_batches,
        StructType([*(df.schema[name] for name in keep_cols), *result_schema]),
    )


def folder_shard(key: Column) -> Column:
    """Hash a key to a shard subfolder, since file systems limit the number of entries per folder."""
    return pmod(xxhash64(key), lit(_NUM_FOLDER_SHARDS))


def _path(row: Row, name: str) -> str:
    return "/".join(map(_sanitize_file_name, [*row["_subfolders"], name]))


def _plan_conflict_renames(
    names: DataFrame, folder: str, now: dt.datetime
) -> DataFrame:
    """Materialize an unused, timestamped ``_free_name`` for each ``_subfolders, file_name`` already in the folder."""
    # Reserve timestamped names that other files in this run already use.
    suffix_pattern = rf"_(?:{now:%Y%m%d}|{now + dt.timedelta(days=1):%Y%m%d})_[0-9]{{6}}(?=(?:\.[A-Za-z0-9]+)?\z)"
    base_name = regexp_replace("file_name", suffix_pattern, "").alias("file_name")
    by_base_name = names.where(col("file_name").rlike(suffix_pattern)).groupBy(
        "_subfolders", base_name
    )
    reserved_df = by_base_name.agg(collect_set("file_name").alias("reserved"))

    def find_free_name(target: TaskFolder, row: Row) -> Row:
        name = row["file_name"] or ""
        if not target.exists(_path(row, name)):
            return {}
        candidates = (
            timestamped_name(name, now + dt.timedelta(seconds=n))
            for n in itertools.count()
        )
        unreserved = (
            candidate
            for candidate in candidates
            if candidate not in (row["reserved"] or ())
        )
        return {
            "_free_name": next(
                candidate
                for candidate in unreserved
                if not target.exists(_path(row, candidate))
            )
        }

    files_df = repartition_evenly(names.join(reserved_df, names.columns, "left"))
    return materialize(
        map_files(
            files_df, folder, find_free_name, "_free_name string", names.columns
        ).dropna(subset="_free_name")
    )


def save_files(
    df: DataFrame,
    folder: str,
    open_row: Callable[[Row], BinaryIO],
    *,
    subfolders: Sequence[Column],
    keep: Sequence[str],
    on_conflict: str = "rename",
    now: dt.datetime | None = None,
    secrets: Sequence[str] = (),
    require_name: bool = True,
) -> DataFrame:
    """Eagerly save the stream that ``open_row`` returns for each row to ``<folder>/<subfolders>/<file_name>``.

    Rows with the same ``file_name`` must have different subfolders. ``on_conflict`` handles files left by an earlier
    run: ``rename`` adds a timestamp to the new name, ``overwrite`` replaces the file, ``skip`` keeps it, and ``error``
    fails the row. The conflict plan is materialized before any task writes, so retries are idempotent: a retried task
    overwrites its own files instead of treating them as conflicts, and returns the same names.

    Returns the ``keep`` columns, ``file_name``, ``saved_name``, the escaped ``path`` relative to the folder,
    ``n_bytes, sha256, error_text`` and ``success``. All ``secrets`` are redacted from error messages.
    """
    check_choice("on_conflict", on_conflict, CONFLICT_ACTIONS)

    def save_file(target: TaskFolder, row: Row) -> Row:
        action = on_conflict if row.get("_free_name") else "overwrite"
        if require_name and not row["file_name"]:
            raise FetchError("the file has no name")
        if action == "error":
            raise FetchError("the file exists already")
        name = row["_free_name"] if action == "rename" else row["file_name"] or ""
        path = _path(row, name)
        if action == "skip":
            return {
                "saved_name": name,
                "path": path,
                **_compute_size_and_checksum(_blocks(lambda: target.open(path))),
            }
        return {
            "saved_name": name,
            "path": path,
            **target.write(path, _blocks(lambda: open_row(row))),
        }

    def try_save_file(target: TaskFolder, row: Row) -> Row:
        try:
            return save_file(target, row)
        except FetchError as error:
            message = str(error)
            for secret in filter(None, secrets):
                message = message.replace(secret, "***")
            return {"error_text": message}

    segments = (
        coalesce(nullif(name.cast("string"), lit("")), lit("none"))
        for name in subfolders
    )
    files_df = df.withColumn("_subfolders", array(*segments).cast("array<string>"))
    join_keys = ["_subfolders", "file_name"]
    if on_conflict != "overwrite" and exists(df.sparkSession, folder):
        conflict_plan = _plan_conflict_renames(
            files_df.select(join_keys), folder, now or dt.datetime.now()
        )
        files_df = join_lookup(files_df, conflict_plan, join_keys, null_safe=True)
    results_df = map_files(
        files_df, folder, try_save_file, _RESULT_SCHEMA, [*keep, "file_name"]
    )
    return materialize(results_df.withColumn("success", isnull("error_text")))


def open_url(row: Row, headers: Mapping[str, str]) -> BinaryIO:
    """Open a row's HTTP or HTTPS ``url``. Headers are not forwarded on redirects, which may point to another host."""
    request = urllib.request.Request(row["url"])
    if request.type not in ("http", "https"):
        raise ValueError(f"the scheme {request.type} is not allowed")
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    return urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)


def open_archived_body(row: Row, headers: Mapping[str, str] | None = None) -> BinaryIO:
    """Open a row's ``body`` text as a binary stream, for tables of archived responses."""
    if row["body"] is None:
        raise FileNotFoundError("the file is gone")
    return pa.BufferReader(row["body"].encode())


def fetch_files(
    requests: DataFrame,
    folder: str,
    id_column: str,
    *,
    keep: Sequence[str] = (),
    user: str | None = None,
    password: str = "",
    opener: Opener = open_url,
    connections: int | None = None,
    file_name: Column | None = None,
) -> DataFrame:
    """Download each row's ``url`` to a subfolder named after its ID. The file name defaults to the last URL segment.

    Returns the ``save_files`` results; a failed download is recorded and doesn't stop the others. ``user`` and
    ``password`` are sent as basic authentication and never appear in the query plan or the result. A URL table is much
    smaller than its downloads, so it is repartitioned across all cores, or into ``connections`` tasks if given.
    """
    token = base64.b64encode(f"{user}:{password}".encode()).decode()
    headers = {} if user is None else {"Authorization": f"Basic {token}"}
    n_cores = requests.sparkSession.sparkContext.defaultParallelism
    n_tasks = connections or max(
        n_cores, ceil_div(requests.count(), DOWNLOADS_PER_TASK)
    )
    name = substring_index("url", "/", -1) if file_name is None else file_name
    return save_files(
        requests.repartition(n_tasks, named(id_column)).withColumn("file_name", name),
        folder,
        lambda row: opener(row, headers),
        subfolders=[folder_shard(named(id_column)), named(id_column)],
        keep=[id_column, *keep],
        on_conflict="overwrite",
        secrets=[token, password] if headers else [],
    )


def list_saved_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the non-empty files in an externally populated folder, in the download manifest format."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        substr("path", lit(len(qualify_path(spark, folder)) + 2)).alias("path"),
        col("length").alias("n_bytes"),
        lit(True).alias("success"),
    )


def read_saved_files(
    manifest: DataFrame, folder: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Return the successful ``save_files`` rows for ``folder``, with each file's full text as ``body``.

    For files that may be too large for a single column value, use ``TextBlocks.from_saved``.
    """

    def read_body(source: TaskFolder, row: Row) -> Row:
        with source.open(row["path"]) as file:
            return {"body": file.read().decode(encoding, "replace")}

    n_tasks = estimate_task_count(
        manifest.sparkSession, manifest.agg(F.sum("n_bytes")).first()[0] or 0
    )
    return map_files(
        manifest.where("success").repartition(n_tasks, "path"),
        folder,
        read_body,
        "body string",
    )
