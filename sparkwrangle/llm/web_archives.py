"""Write and read web pages as dictionary-compressed WARC archives with deduplicated payloads.

A first pass over the digests finds duplicate payloads and picks the canonical page for each. The compression
dictionary is then trained on a bounded sample of the records. Each task streams its rows into one archive, which is
committed atomically under a name derived only from the partition ID, so a retried task overwrites its own file.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    octet_length,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from sparkwrangle import storage
from sparkwrangle.llm import warc_format
from sparkwrangle.llm.batches import Columns, map_batches
from sparkwrangle.llm.documents import stage, stage_with_row_id
from sparkwrangle.llm.warc_format import BLANK_LINE, DamagedArchiveError, Record, base32
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.sizing import estimate_task_count
from sparkwrangle.sources.downloads import TaskFolder

EXTENSION = ".warc.zst"
DICTIONARY_BYTES = 110 * 1024
SAMPLE_BYTES = 8 * 2**20
NO_URL = "about:blank"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Sampled payloads are truncated to this size for dictionary training only. Archived records are stored in full.
_SAMPLED_BYTES_PER_RECORD = 128 * 1024
_HEADER_BYTES = 500
_BATCH_BYTES = 8 * 2**20
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, refers_to_record string, "
    "page_id long, url string, payload_digest string, payload_bytes long, payload binary"
)


@dataclass(frozen=True)
class _CrawlContext:
    """Metadata shared by all records in one write.

    Response IDs are derived from the payload digest, so revisits can reference them without a lookup.
    """

    folder: str
    date: str

    def record_id(self, name: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.folder}#{self.date}/{name}')}>"

    def info(self, archive: str) -> Record:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self.record_id(archive),
            "WARC-Date": self.date,
        }
        fields |= {"WARC-Filename": archive, "Content-Type": "application/warc-fields"}
        return Record(
            fields, b"software: sparkwrangle\r\nformat: WARC File Format 1.1\r\n"
        )

    def capture(self, row: Mapping[str, Any], revisit_key: str) -> Record:
        """Build the response or revisit record for a ``_plan_records`` row. Both include the page's HTTP header."""
        response_id = self.record_id(row["content"].hex())
        if row["is_response"]:
            fields = {"WARC-Type": "response", "WARC-Record-ID": response_id}
        else:
            fields = {
                "WARC-Type": "revisit",
                "WARC-Record-ID": self.record_id(revisit_key),
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": response_id,
                "WARC-Refers-To-Target-URI": _target(row["first_url"]),
                "WARC-Refers-To-Date": self.date,
                "WARC-Truncated": "length",
            }
        fields |= {
            "WARC-Date": self.date,
            "WARC-Target-URI": _target(row["url"]),
            "WARC-Payload-Digest": f"sha1:{base32(row['sha1'])}",
            "Page-ID": row["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['n_bytes']}"
        return Record(fields, b"".join([header.encode(), BLANK_LINE, row["payload"]]))


def _target(url: str | None) -> str:
    return _INVALID_URL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url or NO_URL)


def _capture_sort_key() -> Column:
    return struct(isnull("page_id").alias("unnamed"), "page_id", "url")


def _plan_records(captures: DataFrame, digests: DataFrame) -> DataFrame:
    """Deduplicate payloads: add ``is_response`` and ``first_url``, and clear the ``payload`` of revisits."""
    key_counts = digests.groupBy("content", _capture_sort_key().alias("first")).agg(
        count("*").alias("n_tied")
    )
    canonical = F.min(struct("first", "n_tied")).alias("lead")
    n_rows = F.sum("n_tied").alias("n_rows")
    duplicates = stage(
        key_counts.groupBy("content")
        .agg(canonical, n_rows)
        .filter("n_rows > 1")
        .select("content", "lead.*")
    )
    is_canonical = coalesce(col("first") == _capture_sort_key(), lit(True))
    records = join_lookup(captures, duplicates, ["content"]).withColumn(
        "is_response", is_canonical
    )

    # Rows with the same ID, URL and payload need a materialised row ID as a tie-breaker.
    tied_digests = duplicates.filter(col("n_tied") > 1)
    if not tied_digests.isEmpty():
        tied_rows = stage_with_row_id(
            join_lookup(captures, tied_digests, ["content"], "inner").filter(
                is_canonical
            )
        )
        min_row_ids = stage(
            tied_rows.groupBy("content").agg(F.min("row_id").alias("winner"))
        )
        resolved = join_lookup(tied_rows, min_row_ids, ["content"]).withColumn(
            "is_response", col("row_id") == col("winner")
        )
        records = records.filter(
            ~is_canonical | (zeroifnull("n_tied") < 2)
        ).unionByName(resolved.select(records.columns))

    return records.select(
        "page_id",
        "url",
        "content",
        "is_response",
        col("first.url").alias("first_url"),
        unhex(sha1("payload")).alias("sha1"),
        octet_length("payload").alias("n_bytes"),
        when(col("is_response"), col("payload")).otherwise(lit(b"")).alias("payload"),
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _train_dictionary_on_sample(
    records: DataFrame, fraction: float, crawl: _CrawlContext, size: int, level: int
) -> bytes:
    """Train the dictionary in a single task on the given fraction of the distinct records.

    Samples that are too small are padded with ``warcinfo`` records.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        samples = sorted(
            crawl.capture(row, str(row["page_id"])).to_bytes() for row in _rows(batches)
        )
        samples += [
            crawl.info(f"{index}{EXTENSION}").to_bytes()
            for index in range(len(samples), 32)
        ]
        yield [[warc_format.train_dictionary(samples, size, level)]]

    sampled_df = records.filter(
        xxhash64("page_id", "url", "payload") / 2.0**64 + 0.5 <= fraction
    )
    training_df = sampled_df.withColumn(
        "payload", substring("payload", 1, _SAMPLED_BYTES_PER_RECORD)
    ).distinct()
    return bytes(
        map_batches(training_df.repartition(1), train, "dictionary binary").first()[0]
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch],
    crawl: _CrawlContext,
    dictionary: bytes,
    level: int,
) -> Iterator[Columns]:
    rows, counts = _rows(batches), {True: 0, False: 0}
    if (first_row := next(rows, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}{EXTENSION}"
    compress = warc_format.build_record_compressor(dictionary, level).compress
    with TaskFolder(crawl.folder).create(name) as file:
        file.write(warc_format.build_dictionary_frame(dictionary))
        file.write(compress(crawl.info(name).to_bytes()))
        for index, row in enumerate(itertools.chain([first_row], rows)):
            file.write(compress(crawl.capture(row, f"{name}/{index}").to_bytes()))
            counts[row["is_response"]] += 1
        n_bytes = file.tell()
    yield [[name], [counts[True]], [counts[False]], [n_bytes]]


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: dt.datetime | None = None,
    level: int = 3,
    dictionary_bytes: int = DICTIONARY_BYTES,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Archive ``page_id, url, html`` in a folder and return ``archive, n_responses, n_revisits, n_bytes`` per file.

    Each row becomes a record whose payload is its UTF-8 encoded HTML. Among rows with identical payloads, the one with
    the smallest ID is written as a response and the rest as revisits of it. Null IDs sort last, ties are broken by URL,
    and extra copies of a duplicate row also become revisits. The dictionary is trained on a hash-based sample of about
    ``sample_bytes`` of the records.

    Null HTML is written as an empty payload, and long payloads are not truncated. A null or empty URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns are ignored. Empty
    input writes no files. Raises ``FileExistsError`` if the folder already contains archives. ``captured_at`` sets the
    record timestamp and defaults to the current time.
    """
    spark = pages.sparkSession
    schema = "archive string, n_responses long, n_revisits long, n_bytes long"
    if storage.count_entries(spark, f"{folder}/*{EXTENSION}"):
        raise FileExistsError(f"{folder} holds archives already")
    storage.make_folder(spark, folder)
    timestamp = (captured_at or dt.datetime.now()).astimezone(dt.timezone.utc)
    crawl = _CrawlContext(
        storage.qualify_path(spark, folder), f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    )

    payload = coalesce(col("html"), lit("")).cast("binary")
    # Deduplicate on SHA-256. Records still store the conventional SHA-1, but it is vulnerable to collision attacks.
    content_hash = unhex(sha2(payload, 256)).alias("content")
    captures = pages.select(
        col("page_id").cast("long"), "url", content_hash, payload.alias("payload")
    )
    sampled_size = (
        least(octet_length("payload"), lit(_SAMPLED_BYTES_PER_RECORD)) + _HEADER_BYTES
    )
    digests = stage(
        captures.select("page_id", "url", "content", sampled_size.alias("size"))
    )
    total_bytes = digests.agg(F.sum("size")).first()[0]
    if not total_bytes:
        return spark.createDataFrame([], schema)

    records = _plan_records(captures, digests)
    dictionary = _train_dictionary_on_sample(
        records, sample_bytes / total_bytes, crawl, dictionary_bytes, level
    )
    return stage(
        map_batches(
            records,
            partial(_write_archive, crawl=crawl, dictionary=dictionary, level=level),
            schema,
        )
    )


def _record_to_row(record: Record, with_payload: bool) -> tuple:
    """Return the ``_RECORD_SCHEMA`` columns from ``record_id`` onward, recomputing the payload digest for responses."""
    get_field, payload = record.fields.get, None
    algorithm, _, digest = get_field("warc-payload-digest", "").partition(":")
    if get_field("warc-type") == "response":
        payload = record.block.partition(BLANK_LINE)[2]
        expected_digest = digest
        digest = base32(hashlib.sha1(payload).digest())
        if algorithm == "sha1" and expected_digest != digest:
            raise DamagedArchiveError(
                f"the payload of {get_field('warc-record-id')} doesn't have its stated digest"
            )
    record_fields = (
        get_field("warc-record-id"),
        get_field("warc-type"),
        get_field("warc-refers-to"),
    )
    page_fields = get_field("page-id") and int(get_field("page-id")), get_field(
        "warc-target-uri"
    )
    return (
        *record_fields,
        *page_fields,
        digest,
        None if payload is None else len(payload),
        payload if with_payload else None,
    )


def _read_archives(
    batches: Iterator[pa.RecordBatch], uri: str, with_payloads: bool
) -> Iterator[Columns]:
    folder = TaskFolder(uri)
    rows = []
    buffered_bytes = 0
    for name in (row["name"] for row in _rows(batches)):
        with io.BufferedReader(folder.open(name), 2**20) as file:
            try:
                for offset, length, record in warc_format.read_records(file):
                    if record.fields.get("warc-type") in ("response", "revisit"):
                        rows.append(
                            (
                                name,
                                offset,
                                length,
                                *_record_to_row(record, with_payloads),
                            )
                        )
                        buffered_bytes += len(record.block) + _HEADER_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
            except DamagedArchiveError as error:
                raise DamagedArchiveError(f"{name} is damaged: {error}") from error
    if rows:
        yield list(zip(*rows))


def read_archives(
    spark: SparkSession, folder: str, *, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from a folder's archives as stored. Fails on a corrupt archive.

    The columns are ``archive, offset, length`` (the location of the record's frame), ``record_id, record_type,
    refers_to_record, page_id, url, payload_digest``, and, for responses, ``payload_bytes`` and ``payload``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(folder)
    )
    n_files, n_bytes = files.agg(count("*"), zeroifnull(F.sum("length"))).first()
    names = files.select(substring_index("path", "/", -1).alias("name"))
    # Range partitioning distributes a small number of files evenly, whereas hash partitioning would be skewed.
    partitioned_names = names.repartitionByRange(
        max(1, min(n_files, estimate_task_count(spark, n_bytes))), "name"
    )
    read_partition = partial(
        _read_archives,
        uri=storage.qualify_path(spark, folder),
        with_payloads=with_payloads,
    )
    return map_batches(partitioned_names, read_partition, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit from ``read_archives`` with its response's payload, size and page ID (as ``refers_to``).

    All three remain null if the referenced response is not in ``records``.
    """
    records = stage(records)
    referenced_ids = (
        records.select(col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    responses = records.filter(col("record_type") == "response").join(
        referenced_ids, "record_id", "left_semi"
    )
    original = any_value(struct("page_id", "payload_bytes", "payload")).alias(
        "original"
    )
    originals = stage(
        responses.groupBy(col("record_id").alias("refers_to_record")).agg(original)
    )
    revisits = join_lookup(
        records.filter(col("record_type") == "revisit"), originals, ["refers_to_record"]
    )
    column_mapping = {
        "payload_bytes": "payload_bytes",
        "payload": "payload",
        "refers_to": "page_id",
    }
    resolved = revisits.withColumns(
        {name: col("original")[source] for name, source in column_mapping.items()}
    )
    return records.filter(col("record_type") == "response").unionByName(
        resolved.drop("original"), True
    )
