"""Removes passages that occur more than once in a corpus (Lee et al., 2022), with a distributed suffix sort.

Suffixes are sorted by leading token, then by their shift relative to it, then by their first ``min_bytes`` bytes, which
makes equal strings adjacent. Consecutive suffixes in a text share a token, so they are shuffled as one contiguous slice
of text (a *stretch*) instead of ``min_bytes`` bytes each.

1. Count the tokens. A suffix whose token occurs once has no duplicate and can skip the sort.
2. Range-partition the remaining suffixes into equal-sized buckets using sampled splitters. A tie-breaker handles skew
   by letting a hot key, such as a string found in a third of all documents, span several buckets.
3. Sort each bucket with multikey quicksort. A splitter's suffix is sent to both adjacent buckets, so that neighbours
   are also compared across bucket boundaries.
4. If a token has more suffixes in a bucket than fit in memory, sort them block by block. Its distinct suffixes then go
   through steps 2 and 3 again, each with a hash of all its bytes as the token.

Hashes are only used to co-locate suffixes. Equality is always checked on the bytes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    first,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from sparkwrangle.llm.batches import (
    Columns,
    split_batches,
    flatten_bytes,
    map_batches,
    positions_to_rows,
)
from sparkwrangle.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    stage,
    stage_with_row_id,
)
from sparkwrangle.llm.suffix_sorting import (
    KEY_BYTES,
    find_suffix_runs,
    mark_duplicate_suffixes,
)
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.sizing import ceil_div

SUFFIXES_PER_BUCKET = 16_000_000
# Caps the sample size. Regardless of bucket size, a task holds only about SORT_BYTES in memory at a time.
MAX_BUCKETS = 32_768
SORT_BYTES = 16 * 2**20
_SAMPLES_PER_BUCKET = 12
_STRETCH_CACHE_SIZE = 100_000

_POSITION_SCHEMA = "doc_id long, text_hash long, start int"
_STRETCH_SCHEMA = f"{_POSITION_SCHEMA}, count int, shift int, token long, bytes binary"

Batches = Iterator[pa.RecordBatch]
SortKey = tuple[int, int, bytes, int]


def _stretch_tokens(batches: Batches, length: int) -> Iterator[Columns]:
    for batch in split_batches(batches):
        runs = find_suffix_runs(batch["text"], length)
        yield [
            *batch.select(DOCUMENT_KEY).take(runs.row).columns,
            runs.start,
            runs.token,
        ]


def _unique_stretch_starts(texts: DataFrame, length: int) -> DataFrame:
    """Return, per document, the start offsets of the stretches whose token is unique in the corpus."""
    tokens = map_batches(
        texts,
        partial(_stretch_tokens, length=length),
        f"{_POSITION_SCHEMA}, token long",
    )
    position_cols = [first(name).alias(name) for name in (*DOCUMENT_KEY, "start")]
    unique_tokens = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("uses"), *position_cols)
        .filter(col("uses") == 1)
    )
    return unique_tokens.groupBy(*DOCUMENT_KEY).agg(collect_list("start").alias("lone"))


def _shared_stretches(batches: Batches, length: int) -> Iterator[Columns]:
    """Yield stretches that may repeat. Copies after the second in a task are known duplicates and omit their bytes."""
    occurrences: Counter[bytes] = Counter()
    for batch in split_batches(batches):
        if len(occurrences) > _STRETCH_CACHE_SIZE:
            occurrences.clear()
        texts = batch["text"].to_pylist()
        unique_starts = [set(starts or ()) for starts in batch["lone"].to_pylist()]
        candidates, duplicates = [], []
        for row, start, count, shift, token in zip(
            *map(memoryview, find_suffix_runs(batch["text"], length))
        ):
            if start in unique_starts[row]:
                continue
            stretch = texts[row][start : start + count + length - 1]
            occurrences[stretch] += 1
            if occurrences[stretch] <= 2:
                candidates.append((row, start, count, shift, token, stretch))
            elif (
                duplicates
                and duplicates[-1][0] == row
                and duplicates[-1][1] + duplicates[-1][2] == start
            ):
                duplicates[-1][2] += count
            else:
                duplicates.append([row, start, count, None, None, None])
        if candidates or duplicates:
            rows, *columns = zip(*candidates, *duplicates)
            yield [*batch.select(DOCUMENT_KEY).take(list(rows)).columns, *columns]


def _sample_splitters(
    stretches: DataFrame, length: int, buckets: int | None
) -> list[SortKey]:
    """Pick distinct, evenly spaced sort keys from a uniform sample of the suffixes."""
    n_suffixes = stretches.agg(F.sum("count")).first()[0] or 1
    min_buckets = int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(
        MAX_BUCKETS,
        buckets or max(min_buckets, ceil_div(n_suffixes, SUFFIXES_PER_BUCKET)),
    )
    step = lit(ceil_div(n_suffixes, buckets * _SAMPLES_PER_BUCKET))
    sampled = stretches.withColumn("first", pmod("tie", step)).filter(
        col("first") < col("count")
    )
    sampled = sampled.withColumn(
        "at", explode(sequence("first", col("count") - 1, step))
    )
    prefix = substring("bytes", col("at").cast("int") + 1, lit(length))
    sample_rows = (
        sampled.select("token", col("shift") + col("at"), prefix, "tie")
        .distinct()
        .collect()
    )
    keys = sorted(
        (token, shift, bytes(text), tie_breaker)
        for token, shift, text, tie_breaker in sample_rows
    )
    return keys[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]


def _partition_stretch(
    stretch: dict, splitters: list[SortKey], length: int
) -> Iterator[tuple]:
    """Yield the part of a stretch that falls into each bucket. Bucket boundaries are inclusive at both ends."""
    first_offsets, last_offsets = {}, {}
    for offset in range(stretch["count"]):
        key = (
            stretch["token"],
            stretch["shift"] + offset,
            stretch["bytes"][offset : offset + length],
            stretch["tie"],
        )
        for bucket in range(
            bisect_left(splitters, key), bisect_right(splitters, key) + 1
        ):
            first_offsets.setdefault(bucket, offset)
            last_offsets[bucket] = offset
    for bucket, offset in first_offsets.items():
        position = stretch["doc_id"], stretch["text_hash"], stretch["start"] + offset
        text = stretch["bytes"][offset : last_offsets[bucket] + length]
        yield *position, stretch["shift"] + offset, stretch["token"], text, stretch[
            "row_id"
        ], bucket


def _assign_buckets(
    batches: Batches, splitters: list[SortKey], length: int
) -> Iterator[Columns]:
    """Add the bucket column. The token determines the bucket, unless a splitter has the same token."""
    splitter_tokens = np.array([token for token, *_ in splitters], np.int64)
    for batch in split_batches(batches, "bytes"):
        tokens = batch["token"].to_numpy()
        buckets = np.searchsorted(splitter_tokens, tokens)
        in_one_bucket = buckets == np.searchsorted(splitter_tokens, tokens, "right")
        yield [
            *batch.drop_columns(["count", "tie"]).filter(in_one_bucket).columns,
            buckets[in_one_bucket],
        ]
        if to_split := batch.filter(~in_one_bucket).to_pylist():
            yield list(
                zip(
                    *(
                        part
                        for stretch in to_split
                        for part in _partition_stretch(stretch, splitters, length)
                    )
                )
            )


def _blocks(batches: Batches, max_bytes: int) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Regroup token-sorted batches into blocks, flagging whether each block has all the rows for its tokens."""
    buffer, current_token, is_complete = [], None, True
    for batch in split_batches(batches, "bytes", max_bytes):
        tokens = batch["token"].to_numpy()
        group_end = int((tokens == current_token).sum())
        last_group_start = int(np.searchsorted(tokens, tokens[-1]))
        buffer.append(batch[:group_end])
        if group_end < len(tokens):
            yield pa.concat_batches(buffer), is_complete
            yield batch[group_end:last_group_start], True
            buffer, current_token, is_complete = (
                [batch[last_group_start:]],
                tokens[-1],
                True,
            )
        if sum(len(flatten_bytes(part["bytes"])[0]) for part in buffer) > max_bytes:
            yield pa.concat_batches(buffer), False
            buffer, is_complete = [], False
    if buffer:
        yield pa.concat_batches(buffer), is_complete


def _distinct_suffixes(
    block: pa.RecordBatch, length: int, seed: int
) -> Iterator[Columns]:
    """Deduplicate the block's suffixes and emit each as a single-suffix stretch."""
    seen: set[bytes] = set()
    for batch in split_batches([block], "bytes"):
        if len(seen) > _STRETCH_CACHE_SIZE:
            seen.clear()
        rows = []
        for stretch in batch.to_pylist():
            for offset in range(len(stretch["bytes"]) - length + 1):
                if (text := stretch["bytes"][offset : offset + length]) not in seen:
                    seen.add(text)
                    position = (
                        stretch["doc_id"],
                        stretch["text_hash"],
                        stretch["start"] + offset,
                    )
                    rows.append(
                        (
                            *position,
                            1,
                            0,
                            xxhash.xxh3_64_intdigest(text, seed) >> 1,
                            text,
                            stretch["row_id"],
                        )
                    )
        if rows:
            yield list(zip(*rows))


def _sort_bucket(
    batches: Batches, length: int, sort_bytes: int, seed: int
) -> Iterator[Columns]:
    """Yield stretches with a null token for confirmed duplicates, and with a token for those needing another pass."""
    for block, is_complete in _blocks(batches, sort_bytes):
        if not block.num_rows:
            continue
        is_duplicate = mark_duplicate_suffixes(
            block["token"].to_numpy(), block["shift"].to_numpy(), block["bytes"], length
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        _, offsets = flatten_bytes(block["bytes"])
        rows = positions_to_rows(run_starts, offsets)
        starts = block["start"].to_numpy()[rows] + run_starts - offsets[rows]
        yield [
            *block.select(DOCUMENT_KEY).take(rows).columns,
            starts,
            run_ends - run_starts,
            *[pa.nulls(len(rows))] * 4,
        ]
        if not is_complete:
            yield from _distinct_suffixes(block, length, seed)


def _partition_by_bucket(
    stretches: DataFrame, length: int, buckets: int | None
) -> DataFrame:
    """Range-partition the stretches on sampled splitters, one bucket per partition, and sort each by token."""
    stretches = stretches.withColumn("tie", xxhash64("row_id", "start"))
    splitters = _sample_splitters(stretches, length, buckets)
    assign_fn = partial(_assign_buckets, splitters=splitters, length=length)
    bucketed = map_batches(
        stretches,
        assign_fn,
        f"{_POSITION_SCHEMA}, shift int, token long, bytes binary, row_id long, bucket int",
    )
    return bucketed.repartitionById(len(splitters) + 1, "bucket").sortWithinPartitions(
        "token"
    )


def _find_repeated_runs(
    texts: DataFrame, length: int, buckets: int | None, sort_bytes: int
) -> DataFrame:
    """Return, per document, the ``runs`` of positions at which a repeated string starts."""
    joined = join_lookup(
        texts,
        stage(_unique_stretch_starts(texts, length)),
        DOCUMENT_KEY,
        null_safe=True,
    )
    passes = [
        stage_with_row_id(
            map_batches(
                joined, partial(_shared_stretches, length=length), _STRETCH_SCHEMA
            )
        )
    ]
    is_pending = col("token").isNotNull()
    pending = passes[0].filter(is_pending)
    while not pending.isEmpty():
        sort_fn = partial(
            _sort_bucket, length=length, sort_bytes=sort_bytes, seed=len(passes)
        )
        passes.append(
            stage(
                map_batches(
                    _partition_by_bucket(pending, length, buckets),
                    sort_fn,
                    f"{_STRETCH_SCHEMA}, row_id long",
                )
            )
        )
        # Both adjacent buckets may emit a splitter's suffix. Deduplicate so that it doesn't match itself.
        pending = stage(passes[-1].filter(is_pending).distinct())
    duplicates = reduce(DataFrame.union, passes).filter(~is_pending)
    return duplicates.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "count"))).alias("runs")
    )


def _remove_spans(batches: Batches, length: int) -> Iterator[Columns]:
    for batch in split_batches(batches):
        sizes, removed_spans, cleaned_texts = [], [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
            bounds: list[int] = []
            for run in runs or ():
                end = run["start"] + run["count"] + length - 1
                if bounds and run["start"] <= bounds[-1]:
                    bounds[-1] = max(bounds[-1], end)
                else:
                    bounds += [run["start"], end]
            sizes.append(len(text))
            removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
                )
            )
        yield [batch["doc_id"], sizes, removed_spans, cleaned_texts]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    buckets: int | None = None,
    sort_bytes: int = SORT_BYTES,
) -> DataFrame:
    """Remove repeated passages and return ``doc_id, n_bytes, removed, kept`` for every row.

    ``removed`` holds the maximal removed spans as UTF-8 byte offsets. ``kept`` holds the remaining text, and is binary
    because a span may end in the middle of a character.

    A byte is removed if it is covered by a ``min_bytes``-long substring that also starts anywhere else in the input,
    including at an overlapping position in the same text. All occurrences are removed, so duplicate rows lose their
    text in every copy. Null, empty and shorter texts are unchanged, and long texts are searched in full. ``buckets``
    and ``sort_bytes`` only affect how the work is partitioned. Other columns are ignored. Empty input returns no rows.
    """
    if not KEY_BYTES <= min_bytes <= sort_bytes:
        raise ValueError(f"min_bytes must be from {KEY_BYTES} to sort_bytes")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    runs = stage(_find_repeated_runs(texts, min_bytes, buckets, sort_bytes))
    texts_with_runs = join_lookup(texts, runs, DOCUMENT_KEY, null_safe=True)
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts_with_runs, partial(_remove_spans, length=min_bytes), schema
    )
