"""Finds exact duplicates using content-defined chunking. A text's recipe is the ordered list of its chunk ids.

Recipes are about 1/60 the size of the text, and equal recipes imply equal texts provided that no chunk ids collide.
Only an id used more than once can collide, so only those chunks are shuffled for a byte comparison, after map-side
deduplication.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from sparkwrangle.llm.batches import (
    GOLDEN_RATIO_64,
    Columns,
    split_batches,
    sliding_uint64_view,
    map_batches,
    map_texts,
)
from sparkwrangle.llm.bloom import BloomFilter
from sparkwrangle.llm.documents import (
    id_order,
    deduplicate_documents,
    select_keyed_texts,
    stage,
    stage_with_row_id,
    text_or_empty,
)
from sparkwrangle.operators.joins import join_lookup

WHITE_SPACE = b" \t\n\v\f\r"
_MAX_ID_BYTES = 16
_FILTER_BITS_PER_ID = 16
# The seed of Spark's xxhash64.
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class Chunker:
    """Removes the ``ignored`` ASCII characters from a text, splits it into chunks and hashes each chunk to an id."""

    ignored: bytes = WHITE_SPACE
    mean_bytes: int = 1024
    id_bytes: int = _MAX_ID_BYTES
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.mean_bytes < 8
            or not 1 <= self.id_bytes <= _MAX_ID_BYTES
            or not self.ignored.isascii()
        ):
            raise ValueError(
                f"mean_bytes must be at least 8, id_bytes from 1 to {_MAX_ID_BYTES}, and ignored ASCII"
            )

    def cut(self, text: bytes) -> list[bytes]:
        """Split where the hash of the next eight bytes is below a threshold, so edits only shift nearby boundaries."""
        text = text.translate(None, self.ignored)
        candidates = np.flatnonzero(
            sliding_uint64_view(text) * GOLDEN_RATIO_64
            < np.uint64(2**64 // self.mean_bytes)
        )
        boundaries = candidates[
            np.diff(candidates, prepend=0) >= self.mean_bytes // 8
        ].tolist()
        max_bytes = 8 * self.mean_bytes
        return [
            text[offset : min(offset + max_bytes, end)]
            for start, end in pairwise([0, *boundaries, len(text)])
            for offset in range(start, end, max_bytes)
        ]

    def identify(self, chunk: bytes) -> bytes:
        return xxhash.xxh3_128_digest(chunk, self.seed)[: self.id_bytes]


DEFAULT_CHUNKER = Chunker()


def build_chunk_store(
    docs: DataFrame,
    chunker: Chunker = DEFAULT_CHUNKER,
    id_filter: BloomFilter | None = None,
) -> DataFrame:
    """Return ``chunk_id, chunk, uses, verified``. An id is verified if all chunks with that id are byte-identical.

    ``id_filter`` is a Bloom filter on the ``xxhash64`` of chunk ids. Chunks it rejects are dropped before the shuffle.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            chunks = [
                chunk
                for text in batch["text"].to_pylist()
                for chunk in chunker.cut(text)
            ]
            ids = [chunker.identify(chunk) for chunk in chunks]
            hashes = (
                xxhash.xxh64_intdigest(chunk_id, _SPARK_HASH_SEED) for chunk_id in ids
            )
            indices = (
                id_filter.passing(np.fromiter(hashes, np.uint64))
                if id_filter
                else range(len(ids))
            )
            yield [[ids[i] for i in indices], [chunks[i] for i in indices]]

    chunks = map_batches(
        docs.select(text_or_empty().cast("binary").alias("text")),
        chunk_batches,
        "chunk_id binary, bytes binary",
    )
    return chunks.groupBy("chunk_id").agg(
        F.min("bytes").alias("chunk"),
        count("*").alias("uses"),
        (F.min("bytes") == F.max("bytes")).alias("verified"),
    )


def build_chunk_recipes(
    docs: DataFrame, chunker: Chunker = DEFAULT_CHUNKER
) -> DataFrame:
    """Return ``doc_id, text_hash, n_chars, recipe, text_sha256``. Recipe chunks concatenate to the normalised text."""

    def chunk_and_hash(texts: pa.Array) -> Columns:
        chunked_texts = [chunker.cut(text) for text in texts.to_pylist()]
        return [
            [[chunker.identify(chunk) for chunk in chunks] for chunks in chunked_texts],
            [hashlib.sha256(b"".join(chunks)).hexdigest() for chunks in chunked_texts],
        ]

    texts = select_keyed_texts(docs, length(text_or_empty()).alias("n_chars"))
    return map_texts(texts, chunk_and_hash, "recipe array<binary>, text_sha256 string")


def find_reused_chunks(
    docs: DataFrame, recipes: DataFrame, chunker: Chunker = DEFAULT_CHUNKER
) -> DataFrame:
    """Build the chunk store for ids that occur more than once in ``recipes``, plus Bloom filter false positives.

    The filter size is capped, so the false positive rate rises beyond roughly ten million reused ids. This costs time
    but never causes a chunk to skip verification.
    """
    by_hash = recipes.select(explode("recipe").alias("chunk_id")).groupBy(
        xxhash64("chunk_id").alias("id_hash")
    )
    reused = stage(by_hash.count().filter(col("count") > 1))
    return build_chunk_store(
        docs,
        chunker,
        BloomFilter.of(reused, col("id_hash"), _FILTER_BITS_PER_ID * reused.count()),
    )


def build_verified_recipes(
    docs: DataFrame, chunker: Chunker = DEFAULT_CHUNKER
) -> DataFrame:
    """Stage the chunk recipes with a ``row_id``, retrying with wider ids and a new seed until no chunk ids collide."""
    while True:
        recipes = stage_with_row_id(build_chunk_recipes(docs, chunker))
        if stage(
            find_reused_chunks(docs, recipes, chunker)
            .filter(~col("verified"))
            .select("chunk_id")
        ).isEmpty():
            return recipes
        chunker = replace(
            chunker,
            id_bytes=min(2 * chunker.id_bytes, _MAX_ID_BYTES),
            seed=chunker.seed + 1,
        )


def find_exact_duplicates(
    docs: DataFrame, chunker: Chunker = DEFAULT_CHUNKER
) -> DataFrame:
    """Return ``doc_id, text_hash, keep_id, group_size, kept, text_sha256`` for every input row.

    Texts are compared after removing the chunker's ignored characters, so null, empty and blank texts form one group.
    The row with the most code points is kept, with ties broken by smallest id. Exactly one row per group is flagged
    ``kept``, even among identical rows. ``text_sha256`` is the digest of the full normalised text, regardless of
    length. Other columns are ignored, and empty input returns no rows.
    """
    recipes = build_verified_recipes(docs, chunker)
    sort_key = struct((-col("n_chars")).alias("shortness"), *id_order(), "row_id")
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    joined = join_lookup(
        recipes, stage(groups.filter(col("group_size") > 1)), ["recipe"]
    )
    is_unique = col("group_size").isNull()
    return joined.select(
        "doc_id",
        "text_hash",
        when(is_unique, col("doc_id")).otherwise(col("best.doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row_id") == col("best.row_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunker: Chunker = DEFAULT_CHUNKER
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their original columns."""
    return deduplicate_documents(docs, find_exact_duplicates(docs, chunker))
