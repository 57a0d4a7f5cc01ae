"""Cluster near-duplicates using SimHash fingerprints (Charikar, 2002) and a pigeonring filter (Qin and Xiao, 2018).

Arrange a fingerprint's ``m`` segments in a ring. If two fingerprints differ in at most ``k`` bits, there is a segment
from which every chain of ``l`` consecutive segments differs in at most ``l * k / m`` bits. Fingerprints are bucketed
by the segments that match exactly in such a chain. Candidate pairs are pruned by the chain's cumulative bit budgets,
then verified by full Hamming distance. Each distinct fingerprint is searched once, however many documents share it.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
)

from sparkwrangle.llm.batches import Columns, map_texts
from sparkwrangle.llm.documents import (
    id_order,
    deduplicate_documents,
    select_keyed_texts,
    stage,
    stage_with_row_id,
)
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.linking import connected_components

BITS = 64
HASH_SEED = 42
# Buckets with more fingerprints than this are connected through midpoints, at a cost linear in the bucket size.
LARGE_BUCKET_THRESHOLD = 32


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed SimHash fingerprint. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _mask(bits: int) -> Column:
    return lit(bits - 2**BITS if bits >> (BITS - 1) else bits).cast("long")


@dataclass(frozen=True)
class Ring:
    """Pigeonring segments and bit budgets. A maximum distance of 2 gives five segments and ten keys of about 38 bits."""

    max_distance: int

    @property
    def size(self) -> int:
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> list[int]:
        """The maximum number of differing bits for chains of 1, 2, ... segments, excluding the full ring."""
        return [
            length * self.max_distance // self.size
            for length in range(1, max(self.size, 2))
        ]

    def chain(self, start: int) -> list[int]:
        """Return the bit masks of the segments in the longest chain beginning at ``start``."""
        segments = [(start + step) % self.size for step in range(len(self.budgets))]
        return [
            2 ** (BITS * (segment + 1) // self.size)
            - 2 ** (BITS * segment // self.size)
            for segment in segments
        ]

    def keys(self) -> list[tuple[int, int]]:
        """Return ``(start, mask of matching bits)`` for each start and each mismatch pattern within the budgets."""
        mismatch_patterns = [
            pattern
            for pattern in combinations(range(len(self.budgets)), self.budgets[-1])
            if all(
                n_mismatches <= self.budgets[step]
                for n_mismatches, step in enumerate(pattern, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    mask
                    for step, mask in enumerate(self.chain(start))
                    if step not in pattern
                ),
            )
            for start in range(self.size)
            for pattern in mismatch_patterns
        ]

    def within_budgets(self, diff_bits: Column, start: Column) -> Column:
        """Check whether every chain beginning at ``start`` is within its budget of differing bits."""
        masks_by_length = zip(
            *(accumulate(self.chain(segment)) for segment in range(self.size))
        )
        checks = [
            bit_count(diff_bits.bitwiseAND(get(array(*map(_mask, masks)), start)))
            <= budget
            for masks, budget in zip(masks_by_length, self.budgets)
        ]
        return functools.reduce(operator.and_, checks)


def _small_bucket_edges(members: DataFrame, ring: Ring) -> DataFrame:
    """Build edges within small buckets. Candidates are filtered before the explode, so only matches become rows."""

    def is_match(other: Column) -> Column:
        diff_bits = other.bitwiseXOR(col("a"))
        is_candidate = (other > col("a")) & ring.within_budgets(diff_bits, col("start"))
        return is_candidate & (bit_count(diff_bits) <= ring.max_distance)

    buckets = members.groupBy("table", "key", "start").agg(
        collect_list("fingerprint").alias("members")
    )
    exploded = buckets.select("start", "members", explode("members").alias("a"))
    return exploded.select("a", explode(F.filter("members", is_match)).alias("b"))


def _large_bucket_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for large buckets that give the same connected components as an all-pairs comparison.

    Two fingerprints within ``max_distance`` reach a midpoint by each flipping at most half that many bits, rounded up.
    Both are then within ``max_distance`` of the fingerprint nearest that midpoint, so a star graph centred on it
    connects them.
    """
    flip_masks = [(1 << bit, (1 << bit) - 1) for bit in range(BITS)] + [(0, 0)]
    flips = array(
        *(
            struct(_mask(bit).alias("bit"), _mask(lower).alias("lower"))
            for bit, lower in flip_masks
        )
    )
    midpoints = members.groupBy("fingerprint").agg(bit_or("varying").alias("free"))
    midpoints = midpoints.withColumn("point", col("fingerprint"))
    for _ in range((max_distance + 1) // 2):
        allowed_flips = F.filter(
            flips, lambda flip: flip["bit"].bitwiseAND(col("free")) == flip["bit"]
        )
        midpoints = midpoints.select("*", inline(allowed_flips)).select(
            "fingerprint",
            col("free").bitwiseAND(col("lower")).alias("free"),
            col("point").bitwiseXOR(col("bit")).alias("point"),
        )
    sort_key = struct(
        bit_count(col("point").bitwiseXOR(col("fingerprint"))).alias("flips"),
        "fingerprint",
    )
    stars = midpoints.groupBy("point").agg(
        sort_array(collect_list(sort_key))["fingerprint"].alias("members")
    )
    hub = col("members")[0]
    neighbours = F.filter(
        "members",
        lambda other: bit_count(other.bitwiseXOR(hub)).between(1, max_distance),
    )
    return stars.select(hub.alias("a"), explode(neighbours).alias("b"))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Build enough edges (``a, b``) between distinct fingerprints to connect every pair within ``max_distance``."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")
    ring = Ring(max_distance)
    bucket_keys = [
        struct(
            lit(table).alias("table"),
            col("fingerprint").bitwiseAND(_mask(key_mask)).alias("key"),
            lit(start).alias("start"),
        )
        for table, (start, key_mask) in enumerate(ring.keys())
    ]
    keyed = fingerprints.select("fingerprint", inline(array(*bucket_keys)))
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets = keyed.groupBy("table", "key").agg(
        count("*").alias("size"), varying_bits.alias("varying")
    )
    members = stage(
        join_lookup(
            keyed, stage(buckets.filter(col("size") > 1)), ["table", "key"], "inner"
        )
    )
    is_large = col("size") > bucket_threshold
    edges = _small_bucket_edges(members.filter(~is_large), ring).union(
        _large_bucket_edges(members.filter(is_large), max_distance)
    )
    return edges.distinct()


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, component_id, kept`` for every row.

    Near-duplicates are grouped into connected components. A component's id is its smallest ``doc_id``, and is null only
    if all its ids are null. Exactly one row per component is ``kept``, even among identical rows. Texts are
    ASCII-lowercased. A text with fewer than ``shingle_words`` words is one shingle; a null or blank text has
    fingerprint zero and is matched like any other. Long texts use all their shingles. Other columns are ignored, and
    empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    fingerprints = stage_with_row_id(
        map_texts(select_keyed_texts(docs), compute_fingerprints, "fingerprint long")
    )
    vertices = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*id_order(), "row_id")).alias("first")
        )
    )
    roots = connected_components(
        stage(build_fingerprint_edges(vertices, max_distance))
    ).toDF("fingerprint", "root")
    with_roots = stage(join_lookup(vertices, roots, ["fingerprint"]))
    canonical = stage(
        with_roots.filter(col("root").isNotNull())
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    assignments = join_lookup(
        with_roots.withColumn("root", coalesce("root", "fingerprint")),
        canonical,
        ["root"],
    )
    assignments = stage(
        assignments.select("fingerprint", coalesce("leader", "first").alias("leader"))
    )
    return join_lookup(fingerprints, assignments, ["fingerprint"], "inner").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("row_id") == col("leader.row_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each component, with all its columns."""
    return deduplicate_documents(
        docs,
        find_near_duplicates(
            docs, shingle_words=shingle_words, max_distance=max_distance
        ),
    )
