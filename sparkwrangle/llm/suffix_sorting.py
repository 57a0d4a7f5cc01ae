"""NumPy routines for suffix sorting: computing leading tokens and sorting the suffixes within a bucket."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sparkwrangle.llm.batches import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    flatten_bytes,
    ranges,
    positions_to_rows,
    run_starts,
    mix64,
)

KEY_BYTES = 8
SUFFIXES_PER_SORT = 250_000
_POSITION_MASK = np.uint64(2**32 - 1)


class SuffixRuns(NamedTuple):
    """Runs of ``count`` consecutive suffixes sharing a leading ``token``, starting at offset ``start`` in text ``row``.

    ``shift`` is the offset of the first suffix relative to the start of the token, so it is never positive.
    """

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    shift: np.ndarray
    token: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_suffix_runs(texts: pa.Array, length: int) -> SuffixRuns:
    """Assign a leading token to each suffix of at least ``length`` bytes, based only on its first ``length`` bytes.

    The token hashes a quarter of those bytes, starting at the position with the smallest hash (a minimizer; Roberts
    et al., 2004). Adjacent suffixes usually share a token, so they are returned as runs.
    """
    data, offsets = flatten_bytes(texts)
    token_bytes = max(KEY_BYTES, length // 4)
    words = sliding_uint64_view(data)
    ranks = (words * GOLDEN_RATIO_64) & ~_POSITION_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    min_ranks = _sliding_minimum(ranks, length - token_bytes + 1)

    valid_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts(min_ranks), offsets, valid_ends]))
    boundaries = boundaries[run_starts(boundaries)]
    rows = positions_to_rows(boundaries[:-1], offsets)
    is_valid = boundaries[:-1] < valid_ends[rows]
    rows = rows[is_valid]
    starts = boundaries[:-1][is_valid]
    counts = np.diff(boundaries)[is_valid]

    token_starts = (min_ranks[starts] & _POSITION_MASK).astype(np.int64)
    tokens = np.zeros(len(token_starts), np.uint64)
    for depth in range(0, token_bytes, KEY_BYTES):
        tokens = mix64(
            tokens ^ words[token_starts + min(depth, token_bytes - KEY_BYTES)]
        )
    return SuffixRuns(
        rows,
        starts - offsets[rows],
        counts,
        starts - token_starts,
        tokens.view(np.int64),
    )


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``length``-byte strings at ``starts`` within consecutive groups of the given sizes.

    Each iteration does a three-way partition of every unsorted group on a pivot's next eight bytes, and only the equal
    partition advances to later bytes (Bentley and Sedgewick, 1997). Returns the sort order and a mask of the sorted
    positions whose string equals an adjacent one.
    """
    words = sliding_uint64_view(data)
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    is_tied = np.zeros(len(starts), bool)
    positions = np.arange(len(starts))
    depth = np.zeros(len(sizes), np.int64)
    while True:
        is_tied[positions[np.repeat((sizes > 1) & (depth >= length), sizes)]] = True
        is_unsorted = (sizes > 1) & (depth < length)
        positions = positions[np.repeat(is_unsorted, sizes)]
        sizes = sizes[is_unsorted]
        depth = depth[is_unsorted]
        if not len(sizes):
            return order, is_tied
        indices = order[positions]
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        keys = words[
            starts[indices] + np.minimum(depth, length - KEY_BYTES)[group_ids]
        ].byteswap()
        pivots = keys[np.cumsum(sizes) - 1 - rng.integers(2**62) % sizes][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        partition_order = np.argsort(partition_ids, kind="stable")
        order[positions], partition_ids = (
            indices[partition_order],
            partition_ids[partition_order],
        )
        partition_starts = run_starts(partition_ids)
        sizes = np.diff(partition_starts, append=len(partition_ids))
        depth = depth[group_ids[partition_starts]] + KEY_BYTES * (
            partition_ids[partition_starts] % 3 == 1
        )


def mark_duplicate_suffixes(
    tokens: np.ndarray, shifts: np.ndarray, spans: pa.Array, length: int
) -> np.ndarray:
    """Return a per-byte mask of where duplicate suffixes start in ``spans``, which must be ordered by token.

    Identical spans are deduplicated before sorting. Suffixes with different shifts cannot be equal, so a token with
    very many suffixes is sorted in batches of shifts.
    """
    data, offsets = flatten_bytes(spans)
    counts = np.diff(offsets) - length + 1
    content_ids = spans.dictionary_encode().indices.to_numpy()
    _, unique_indices, content_counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    is_duplicate_span = content_counts[content_ids] > 1
    duplicate_mask = np.zeros(len(data), bool)
    duplicate_mask[
        ranges(offsets[:-1][is_duplicate_span], counts[is_duplicate_span])
    ] = True

    _, token_ids, token_counts = np.unique(
        tokens[unique_indices], return_inverse=True, return_counts=True
    )
    candidates = unique_indices[token_counts[token_ids] > 1]
    token_ids = token_ids[token_counts[token_ids] > 1]
    first_shifts = shifts[candidates]
    counts = counts[candidates]
    token_starts = offsets[candidates] - shifts[candidates]
    shifts_per_batch = max(1, length // (int(counts.sum()) // SUFFIXES_PER_SORT + 1))
    for min_shift in range(1 - length, 1, shifts_per_batch):
        start_shifts = np.maximum(first_shifts, min_shift)
        batch_counts = np.maximum(
            np.minimum(first_shifts + counts, min_shift + shifts_per_batch)
            - start_shifts,
            0,
        )
        batch_shifts = ranges(start_shifts, batch_counts)
        group_keys = np.repeat(token_ids, batch_counts) * length + batch_shifts
        group_order = np.argsort(group_keys, kind="stable")
        starts = (np.repeat(token_starts, batch_counts) + batch_shifts)[group_order]
        sizes = np.diff(run_starts(group_keys[group_order]), append=len(starts))
        order, is_tied = multikey_quicksort(data, starts, sizes, length)
        duplicate_mask[starts[order[is_tied]]] = True
    return duplicate_mask
