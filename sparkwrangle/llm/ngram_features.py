"""Extract hashed binary n-gram features from a batch of texts.

N-grams are built over both words and word shapes. A shape encodes the character classes of a word's first, second and
last bytes, its length bucket, and whether it repeats the previous word. Shapes let a model detect all-caps text, symbol
spam or keyword stuffing in out-of-vocabulary words.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from sparkwrangle.llm.batches import (
    GOLDEN_RATIO_64,
    SpanHasher,
    flatten_bytes,
    positions_to_rows,
    run_starts,
    mix64,
)

FEATURE_BITS = 20
N_FEATURES = 2**FEATURE_BITS
WORD_ORDER = 2
SHAPE_ORDER = 3

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
# Lowercase letters and non-ASCII bytes share a class; uppercase letters and digits form one each. Symbols stay distinct.
_BYTE_CLASSES = np.minimum(np.arange(256), 128).astype(np.uint64)
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = 128
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")
_LENGTH_BANDS = np.searchsorted([1, 3, 12], np.arange(14)).astype(np.uint64)


class NgramFeaturiser:
    """Callable that returns the row and feature indices of the distinct features in each text, sorted by row."""

    def __init__(self) -> None:
        self._hash = SpanHasher()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets, ord("\n"))
        offsets = offsets + np.arange(len(offsets))
        starts, ends = np.flatnonzero(np.diff(_IS_SPACE[data])).reshape(-1, 2).T + 1
        rows = positions_to_rows(starts, offsets)
        word_hashes = self._hash(data, starts, ends)

        shapes = _LENGTH_BANDS[np.minimum(ends - starts, len(_LENGTH_BANDS) - 1)]
        shapes[1:] += np.uint64(4) * (
            (word_hashes[1:] == word_hashes[:-1]) & (rows[1:] == rows[:-1])
        )
        for positions in (starts, np.minimum(starts + 1, ends - 1), ends - 1):
            shapes = shapes << 8 | _BYTE_CLASSES[data[positions]]

        key_arrays = []
        for tokens, order in ((word_hashes, WORD_ORDER), (mix64(shapes), SHAPE_ORDER)):
            ngram_hashes = np.zeros(len(tokens) + 1, np.uint64)
            for shift in range(order):
                ngram_hashes = (ngram_hashes[:-1] + tokens[shift:]) * GOLDEN_RATIO_64
                keys = rows[shift:] << FEATURE_BITS | (
                    ngram_hashes >> (64 - FEATURE_BITS)
                ).view(np.int64)
                key_arrays.append(keys[rows[shift:] == rows[: len(ngram_hashes)]])
        keys = np.sort(np.concatenate(key_arrays))
        keys = keys[run_starts(keys)]
        return keys >> FEATURE_BITS, keys & (N_FEATURES - 1)
