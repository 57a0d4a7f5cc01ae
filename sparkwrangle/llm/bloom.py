"""A size-bounded Bloom filter for dropping rows that cannot match before a join."""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    explode,
    expr,
    get,
    getbit,
    shiftright,
    shiftrightunsigned,
)

# Caps the filter at 16 MB. Exceeding its capacity only lets more false positives through to the join.
MAX_FILTER_BITS = 2**27
_PROBE_SHIFTS = (0, 18, 37)


def _bit_positions(hash_col: Column, n_bits: int) -> list[Column]:
    return [
        shiftrightunsigned(hash_col, shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column, requested_bits: int) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes."""
        n_bits = min(MAX_FILTER_BITS, 2 ** max(requested_bits, 64).bit_length())
        bits_df = df.select(
            explode(array(*_bit_positions(hash_col, n_bits))).alias("bit")
        )
        mask = expr("shiftleft(1L, int(bit % 64))")
        table = (
            bits_df.groupBy(shiftright("bit", 6).alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, "<i8")
        words[table["word"].to_numpy()] = table["bits"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        filter_bytes = self.words.view(np.uint8)
        for shift in _PROBE_SHIFTS:
            bits = (hashes >> shift).view(np.int64) & (8 * len(filter_bytes) - 1)
            hits = np.flatnonzero(filter_bytes[bits >> 3] >> (bits & 7) & 1)
            indices, hashes = indices[hits], hashes[hits]
        return indices

    def may_hold(self, spark: SparkSession, hash_col: Column) -> Column:
        """Return a membership predicate that runs in the JVM. A scalar subquery keeps the bits out of the plan text."""
        table = pa.table(
            {"words": pa.ListArray.from_arrays([0, len(self.words)], self.words)}
        )
        words = spark.createDataFrame(table).scalar()
        probes = _bit_positions(hash_col, 64 * len(self.words))
        bit_values = (
            getbit(get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int"))
            for bit in probes
        )
        return functools.reduce(
            operator.and_, (bit_value == 1 for bit_value in bit_values)
        )
