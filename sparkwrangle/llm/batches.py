"""Hands texts to Python in batches of bounded size, and the array helpers that work on such a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Small enough that arrays with several bytes for each byte of text stay in the processor's cache.
BATCH_BYTES = 256 * 1024
# The odd number nearest to 2**64 over the golden ratio. Multiplying by it carries every bit into the high ones.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain lists of columns, which are cast to the schema."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return rows.mapInArrow(run, struct)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds at most ``max_bytes`` of a column, or else a single row."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replaces the non-null column ``text`` with the columns that a function derives from its UTF-8 bytes."""
    carried = rows.drop("text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, max_bytes=max_bytes):
            yield [*batch.drop_columns(["text"]).columns, *function(batch["text"])]

    encoded = rows.withColumn("text", col("text").cast("binary"))
    return map_batches(
        encoded, run, StructType([*carried, *StructType.fromDDL(schema)])
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in one array, and the offsets at which each starts and the last ends."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """For every position that has eight bytes left, those bytes as one little-endian number. Nothing is copied."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers after which any of their bits can serve as a hash."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, joined into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that holds each of the ascending positions."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
    )


def lists_by_row(
    rows: np.ndarray, n_rows: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """One list per row, from values that are ordered by the row they belong to."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


class SpanHasher:
    """Hashes any spans of an array in constant time each, as differences of a running polynomial."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if len(self._powers) <= len(values):
            size = max(len(values), BATCH_BYTES) + 1
            self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64))
            self._inverses = np.cumprod(
                np.full(size, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
            )
        totals = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=totals[1:])
        return mix64((totals[ends] - totals[starts]) * self._inverses[starts])
