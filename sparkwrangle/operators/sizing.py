"""Measure table sizes and convert a byte budget into a number of rows per chunk."""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
    VariantType,
)

from sparkwrangle.functions.columns import named

MEGABYTE = 10**6
BYTES_PER_TASK = 256 * MEGABYTE

# Bytes per value for fixed-width types. Unlisted types default to 8.
_TYPE_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    DecimalType: 16,
}


@dataclass(frozen=True)
class TableSize:
    rows: int
    bytes: int


def ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the task count: up to one per core with at least 1 MB each, or more to stay within ``BYTES_PER_TASK``."""
    usable_cores = min(spark.sparkContext.defaultParallelism, n_bytes // MEGABYTE)
    return max(1, usable_cores, ceil_div(n_bytes, BYTES_PER_TASK))


def _sum_sizes(sizes: list[Column | int]) -> Column | int:
    fixed_bytes = sum(size for size in sizes if isinstance(size, int))
    return functools.reduce(
        operator.add, (size for size in sizes if not isinstance(size, int)), fixed_bytes
    )


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    zero = lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), zero)
    if isinstance(data_type, VariantType):
        return _value_bytes(to_json(value), StringType())
    if isinstance(data_type, StructType):
        return _sum_sizes(
            [_value_bytes(value[field.name], field.dataType) for field in data_type]
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            zero,
            lambda acc, item: acc + _value_bytes(item, data_type.elementType),
        )
        return coalesce(total, zero)
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return _TYPE_WIDTHS.get(type(data_type), 8)


def has_fixed_width(df: DataFrame) -> bool:
    """Return whether the row size in bytes can be determined from the schema alone."""
    return all(
        isinstance(_value_bytes(named(field.name), field.dataType), int)
        for field in df.schema
    )


def measure(df: DataFrame) -> TableSize:
    """Count rows and uncompressed bytes in one pass: type width for fixed-width values, UTF-8 length for strings."""
    sizes = [_value_bytes(named(field.name), field.dataType) for field in df.schema]
    n_rows, n_bytes = df.agg(count("*"), F.sum(lit(_sum_sizes(sizes)))).first()
    return TableSize(n_rows, n_bytes or 0)


@dataclass(frozen=True)
class ChunkBudget:
    """Limit on the average chunk size. A table that exceeds it by at most ``tolerance_pct`` percent is not split."""

    max_bytes: int = 9 * MEGABYTE
    tolerance_pct: float = 10

    def __post_init__(self) -> None:
        if self.max_bytes < 1 or self.tolerance_pct < 0:
            raise ValueError(
                "max_bytes must be positive and tolerance_pct must not be negative"
            )

    def chunks(self, n_bytes: int) -> int:
        within_budget = n_bytes * 100 <= self.max_bytes * (100 + self.tolerance_pct)
        return 1 if within_budget else ceil_div(n_bytes, int(self.max_bytes))

    def rows_per_chunk(self, size: TableSize) -> int:
        return max(1, ceil_div(size.rows, self.chunks(size.bytes)))


DEFAULT_BUDGET = ChunkBudget()
