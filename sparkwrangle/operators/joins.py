"""Joins for fact tables whose join keys may be heavily skewed."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DatetimeType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from sparkwrangle.functions.columns import named, quote
from sparkwrangle.operators.rows import check_choice, repartition_evenly
from sparkwrangle.operators.sizing import TableSize, measure
from sparkwrangle.storage import materialize

SAMPLE_FRACTION = 0.001
ROWS_PER_SALT = 5_000
MAX_SALTS = 4_096
MAX_HOT_KEYS = 1_000
ROWS_PER_BLOCK = 32
MAX_BLOCKS = 1_024
_HASH_TABLE_BYTES_PER_ROW = 32
# Float sums and collected arrays may differ when a task is retried, so salts are derived only from these types.
_EXACT_TYPES = (IntegralType, DecimalType, DatetimeType, StringType, BinaryType)


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quote, columns))})"


def hash_in(columns: Sequence[str], hashes: Iterable[int]) -> Column:
    """Check whether the ``xxhash64`` of the columns is one of the given hashes."""
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    return (
        expr(f"{_hash_sql(columns)} IN ({hash_literals})")
        if hash_literals
        else lit(False)
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(spark: SparkSession, size: TableSize) -> bool:
    return size.bytes + size.rows * _HASH_TABLE_BYTES_PER_ROW <= _broadcast_threshold(
        spark
    )


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return salt counts by key hash for the hot keys in a sample. A missed key affects skew, not correctness."""
    salt_count = least(
        ceil(count("*") / SAMPLE_FRACTION / ROWS_PER_SALT), lit(MAX_SALTS)
    ).alias("salts")
    key_counts = (
        facts.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(expr(_hash_sql(on)))
        .agg(salt_count, count("*").alias("rows"))
    )
    hot_keys = (
        key_counts.filter(col("salts") > 1).orderBy(desc("rows")).limit(MAX_HOT_KEYS)
    )
    return {key_hash: n_salts for key_hash, n_salts, _ in hot_keys.collect()}


def _salt_count(columns: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    entries = ", ".join(
        f"{key_hash}L, {n_salts}" for key_hash, n_salts in hot_keys.items()
    )
    return when(
        hash_in(columns, hot_keys), expr(f"map({entries})[{_hash_sql(columns)}]")
    ).otherwise(1)


def _exact_fields(schema: StructType, parent: Column | None = None) -> Iterator[Column]:
    name_counts = Counter(name.lower() for name in schema.names)
    for field in (field for field in schema if name_counts[field.name.lower()] == 1):
        value = named(field.name) if parent is None else parent[field.name]
        if isinstance(field.dataType, StructType):
            yield from _exact_fields(field.dataType, value)
        elif isinstance(field.dataType, _EXACT_TYPES):
            yield value


def _salt(facts: DataFrame, on: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Salt hot-key rows by row hash, adding the partition ID to spread duplicates from different input partitions."""
    salt_hash = (
        xxhash64(lit(0), *_exact_fields(facts.schema)) % 2**32 + spark_partition_id()
    )
    return when(
        hash_in(on, hot_keys), pmod(salt_hash, _salt_count(on, hot_keys)).cast("int")
    ).otherwise(0)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    lookup_size: TableSize | None = None,
) -> DataFrame:
    """Join a lookup table's non-key columns to a fact table, without sending all rows of a hot key to one task.

    The lookup is measured, unless its size is given, and broadcast if it is within the session's
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled: each hot key is salted in
    proportion to its fact row count, and its lookup rows are replicated for every salt.
    """
    check_choice("how", how, ("left", "inner"))
    aliases = [f"_lookup_key_{i}" for i in range(len(on))]
    lookup = lookup.withColumnsRenamed(dict(zip(on, aliases)))
    join_conditions = [
        named(name).eqNullSafe(col(alias)) if null_safe else named(name) == col(alias)
        for name, alias in zip(on, aliases)
    ]
    if fits_broadcast(facts.sparkSession, lookup_size or measure(lookup)):
        return facts.join(broadcast(lookup), join_conditions, how).drop(*aliases)

    # The merge hints prevent an automatic broadcast: Spark's size estimates ignore compression and exploded rows.
    hot_keys = _find_hot_keys(facts, on)
    if not hot_keys:
        return facts.join(lookup.hint("merge"), join_conditions, how).drop(*aliases)

    # Cast the lookup keys to the fact key types, since equal values hash equally only if their types match.
    cast_keys = {
        f"{key}_hashed": col(key).try_cast(facts.schema[name].dataType)
        for name, key in zip(on, aliases)
    }
    max_salt = _salt_count(list(cast_keys), hot_keys) - 1
    replicated_lookup = lookup.withColumns(cast_keys).withColumn(
        "_lookup_salt", explode(sequence(lit(0), max_salt))
    )
    salted_facts = facts.withColumn("_salt", _salt(facts, on, hot_keys))
    joined_df = salted_facts.join(
        replicated_lookup.hint("merge"),
        [*join_conditions, col("_salt") == col("_lookup_salt")],
        how,
    )
    return joined_df.drop(*aliases, *cast_keys, "_salt", "_lookup_salt")


def join_all_pairs(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a null-safe inner join on keys that may have many rows on both sides.

    Each side of such a key is split into blocks by row hash, and every pair of blocks is joined independently. This
    distributes the output evenly across tasks, even when the inputs are too small for Spark to detect the skew.
    """
    join_key = struct(*map(named, on)).alias("_key")
    tagged_keys = left.select(join_key, lit(0).alias("side")).union(
        right.select(join_key, lit(1))
    )
    blocks_per_side = (
        least(ceil(count_if(col("side") == side) / ROWS_PER_BLOCK), lit(MAX_BLOCKS))
        for side in (0, 1)
    )
    block_counts = tagged_keys.groupBy("_key").agg(
        array(*blocks_per_side).alias("_blocks")
    )
    hot_keys = materialize(
        block_counts.filter((array_max("_blocks") > 1) & (array_min("_blocks") > 0))
    )
    hot_keys_size = measure(hot_keys)
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_into_blocks(df: DataFrame, side: int) -> DataFrame:
        n_blocks = col("_blocks")[side]
        n_other_blocks = coalesce(col("_blocks")[1 - side], lit(1))
        block_id = when(
            n_blocks > 1,
            pmod(xxhash64(to_json(struct(*map(named, df.columns)))), n_blocks),
        ).otherwise(0)
        with_counts_df = join_lookup(
            df.select("*", join_key), hot_keys, ["_key"], lookup_size=hot_keys_size
        )
        other_block_ids = explode(sequence(lit(0), n_other_blocks - 1))
        replicated_df = with_counts_df.select(
            "*",
            block_id.alias(f"_block{side}"),
            other_block_ids.alias(f"_block{1 - side}"),
        )
        return replicated_df.drop("_blocks").repartition(n_partitions, *block_keys)

    block_keys = ["_key", "_block0", "_block1"]
    return (
        partition_into_blocks(left, 0)
        .join(partition_into_blocks(right, 1).drop(*on).hint("merge"), block_keys)
        .drop(*block_keys)
    )


def with_column_per_distinct(
    df: DataFrame, source: str, name: str, value: Column
) -> DataFrame:
    """Add an expensive ``value`` that depends only on the ``source`` column, computing it once per distinct input.

    This is worthwhile for low-cardinality inputs, such as a campaign label repeated on every daily row.
    """
    distinct_inputs = repartition_evenly(df.select(named(source)).distinct())
    return join_lookup(
        df,
        materialize(distinct_inputs.withColumn(name, value)),
        [source],
        null_safe=True,
    )
