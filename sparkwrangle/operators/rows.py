"""Row-level helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, max_by, struct

from sparkwrangle.functions.columns import named


def check_choice(name: str, value: object, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown so an expensive expression is evaluated once.

    Spark pushes a filter below a projection by inlining the expression, which would evaluate it twice per row.
    It can't push a filter below the generator that produces the filtered column.
    """
    return df.withColumn(name, explode(array(value)))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin into ``spark.sql.shuffle.partitions`` partitions.

    Spark sizes partitions by bytes, which gives too few tasks when rows fan out or are expensive to process.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values. Null keys compare equal.

    Partial aggregation runs before the shuffle, so a key with many versions doesn't cause skew.
    """
    value_names = [name for name in df.columns if name not in (*keys, *order_by)]
    order_columns = [named(name) for name in order_by]
    latest = max_by(
        struct(*order_columns, *map(named, value_names)), struct(*order_columns)
    )
    return (
        df.groupBy(*map(named, keys))
        .agg(latest.alias("_latest"))
        .select(
            *(
                named(name) if name in keys else col("_latest")[name].alias(name)
                for name in df.columns
            )
        )
    )
