"""Profiles string columns before they are cast and loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    min_by,
    octet_length,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from sparkwrangle.functions.columns import named
from sparkwrangle.functions.numbers import is_number, normalise_number

# 2**14 buckets give a standard error below 1%. Low-cardinality sketches stay sparse, cheap and practically exact.
SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2_000
_VALUE_CLASSES = ("blank", "plain", "rescued", "lost")


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HLL sketch, hashing them first because it ignores empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def _profile_column(name: str) -> Column:
    byte_length = octet_length(named(name))
    quantiles = percentile_approx(byte_length, [0.5, 0.99], _QUANTILE_ACCURACY)
    return struct(
        lit(name).alias("column_name"),
        count(named(name)).alias("n_values"),
        F.max(byte_length).alias("max_bytes"),
        hll_sketch_estimate(distinct_sketch(named(name))).alias("n_distinct"),
        get(quantiles, 0).alias("median_bytes"),
        get(quantiles, 1).alias("p99_bytes"),
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per string column.

    ``n_values, max_bytes`` are exact and ``n_distinct, median_bytes, p99_bytes`` are approximate. The input is
    scanned once, and only small sketches are shuffled.
    """
    profiles = [
        _profile_column(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    if not profiles:
        raise ValueError("the table has no text column")
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def cast_losses(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Count the outcomes of a numeric cast per group and string column.

    Values are ``blank``, ``plain`` (numeric as is), ``rescued`` (numeric after locale normalisation) or ``lost``
    (unparseable). ``commonest_lost`` is the most frequent unparseable value; ties go to the first in code-point order.
    """
    value = col("_value")
    value_class = (
        when(is_number(value, padded=True), "plain")
        .when(value.isNull() | value.rlike(r"\A\s*+\z"), "blank")
        .when(is_number(normalise_number(value)), "rescued")
        .otherwise("lost")
    )
    group_keys = [*map(named, by), "column_name"]
    class_counts = (
        df.unpivot(
            [named(name) for name in by],
            [named(name) for name in columns],
            "column_name",
            "_value",
        )
        .withColumn("_class", value_class)
        .groupBy(
            *group_keys, "_class", when(col("_class") == "lost", value).alias("_lost")
        )
        .agg(count("*").alias("_rows"))
    )
    n_rows = col("_rows")
    return class_counts.groupBy(*group_keys).agg(
        F.sum(n_rows).alias("n_rows"),
        *(
            F.sum(when(col("_class") == name, n_rows).otherwise(0)).alias(f"n_{name}")
            for name in _VALUE_CLASSES
        ),
        min_by("_lost", when(col("_lost").isNotNull(), struct(-n_rows, "_lost"))).alias(
            "commonest_lost"
        ),
    )
