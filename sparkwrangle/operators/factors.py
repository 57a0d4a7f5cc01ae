"""Categorical columns. A factor is a label column paired with ``<name>_code``, each label's 1-based level index.

The code column's metadata stores whether the levels are ordered, their count, and any explicitly specified levels.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from sparkwrangle.functions.columns import named
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.ordering import number_rows
from sparkwrangle.operators.sizing import measure
from sparkwrangle.storage import materialize, materialize_counted


def code_column(name: str) -> str:
    return f"{name}_code"


def _with_factor_metadata(
    df: DataFrame, name: str, n_levels: int, ordered: bool, **extra_metadata: object
) -> DataFrame:
    return df.withMetadata(
        code_column(name), {"n_levels": n_levels, "ordered": ordered, **extra_metadata}
    )


def is_factor(df: DataFrame, name: str) -> bool:
    return (
        code_column(name) in df.columns
        and "n_levels" in df.schema[code_column(name)].metadata
    )


def _build_level_codes(
    df: DataFrame, columns: Sequence[str], null_level: Collection[str]
) -> DataFrame:
    """Find the levels of all columns in one scan. A row for ``factor`` i has a level in ``v<i>`` and its ``code``."""
    value_columns = [f"v{i}" for i in range(len(columns))]
    level_structs = [
        struct(
            lit(i).alias("factor"),
            named(name).isNull().alias("is_null"),
            *(
                when(lit(source == name), named(source)).alias(alias)
                for source, alias in zip(columns, value_columns)
            ),
        )
        for i, name in enumerate(columns)
    ]
    allows_null = col("factor").isin(
        [i for i, name in enumerate(columns) if name in null_level]
    )
    levels, n_levels = materialize_counted(
        df.select(inline(array(*level_structs)))
        .filter(~col("is_null") | allows_null)
        .distinct()
    )
    return materialize(
        number_rows(
            levels,
            ["is_null", *value_columns],
            partition_by=["factor"],
            into="code",
            row_count=n_levels,
        )
    )


def encode_factor(
    df: DataFrame,
    columns: Sequence[str],
    *,
    null_level: Collection[str] = (),
    ordered: bool = False,
) -> DataFrame:
    """Encode columns of any cardinality as factors whose levels are their sorted distinct values.

    Strings sort in code-point order. For columns in ``null_level``, null is the last level if it occurs; in other
    columns its code is null. Columns that are already factors are left unchanged.
    """
    columns = [name for name in columns if not is_factor(df, name)]
    if not columns:
        return df
    levels = _build_level_codes(df, columns, null_level)
    for i, name in enumerate(columns):
        codes = levels.filter(col("factor") == i).select(
            col(f"v{i}").alias(name), col("code").cast("int").alias(code_column(name))
        )
        size = measure(codes)
        df = _with_factor_metadata(
            join_lookup(df, codes, [name], null_safe=True, lookup_size=size),
            name,
            size.rows,
            ordered,
        )
    return df


def apply_factor_levels(
    df: DataFrame, levels: Mapping[str, Sequence], *, ordered: bool = False
) -> DataFrame:
    """Encode columns as factors using the given levels per column. Any other value becomes null."""
    for name, column_levels in levels.items():
        if not column_levels or len(set(column_levels)) < len(column_levels):
            raise ValueError(f"the levels of {name} must be distinct, and at least one")
        position = array_position(lit(list(column_levels)), named(name)).cast("int")
        df = df.withColumns(
            {
                name: when(position > 0, named(name)),
                code_column(name): when(position > 0, position),
            }
        )
        df = _with_factor_metadata(
            df, name, len(column_levels), ordered, levels=list(map(str, column_levels))
        )
    return df


def factor_levels(df: DataFrame, name: str) -> DataFrame:
    """Return a factor's ``code, level`` in order: all levels if specified explicitly, otherwise those in the data."""
    if not is_factor(df, name):
        raise ValueError(f"{name} is not a factor")
    if explicit_levels := df.schema[code_column(name)].metadata.get("levels"):
        exploded_df = df.sparkSession.range(1).select(posexplode(lit(explicit_levels)))
        levels = exploded_df.select(
            col("pos") + 1, col("col").cast(df.schema[name].dataType)
        )
    else:
        levels = df.select(named(code_column(name)), named(name)).distinct()
    return levels.toDF("code", "level").filter(col("code").isNotNull()).orderBy("code")


def relabel_factor(
    df: DataFrame, name: str, labels: Sequence, *, into: str | None = None
) -> DataFrame:
    """Relabel a factor's levels by position, in place or in the column ``into``. Codes are unchanged."""
    if not is_factor(df, name):
        raise ValueError(f"{name} is not a factor")
    metadata = df.schema[code_column(name)].metadata
    n_levels = metadata["n_levels"]
    if len(labels) < n_levels:
        raise ValueError(
            f"{name} has {n_levels} levels, but only {len(labels)} labels were given"
        )
    if into in (None, name):
        df = _with_factor_metadata(
            df,
            name,
            n_levels,
            metadata["ordered"],
            levels=list(map(str, labels[:n_levels])),
        )
    return df.withColumn(
        into or name, get(lit(list(labels)), named(code_column(name)) - 1)
    )
