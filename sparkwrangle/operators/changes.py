"""Sparse change histories, in which null means "not updated", and diffs between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, some, struct, when

from sparkwrangle.functions.columns import named


def value_with_order_key(name: str, order_by: Sequence[str]) -> Column:
    """Return a struct of the ``order_by`` columns and the column's ``value``, or null if the value is null.

    The maximum struct holds the latest non-null value. Partial maxima can be merged in any order.
    """
    return when(
        named(name).isNotNull(),
        struct(*map(named, order_by), named(name).alias("value")),
    )


def last_stated(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return one row per key with the latest non-null value of each column."""
    latest_values = (
        F.max(value_with_order_key(name, order_by))["value"].alias(name)
        for name in columns
    )
    return changes.groupBy(*map(named, keys)).agg(*latest_values)


def _select_changed_rows(
    paired_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    old, new = col("_old"), col("_new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_columns = (
        col(f"_{side}")[name].alias(f"{side}_{name}")
        for name in columns
        for side in ("old", "new")
    )
    return paired_df.filter(~old.eqNullSafe(new)).select(
        *map(named, keys), change_kind.alias("change_kind"), *diff_columns
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that differ between two tables with the same columns and unique, non-null keys.

    The output has the keys, ``change_kind`` (added, removed or changed) and the remaining columns as ``old_*`` and
    ``new_*``.
    """
    columns = [name for name in new_df.columns if name not in keys]

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(*map(named, keys), struct(*map(named, columns)).alias(side))

    return _select_changed_rows(
        pack_values(old_df, "_old").join(
            pack_values(new_df, "_new"), list(keys), "full"
        ),
        keys,
        columns,
    )


def diff_history(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *,
    in_old: Column,
    in_new: Column,
) -> DataFrame:
    """Compute ``diff_tables`` on the ``last_stated`` values of two subsets of a history, in one scan with no join."""

    def build_snapshot(condition: Column) -> Column:
        latest_values = (
            F.max(when(condition, value_with_order_key(name, order_by)))["value"].alias(
                name
            )
            for name in columns
        )
        return when(some(condition), struct(*latest_values))

    grouped = changes.filter(in_old | in_new).groupBy(*map(named, keys))
    return _select_changed_rows(
        grouped.agg(
            build_snapshot(in_old).alias("_old"), build_snapshot(in_new).alias("_new")
        ),
        keys,
        columns,
    )
