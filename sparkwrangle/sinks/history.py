"""SCD Type 2 history built from dated snapshots, storing each unchanged row once with its validity range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    split,
    struct,
    zip_with,
)

from sparkwrangle.functions.columns import named
from sparkwrangle.sinks.snapshots import DATE_COLUMN, read_snapshots, snapshot_dates

VALIDITY_COLUMNS = ("valid_from", "valid_to", "n_snapshots")


def _check_unique_key(snapshots: DataFrame, key_cols: Sequence[str]) -> None:
    snapshot_key = struct(*map(named, key_cols), DATE_COLUMN).alias("place")
    if duplicate := snapshots.groupBy(snapshot_key).count().filter("count > 1").first():
        raise ValueError(
            f"{', '.join(key_cols)} is no key: {duplicate['count']} rows have {duplicate['place'].asDict()}"
        )


def _runs(indices: Column) -> Column:
    """Return a ``(first, last)`` struct for each run of consecutive integers in an ascending array."""
    starts = F.filter(indices, lambda x, i: ~get(indices, i - 1).eqNullSafe(x - 1))
    ends = F.filter(indices, lambda x, i: ~get(indices, i + 1).eqNullSafe(x + 1))
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )


def snapshot_history(
    spark: SparkSession, store: str, name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per version: ``key_cols``, ``valid_from, valid_to, n_snapshots``, then all other snapshot columns.

    A version is a maximal run of consecutive snapshots in which a key's values are unchanged. Comparison is null-safe,
    and numbers compare by value across types. ``valid_to`` is the date of the first snapshot after the run, or null.
    A row that disappears and reappears starts a new version, so an empty snapshot closes all open versions.
    Duplicate keys within a snapshot raise ``ValueError``.

    Identical rows are partially aggregated before the shuffle, and each group stores only its snapshot indices.
    """
    dates = snapshot_dates(spark, store, name)
    snapshots = read_snapshots(spark, store, name, dates)
    value_cols = [
        column for column in snapshots.columns if column not in (*key_cols, DATE_COLUMN)
    ]
    if conflicting_cols := {column.lower() for column in snapshots.columns} & set(
        VALIDITY_COLUMNS
    ):
        raise ValueError(
            f"the snapshots have columns named like the history's own: {', '.join(sorted(conflicting_cols))}"
        )
    _check_unique_key(snapshots, key_cols)

    date_array = split(lit(" ".join(map(str, dates))), " ").cast("array<date>")
    snapshot_index = array_position(date_array, col(DATE_COLUMN)).cast("int") - 1
    grouped = snapshots.groupBy(
        struct(*map(named, [*key_cols, *value_cols])).alias("row")
    )
    indices_by_row = grouped.agg(
        sort_array(collect_set(snapshot_index)).alias("numbers")
    )
    row = col("row")
    first = col("first")
    last = col("last")
    validity_exprs = get(date_array, first), get(date_array, last + 1), last - first + 1
    return indices_by_row.select(row, inline(_runs(col("numbers")))).select(
        *(row[column].alias(column) for column in key_cols),
        *(expr.alias(column) for column, expr in zip(VALIDITY_COLUMNS, validity_exprs)),
        *(row[column].alias(column) for column in value_cols),
    )


def state_on(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Reconstruct the latest snapshot on or before ``as_of`` from the output of ``snapshot_history``."""
    is_expired = (col("valid_to") <= as_of).eqNullSafe(True)
    return history.filter((col("valid_from") <= as_of) & ~is_expired).drop(
        *VALIDITY_COLUMNS
    )
