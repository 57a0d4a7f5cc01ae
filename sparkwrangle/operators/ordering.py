"""Order-dependent operators that avoid shuffling an entire group or table into a single task.

Rows are range-partitioned by group keys, then sort keys, into *slices* of roughly equal size. Window functions run
within each slice. State from neighbouring slices comes from a summary table with at most two rows per slice,
regardless of input size. The summary is broadcast, after a size check if it has variable-width columns such as
strings. Without group keys, Spark warns about an unpartitioned window; that window runs only on the summary, which
is bounded by ``MAX_SLICES``.

Slice boundaries are sampled and embedded in the query plan as literals. A row's slice ID is therefore deterministic,
and retried tasks stay consistent without a checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from sparkwrangle.functions.columns import named, quote
from sparkwrangle.functions.json_records import LOSSLESS_JSON_OPTIONS, to_json_text
from sparkwrangle.operators.joins import hash_in, join_lookup
from sparkwrangle.operators.sizing import ceil_div, has_fixed_width
from sparkwrangle.storage import materialize

ROWS_PER_SLICE = 1_000_000
MAX_SLICES = 32_768
_SLICES_PER_CORE = 8
_SAMPLES_PER_SLICE = 16
_SLICE = "_slice"
_POSITION = "_position"


def _with_slice_id(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add the slice ID: the number of sorted, JSON-encoded boundaries at or before the row's position.

    This is a binary search with one projection per level, which keeps it within Spark's codegen.
    """
    boundaries_type = ArrayType(df.schema[_POSITION].dataType)
    df = df.withColumn(_SLICE, lit(0))
    for level in reversed(range(max(len(boundaries), 1).bit_length())):
        pivots = from_json(
            lit(f"[{','.join(boundaries[2**level - 1 :: 2 ** (level + 1)])}]"),
            boundaries_type,
            LOSSLESS_JSON_OPTIONS,
        )
        branch_bit = when(get(pivots, _SLICE) <= col(_POSITION), 1).otherwise(0)
        df = df.withColumn(_SLICE, 2 * col(_SLICE) + branch_bit)
    return df


class _SlicedFrame:
    """A DataFrame split into slices, with per-group window specs ``within`` each slice and ``across`` slices."""

    def __init__(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None,
    ):
        if not order_by:
            raise ValueError("order_by must name at least one column")
        self._partition_by = list(partition_by)
        group_keys = [named(name) for name in partition_by]
        sort_key = struct(
            *(
                named(name).alias(f"k{i}")
                for i, name in enumerate([*partition_by, *order_by])
            )
        )
        keyed_df = df.withColumn(_POSITION, sort_key)
        boundaries = self._sample_cuts(
            keyed_df, df.count() if row_count is None else row_count
        )

        self._is_cut = bool(boundaries)
        self._rows = _with_slice_id(
            keyed_df, [boundary["position"] for boundary in boundaries]
        )
        # Only a group that contains a boundary can span multiple slices.
        self._may_span = (
            hash_in(partition_by, {boundary["group"] for boundary in boundaries})
            if partition_by
            else lit(True)
        )
        self.within = Window.partitionBy(_SLICE, *group_keys).orderBy(
            *map(named, order_by)
        )
        self.across = Window.partitionBy(*group_keys).orderBy(_SLICE)

    def _sample_cuts(self, keyed_df: DataFrame, rows: int) -> list[Row]:
        """Return sampled slice boundaries in order, each with its ``position`` as JSON and its ``group`` key hash."""
        min_slices = (
            _SLICES_PER_CORE * keyed_df.sparkSession.sparkContext.defaultParallelism
        )
        n_slices = min(MAX_SLICES, max(min_slices, ceil_div(rows, ROWS_PER_SLICE)))
        sample_df = keyed_df.sample(
            min(1.0, n_slices * _SAMPLES_PER_SLICE / max(rows, 1)), seed=0
        )
        boundaries = F.filter(
            sort_array(collect_list(_POSITION)),
            lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
        )
        json_df = sample_df.agg(
            transform(boundaries, to_json_text).alias("cuts")
        ).select(explode("cuts").alias("position"))
        boundary = from_json(
            "position", keyed_df.schema[_POSITION].dataType, LOSSLESS_JSON_OPTIONS
        )
        group_keys = [boundary[f"k{i}"] for i in range(len(self._partition_by))]
        return json_df.withColumn(
            "group", xxhash64(*group_keys) if group_keys else lit(0)
        ).collect()

    def compute(
        self,
        local: Sequence[Column],
        summaries: Sequence[Column],
        carried: Sequence[Column],
    ) -> DataFrame:
        """Add the ``local`` window columns and the cross-slice ``carried`` columns derived from ``summaries``."""
        keys = [_SLICE, *self._partition_by]
        aliases = [f"_slice_key_{i}" for i in range(len(keys))]
        summary_df = (
            self._rows.filter(self._may_span).groupBy(*map(named, keys)).agg(*summaries)
        )
        carry_df = summary_df.select(
            *(named(key).alias(alias) for key, alias in zip(keys, aliases)), *carried
        )
        windowed_df = self._rows.select("*", *local)
        if not self._is_cut:
            return windowed_df.withColumns(
                {
                    field.name: lit(None).cast(field.dataType)
                    for field in carry_df.schema
                }
            )
        if not has_fixed_width(carry_df):
            carry_df = materialize(
                carry_df.withColumnsRenamed(dict(zip(aliases, keys)))
            )
            return join_lookup(windowed_df, carry_df, keys, null_safe=True)
        join_conditions = [
            named(key).eqNullSafe(col(alias)) for key, alias in zip(keys, aliases)
        ]
        return windowed_df.join(broadcast(carry_df), join_conditions, "left")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    partition_by: Sequence[str] = (),
    into: str = "row_number",
    row_count: int | None = None,
) -> DataFrame:
    """Assign consecutive 1-based row numbers within each group, or across the whole table.

    ``order_by`` must uniquely identify rows within a group. Passing ``row_count`` saves a scan of the input.
    """
    slices = _SlicedFrame(df, partition_by, order_by, row_count)
    numbered_df = slices.compute(
        local=[row_number().over(slices.within).alias("_place")],
        summaries=[count("*").alias("_rows")],
        carried=[
            (F.sum("_rows").over(slices.across) - col("_rows")).alias("_rows_before")
        ],
    )
    return numbered_df.select(
        *map(named, df.columns),
        (zeroifnull("_rows_before") + col("_place")).alias(into),
    )


def _sources_by_target(columns: Sequence[str] | Mapping[str, str]) -> dict[str, str]:
    return (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: name for name in columns}
    )


def fill_gaps(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    forward: Sequence[str] | Mapping[str, str] = (),
    backward: Sequence[str] | Mapping[str, str] = (),
    partition_by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Fill nulls with the previous (``forward``) or next (``backward``) non-null value in their group.

    Both accept names of columns of any type to fill in place, or a mapping from new column to source column.
    ``order_by`` must uniquely identify rows within a group. The input is scanned several times, so materialize it
    if it is expensive to compute.
    """
    fill_specs = [
        (target, source, max_by, "lag")
        for target, source in _sources_by_target(forward).items()
    ]
    fill_specs += [
        (target, source, min_by, "lead")
        for target, source in _sources_by_target(backward).items()
    ]
    if not fill_specs or len({target for target, *_ in fill_specs}) < len(fill_specs):
        raise ValueError(
            "name at least one column to fill, and none in both directions"
        )

    slices = _SlicedFrame(df, partition_by, order_by, row_count)
    sort_key = struct(*map(named, order_by))
    local, summaries, carried = [], [], []
    columns = {name: named(name) for name in df.columns}
    for i, (target, source, agg_function, window_function) in enumerate(fill_specs):
        local_alias = f"_near_{i}"
        carry_alias = f"_far_{i}"
        local.append(
            expr(f"{window_function}({quote(source)}) IGNORE NULLS")
            .over(slices.within)
            .alias(local_alias)
        )
        summaries.append(
            agg_function(
                named(source), when(named(source).isNotNull(), sort_key)
            ).alias(carry_alias)
        )
        carried.append(
            expr(f"{window_function}({carry_alias}) IGNORE NULLS")
            .over(slices.across)
            .alias(carry_alias)
        )
        columns[target] = coalesce(named(source), local_alias, carry_alias).alias(
            target
        )
    return slices.compute(local, summaries, carried).select(*columns.values())
