"""Schema operators: detect drift, conform and cast columns, and normalize column names."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    count,
    inline,
    lit,
    struct,
)

from sparkwrangle.functions import casts
from sparkwrangle.functions.columns import evaluate_once, named
from sparkwrangle.functions.json_records import to_json_text
from sparkwrangle.functions.translit import base_column_names, unique_names
from sparkwrangle.operators.factors import (
    apply_factor_levels,
    encode_factor,
    is_factor,
    relabel_factor,
)
from sparkwrangle.operators.rows import check_choice

log = logging.getLogger(__name__)

# Cast groups, in the order that cast_columns applies them.
CAST_GROUPS = {
    "text": (casts.to_text, "string"),
    "date": (casts.to_date, "date"),
    "number": (casts.to_double, "double"),
    "boolean": (casts.to_boolean, "boolean"),
    "integer": (casts.to_integer, "int"),
    "double": (casts.to_double, "double"),
}
FACTOR_GROUP = "factor"


@dataclass(frozen=True)
class ColumnDrift:
    """Differences between a table and its column contract: ``extra`` in table order, ``missing`` in contract order."""

    extra: list[str]
    missing: list[str]


def column_drift(df: DataFrame, contract: Sequence[str]) -> ColumnDrift:
    return ColumnDrift(
        extra=[name for name in df.columns if name not in contract],
        missing=[name for name in dict.fromkeys(contract) if name not in df.columns],
    )


def conform_columns(
    df: DataFrame, contract: Sequence[str], *, dropped_into: str | None = None
) -> DataFrame:
    """Drop columns that are not in the contract and append missing ones as null string columns, logging both.

    Names must match exactly, and retained columns keep their order. If ``dropped_into`` is set, the dropped values
    are stored as a JSON object in a final column of that name.
    """
    drift = column_drift(df, contract)
    level = logging.WARNING if drift.extra or drift.missing else logging.INFO
    log.log(level, "extra columns: %s; missing columns: %s", drift.extra, drift.missing)

    columns = [named(name) for name in df.columns if name in contract]
    columns += [lit(None).cast("string").alias(name) for name in drift.missing]
    if dropped_into:
        columns.append(
            to_json_text(struct(*map(named, drift.extra))).alias(dropped_into)
        )
    return df.select(*columns)


def header_drift(header: Column, contract: Sequence[str]) -> list[Column]:
    """Validate an array column of header names against a contract, ignoring null and empty names.

    Returns the columns ``missing_names``, ``extra_names``, ``repeated_names`` and ``in_order``. ``in_order`` is true
    if the first occurrences of the contract names in the header follow contract order.
    """
    names = array_remove(array_compact(header), "")
    expected = lit(list(contract))

    def find_duplicates(items: Column) -> Column:
        return array_intersect(
            items, F.filter(items, lambda name, i: array_position(items, name) <= i)
        )

    return [
        array_except(expected, names).alias("missing_names"),
        array_except(names, expected).alias("extra_names"),
        evaluate_once(names, find_duplicates).alias("repeated_names"),
        (array_intersect(names, expected) == array_intersect(expected, names)).alias(
            "in_order"
        ),
    ]


def _describe_side(df: DataFrame, side: str) -> DataFrame:
    columns = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString().split("<")[0].split("(")[0]).alias(
                f"{side}_type"
            ),
            count(named(field.name)).alias(f"{side}_non_null"),
        )
        for field in df.schema
    ]
    return df.agg(array(*columns).alias("columns")).select(inline("columns"))


def compare_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per column of either DataFrame, with its presence, type and non-null count on each side."""
    profiles = _describe_side(left, "left").unionByName(
        _describe_side(right, "right"), allowMissingColumns=True
    )
    return profiles.groupBy("column_name").agg(
        (count("left_type") > 0).alias("in_left"),
        (count("right_type") > 0).alias("in_right"),
        *(
            F.max(name).alias(name)
            for name in ("left_type", "right_type", "left_non_null", "right_non_null")
        ),
    )


def cast_columns(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    *,
    levels: Mapping[str, Sequence] | None = None,
    ordered: bool = False,
    null_level: bool = False,
    on_missing: str = "warn",
) -> DataFrame:
    """Cast groups of columns, such as ``{"date": ["day"], "integer": ["clicks"]}``. Invalid values become null.

    Groups are applied in ``CAST_GROUPS`` order, so a column listed in two groups is cast twice. The ``factor`` group
    is applied last and makes its columns categorical. Levels come from ``levels`` if given and are otherwise inferred
    from the data, with ``null_level`` adding null as the last level if it occurs. For a column that is already
    categorical, ``levels`` relabels the existing levels.

    Unknown groups are skipped with a warning, and so are missing columns unless ``on_missing`` is ``error``.
    """
    check_choice("on_missing", on_missing, ("warn", "error"))
    if unknown := [
        group for group in groups if group not in (*CAST_GROUPS, FACTOR_GROUP)
    ]:
        warnings.warn(f"unknown cast groups: {', '.join(unknown)}", stacklevel=2)
    if missing := sorted(
        {name for names in groups.values() for name in names} - set(df.columns)
    ):
        message = f"columns to cast are missing: {', '.join(missing)}"
        if on_missing == "error":
            raise ValueError(message)
        warnings.warn(message, stacklevel=2)

    for group, (cast, target) in CAST_GROUPS.items():
        fields = [
            f
            for f in df.schema
            if f.name in groups.get(group, ()) and f.dataType.simpleString() != target
        ]
        if fields:
            df = df.withColumns(
                {
                    field.name: cast(named(field.name), field.dataType)
                    for field in fields
                }
            )
    factors = [name for name in df.columns if name in groups.get(FACTOR_GROUP, ())]
    explicit_levels = {
        name: column_levels
        for name, column_levels in (levels or {}).items()
        if name in factors
    }
    for name in [name for name in explicit_levels if is_factor(df, name)]:
        df = relabel_factor(df, name, explicit_levels.pop(name))
    with_levels = apply_factor_levels(df, explicit_levels, ordered=ordered)
    return encode_factor(
        with_levels, factors, null_level=factors if null_level else (), ordered=ordered
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer each string column's type: the first of boolean, int, bigint, double, date and string to fit all values."""
    if not columns:
        return {}
    type_masks = df.select(
        *(
            casts.compatible_type_mask(named(name)).alias(f"c{i}")
            for i, name in enumerate(columns)
        )
    )
    return dict(
        zip(
            columns,
            type_masks.agg(*map(casts.narrowest_type, type_masks.columns)).first(),
        )
    )


def cast_to_detected_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to the types returned by ``infer_types``, which scans all rows."""
    types = infer_types(df, columns)
    return df.withColumns(
        {
            name: casts.LITERAL_PARSERS[type_name](named(name))
            for name, type_name in types.items()
        }
    )


def clean_column_names(df: DataFrame) -> DataFrame:
    """Renames Cyrillic, punctuated, blank and repeated headers to unique names made of ``A-Za-z0-9_``."""
    names = df.sparkSession.range(1, numPartitions=1).select(
        unique_names(base_column_names(lit(df.columns)))
    )
    return df.toDF(*names.first()[0])


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize every array, struct and map column to JSON for sinks that don't support nested types."""
    nested = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, casts.NESTED_TYPES)
    ]
    return df.withColumns({name: to_json_text(named(name)) for name in nested})
