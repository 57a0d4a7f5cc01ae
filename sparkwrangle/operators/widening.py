"""Losslessly union versions of a table whose schema evolved over time, at any nesting depth.

Unlike ``union_fill``, which serializes mismatched nested columns to JSON, this merges structs field by field and widens
the element types of arrays and maps. Spark's own ``mergeSchema`` adds columns, but rejects any type change.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exists,
    lit,
    map_keys,
    map_values,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from sparkwrangle.functions.casts import TIMESTAMP_TYPES, to_text
from sparkwrangle.functions.columns import named
from sparkwrangle.operators.unions import common_type


def _fields_by_name(struct: StructType) -> dict[str, StructField]:
    """Index fields by lowercase name, because Spark resolves column names case-insensitively."""
    return {field.name.lower(): field for field in struct}


def _may_lose_precision(source: DataType, target: DataType) -> bool:
    return isinstance(source, (LongType, DecimalType)) and isinstance(
        target, DoubleType
    )


def widest_type(types: Sequence[DataType], *, may_round: bool = True) -> DataType:
    """Return the common supertype. With ``may_round=False``, use string wherever a double could lose precision."""
    merge_types = functools.partial(widest_type, may_round=may_round)
    known_types = [dtype for dtype in types if not isinstance(dtype, NullType)]
    type_classes = set(map(type, known_types))
    if type_classes == {StructType}:
        field_maps = [_fields_by_name(struct) for struct in known_types]
        keys = dict.fromkeys(key for field_map in field_maps for key in field_map)
        field_groups = (
            [field_map[key] for field_map in field_maps if key in field_map]
            for key in keys
        )
        return StructType(
            [
                StructField(fields[-1].name, merge_types([f.dataType for f in fields]))
                for fields in field_groups
            ]
        )
    if type_classes == {ArrayType}:
        return ArrayType(merge_types([dtype.elementType for dtype in known_types]))
    if type_classes == {MapType}:
        return MapType(
            merge_types([dtype.keyType for dtype in known_types]),
            merge_types([dtype.valueType for dtype in known_types]),
        )
    common = common_type(known_types)
    return (
        common
        if may_round
        or not any(_may_lose_precision(dtype, common) for dtype in known_types)
        else StringType()
    )


def _widen(value: Column, source: DataType, target: DataType) -> Column:
    if source.simpleString() == target.simpleString() or isinstance(
        source, (NullType, *TIMESTAMP_TYPES)
    ):
        return value.cast(target)
    if isinstance(target, StructType):
        return when(
            value.isNotNull(), F.struct(*_widen_fields(value.getField, source, target))
        )
    if isinstance(target, ArrayType):
        return transform(
            value, lambda item: _widen(item, source.elementType, target.elementType)
        )
    if isinstance(target, MapType):
        with_widened_keys = transform_keys(
            value, lambda key, _: _widen(key, source.keyType, target.keyType)
        )
        return transform_values(
            with_widened_keys,
            lambda _, item: _widen(item, source.valueType, target.valueType),
        )
    return (
        to_text(value, source) if isinstance(target, StringType) else value.cast(target)
    )


def _widen_fields(
    get_column: Callable[[str], Column], source: StructType, target: StructType
) -> list[Column]:
    def widen_field(field: StructField, source_field: StructField | None) -> Column:
        return (
            _widen(get_column(source_field.name), source_field.dataType, field.dataType)
            if source_field
            else lit(None).cast(field.dataType)
        )

    source_fields = _fields_by_name(source)
    return [
        widen_field(field, source_fields.get(key)).alias(field.name)
        for key, field in _fields_by_name(target).items()
    ]


def _value_loses_precision(value: Column, source: DataType, target: DataType) -> Column:
    """Return whether widening would lose precision for the value or any number nested in it."""
    if isinstance(source, StructType) and isinstance(target, StructType):
        target_fields = _fields_by_name(target)
        field_checks = (
            _value_loses_precision(
                value[f.name], f.dataType, target_fields[key].dataType
            )
            for key, f in _fields_by_name(source).items()
        )
        return functools.reduce(operator.or_, field_checks, lit(False))
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return exists(
            value,
            lambda item: _value_loses_precision(
                item, source.elementType, target.elementType
            ),
        )
    if isinstance(source, MapType) and isinstance(target, MapType):
        has_lossy_key = exists(
            map_keys(value),
            lambda key: _value_loses_precision(key, source.keyType, target.keyType),
        )
        return has_lossy_key | exists(
            map_values(value),
            lambda item: _value_loses_precision(
                item, source.valueType, target.valueType
            ),
        )
    if _may_lose_precision(source, target):
        return (F.abs(value.cast(target)) >= 2**53) | (
            value.cast(target).try_cast(source) != value
        )
    return lit(False)


def _any_row_loses_precision(
    dfs: Sequence[DataFrame], target_field: StructField
) -> bool:
    sources = (
        (df, _fields_by_name(df.schema).get(target_field.name.lower())) for df in dfs
    )
    lossy_dfs = (
        df.filter(
            _value_loses_precision(
                named(field.name), field.dataType, target_field.dataType
            )
        )
        for df, field in sources
        if field
    )
    return not all(df.isEmpty() for df in lossy_dfs)


def union_versions(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union versions of a table, given oldest first, by column name. Missing columns and fields are filled with null.

    Numbers widen from integer to decimal to double, dates widen to timestamps, and incompatible types become strings.
    Longs and decimals mixed with doubles are checked against the data, and fall back to string if any value would
    lose precision.
    """
    schemas = [df.schema for df in dfs]
    candidates = zip(widest_type(schemas), widest_type(schemas, may_round=False))
    target = StructType(
        [
            (
                lossless
                if lossless != default and _any_row_loses_precision(dfs, default)
                else default
            )
            for default, lossless in candidates
        ]
    )
    aligned = (df.select(_widen_fields(named, df.schema, target)) for df in dfs)
    return functools.reduce(DataFrame.union, aligned)
