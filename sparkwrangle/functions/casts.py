"""Safe casts that return null for invalid values, and type inference for string columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    date_from_unix_date,
    floor,
    isnan,
    lit,
    nanvl,
    replace,
    rint,
    substring_index,
    unix_date,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sparkwrangle.functions.columns import ColumnOrName, as_column
from sparkwrangle.functions.dates import parse_date, parse_iso_date
from sparkwrangle.functions.json_records import to_json_text
from sparkwrangle.functions.numbers import (
    is_number,
    parse_int_literal,
    parse_number,
    truncate_to_int,
)

TRUE_LITERALS = ("TRUE", "true", "True", "T")
FALSE_LITERALS = ("FALSE", "false", "False", "F")

NESTED_TYPES = (ArrayType, StructType, MapType)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
STRING_TYPE = StringType()


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse common spellings of true and false. Anything else, including ``yes``, ``1`` and padded text, is null."""
    text = as_column(text)
    return when(text.isin(*TRUE_LITERALS), True).when(text.isin(*FALSE_LITERALS), False)


def parse_boolean_literal(text: ColumnOrName) -> Column:
    """Parse exactly ``TRUE`` or ``FALSE``; return null otherwise."""
    text = as_column(text)
    return when(text == "TRUE", True).when(text == "FALSE", False)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a date in a ``parse_date`` format, with an optional time of day, as ``timestamp_ntz``."""
    return when(
        parse_date(text).isNotNull(),
        replace(text, lit("/"), lit("-")).try_cast("timestamp_ntz"),
    )


def to_text(value: Column, source: DataType = STRING_TYPE) -> Column:
    """Cast to string.

    Booleans become ``TRUE`` or ``FALSE``, whole doubles are formatted as integers, timestamps are truncated to
    seconds, and nested values are serialized as JSON.
    """
    if isinstance(source, BooleanType):
        return when(value, "TRUE").when(~value, "FALSE")
    if isinstance(source, (FloatType, DoubleType)):
        is_whole = (value == rint(value)) & (F.abs(value) < 1e15)
        return when(is_whole, value.cast("long").cast("string")).otherwise(
            value.cast("string")
        )
    if isinstance(source, TIMESTAMP_TYPES):
        return substring_index(value.cast("string"), ".", 1)
    if isinstance(source, NESTED_TYPES):
        return to_json_text(value)
    return value.cast("string")


def to_double(value: Column, source: DataType = STRING_TYPE) -> Column:
    """Cast numbers and numeric strings to double. Booleans become 1 or 0, and dates become days since 1970-01-01."""
    if isinstance(source, StringType):
        return parse_number(value)
    if isinstance(source, DateType):
        return unix_date(value).cast("double")
    return (
        value if isinstance(source, (NumericType, BooleanType)) else lit(None)
    ).cast("double")


def to_integer(value: Column, source: DataType = STRING_TYPE) -> Column:
    """Cast with ``to_double`` and truncate toward zero; return null if the magnitude exceeds 2147483647."""
    return truncate_to_int(to_double(value, source))


def to_boolean(value: Column, source: DataType = STRING_TYPE) -> Column:
    """Cast to boolean. Strings are parsed with ``parse_boolean``, and numbers are true if non-zero."""
    if isinstance(source, StringType):
        return parse_boolean(value)
    return nanvl(to_double(value, source), lit(None).cast("double")) != 0


def to_date(value: Column, source: DataType = STRING_TYPE) -> Column:
    """Cast to date. Strings use ``parse_date``, timestamps are truncated, and numbers are days since 1970-01-01."""
    if isinstance(source, StringType):
        return parse_date(value)
    if isinstance(source, NumericType):
        days = value.cast("double")
        return date_from_unix_date(when(~isnan(days), floor(days)).try_cast("int"))
    return (
        value if isinstance(source, (DateType, *TIMESTAMP_TYPES)) else lit(None)
    ).cast("date")


# Candidate types for inference, in order of preference, each mapped to its strict literal parser.
LITERAL_PARSERS: dict[str, Callable[[Column], Column]] = {
    "boolean": parse_boolean_literal,
    "int": parse_int_literal,
    "bigint": lambda text: parse_int_literal(text, "bigint"),
    "double": lambda text: parse_number(text, padded=False),
    "date": parse_iso_date,
    "string": lambda text: text,
}
_TYPE_BIT = {name: 1 << position for position, name in enumerate(LITERAL_PARSERS)}


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types a value can be parsed as, for ``narrowest_type``. Null input returns null."""

    def build_mask(*type_names: str) -> int:
        return sum(_TYPE_BIT[name] for name in (*type_names, "string"))

    numeric_mask = (
        when(parse_int_literal(text).isNotNull(), build_mask("int", "bigint", "double"))
        .when(
            parse_int_literal(text, "bigint").isNotNull(),
            build_mask("bigint", "double"),
        )
        .otherwise(build_mask("double"))
    )
    return (
        when(text.isin("TRUE", "FALSE"), build_mask("boolean"))
        .when(is_number(text), numeric_mask)
        .when(parse_iso_date(text).isNotNull(), build_mask("date"))
        .when(text.isNotNull(), build_mask())
    )


def narrowest_type(
    fits: ColumnOrName, among: Iterable[str] = tuple(LITERAL_PARSERS)
) -> Column:
    """Aggregate ``compatible_type_mask`` results to the name of the first type compatible with every value.

    If there are no non-null values, all types are considered compatible.
    """
    common_mask = coalesce(bit_and(fits), lit(-1))
    return coalesce(
        *(when(common_mask.bitwiseAND(_TYPE_BIT[name]) != 0, name) for name in among)
    )


def infer_majority_type(
    mask_counts: Mapping[int, int], max_invalid_ratio: float
) -> str:
    """Return the first type compatible with the most values, given value counts per ``compatible_type_mask``.

    Fall back to ``string`` if the fraction of incompatible values exceeds ``max_invalid_ratio`` or there are no values.
    """
    type_counts = {
        name: sum(n for mask, n in mask_counts.items() if mask & bit)
        for name, bit in _TYPE_BIT.items()
    }
    n_values = type_counts.pop("string")
    best = max(type_counts, key=type_counts.get)
    return (
        best
        if type_counts[best]
        and n_values - type_counts[best] <= max_invalid_ratio * n_values
        else "string"
    )
