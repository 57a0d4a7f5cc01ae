"""Parsers for the number formats found in data exports. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    rint,
)

from sparkwrangle.functions.columns import ColumnOrName, as_column

# Stricter than Spark's built-in cast, which also accepts NaN, Infinity, hex floats and type suffixes such as 12d.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
UNICODE_MINUS = "\N{MINUS SIGN}"


def _anchored_number_pattern(padded: bool) -> str:
    return rf"\A\s*+{NUMBER_PATTERN}\s*+\z" if padded else rf"\A{NUMBER_PATTERN}\z"


def _to_double(text: ColumnOrName, padded: bool) -> Column:
    return regexp_substr(text, lit(_anchored_number_pattern(padded))).try_cast("double")


def _normalise_minus_sign(text: ColumnOrName) -> Column:
    return replace(text, lit(UNICODE_MINUS), lit("-"))


def is_number(text: ColumnOrName, *, padded: bool = False) -> Column:
    """Check whether text is a decimal number of any magnitude. ``padded`` allows surrounding ASCII whitespace."""
    return as_column(text).rlike(_anchored_number_pattern(padded))


def parse_number(text: ColumnOrName, *, padded: bool = True) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    return nullif(nullif(_to_double(text, padded), lit(math.inf)), lit(-math.inf))


def truncate_to_int(number: Column) -> Column:
    """Truncate a number toward zero; return null if the magnitude exceeds 2147483647."""
    return nullif(number.try_cast("int"), lit(-(2**31)))


def parse_int_literal(text: ColumnOrName, type_name: str = "int") -> Column:
    """Parse digits with an optional sign as the given integer type. ``2.0`` and ``1e3`` return null."""
    return regexp_substr(text, lit(r"\A[+-]?[0-9]++\z")).try_cast(type_name)


def parse_int(text: ColumnOrName) -> Column:
    """Parse a number, ignoring no-break spaces and other non-ASCII characters, and truncate it toward zero.

    A regular space or a comma inside the number is ambiguous and returns null.
    """
    ascii_text = regexp_replace(_normalise_minus_sign(text), r"[^\x00-\x7F]+", "")
    return truncate_to_int(_to_double(ascii_text, padded=True))


def normalise_number(text: ColumnOrName, *, drop_non_ascii: bool = True) -> Column:
    """Normalise a locale-formatted amount such as ``1 234,5`` to ``1234.5``, without validating the result.

    ``drop_non_ascii`` also strips non-ASCII characters, such as the ruble sign.
    """
    if drop_non_ascii:
        stripped = regexp_replace(
            _normalise_minus_sign(text), r"[\s\x{80}-\x{10FFFF}]+", ""
        )
    else:
        stripped = regexp_replace(text, r"\s+", "")
    return replace(stripped, lit(","), lit("."))


def parse_rounded_int(text: ColumnOrName, *, drop_non_ascii: bool = True) -> Column:
    """Parse an amount with spaces, a decimal comma or a non-ASCII currency symbol, rounding half to even.

    Commas are always treated as decimal separators, so ``1,234`` returns 1 and ``1,234.5`` returns null.
    """
    number = _to_double(
        normalise_number(text, drop_non_ascii=drop_non_ascii), padded=False
    )
    return truncate_to_int(rint(number))


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))
