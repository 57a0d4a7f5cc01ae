"""Plain-text helpers for splitting lines, cleaning cells and counting regex matches."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    trim,
    when,
)

from sparkwrangle.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def strip_bom(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines on LF or CRLF, removing any leading byte order mark."""
    return split(replace(strip_bom(text), lit("\r\n"), lit("\n")), "\n")


def non_empty_lines(text: ColumnOrName) -> Column:
    return array_remove(split_lines(text), "")


def clean_cell(cell: ColumnOrName) -> Column:
    """Trim leading and trailing spaces from a cell; return null if the result is empty."""
    trimmed = trim(cell)
    return when(trimmed != "", trimmed)


def count_matches(text: ColumnOrName, pattern: str) -> Column:
    """Count non-overlapping matches of a Java regex, returning 0 for null. A dot also matches line breaks."""
    # Spark counts by extracting every match. The two most common cases, "." and plain literals, only need lengths.
    if pattern == ".":
        count = length(text)
    elif re.fullmatch(r"[\w ,;:/=%&#@-]+", pattern):
        matched_bytes = octet_length(text) - octet_length(
            replace(text, lit(pattern), lit(""))
        )
        count = (matched_bytes / len(pattern.encode())).cast("int")
    else:
        count = array_size(regexp_extract_all(text, lit(f"(?s){pattern}"), 0))
    return coalesce(count, lit(0))
