"""Parsing of ``key=value`` tokens, as found in URL query strings and script arguments.

Tokens are split on the first ``=``. A token without ``=`` has a null value. Duplicate keys keep the last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from sparkwrangle.functions.columns import ColumnOrName, last_per_key


def _substring_after(text: Column, delimiter: str) -> Column:
    position = instr(text, delimiter)
    return when(position > 0, substr(text, position + 1))


def url_query(url: ColumnOrName) -> Column:
    """Extract the undecoded query string between a URL's first ``?`` and its fragment; return null if absent."""
    return _substring_after(substring_index(url, "#", 1), "?")


def query_value(query: ColumnOrName, key: str) -> Column:
    """Look up a key's value in an ``&``-separated query string without splitting it."""
    delimited = concat(lit("&"), query, lit("&"))
    suffix = substring_index(delimited, f"&{key}=", -1)
    return when(
        delimited.contains(f"&{key}=") & ~suffix.contains(f"&{key}&"),
        substring_index(suffix, "&", 1),
    )


def token_entries(tokens: ColumnOrName) -> Column:
    """Parse an array of tokens into ``key, value`` structs, one per key. Null tokens and empty keys are skipped."""
    entries = transform(
        tokens,
        lambda token: struct(
            substring_index(token, "=", 1).alias("key"),
            _substring_after(token, "=").alias("value"),
        ),
    )
    return last_per_key(F.filter(entries, lambda entry: entry["key"] != ""))
