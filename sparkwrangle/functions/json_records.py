"""Parsing of top-level fields in JSON records whose schema isn't known in advance.

Keys are case-sensitive, and duplicate keys keep the last value. Every value is represented as text: a string's content,
``true`` or ``false``, a number in plain decimal notation, or compact JSON with keys in source order and non-ASCII
characters unescaped. Numbers that overflow a double are preserved verbatim, and JSON null becomes SQL null. Spark's
variant type isn't suitable here, because it sorts nested keys and rejects duplicate keys by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    call_function,
    coalesce,
    concat,
    decode,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from sparkwrangle.functions.columns import ColumnOrName, evaluate_once, last_per_key

VALUE_KINDS = ("array", "boolean", "number", "object", "string")

# Options that make to_json preserve null fields and microsecond precision.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
# A Unicode noncharacter, reserved for internal use. It marks numbers that are passed through the parser as strings.
_VERBATIM_MARKER = "\ufdd0"


def to_json_text(nested: ColumnOrName) -> Column:
    """Serialize an array, struct or map as compact, lossless JSON. Null input returns null."""
    return to_json(nested, LOSSLESS_JSON_OPTIONS)


def _parse_top_level(payload: ColumnOrName) -> Column:
    """Parse a JSON object into a map that may contain duplicate keys; return null for any other payload.

    ``from_json`` ignores anything after the first value. Parsing the payload as the first of two array elements
    turns such trailing text into a parse error.
    """
    wrapped = from_json(
        concat(lit("["), payload, lit(",null]")),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    return evaluate_once(
        wrapped,
        lambda items: when(
            (array_size(items) == 2) & get(items, 1).isNull(), get(items, 0)
        ),
    )


def _marked_values(payload: ColumnOrName) -> Column:
    """Return the top-level values, prefixing strings with a space to distinguish ``"1"`` from ``1``.

    A space inserted after an opening quote becomes part of the string; one after a closing quote is ignored.
    """
    return map_values(
        from_json(replace(payload, lit('"'), lit('" ')), "map<string,string>")
    )


def _infer_value_kind(marked: Column) -> Column:
    return (
        when(marked.startswith(" "), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .when(marked.isNotNull(), "number")
    )


def _unescape_surrogates(json_text: Column) -> Column:
    """Decode the surrogate pair escapes Spark writes for emoji and other characters above U+FFFF in nested values."""
    pair_pattern = r"\\uD[89AB]..\\uD[C-F].."

    def unescape(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"), lit(""))), "UTF-16BE")
        return when(token.rlike(rf"\A{pair_pattern}"), character).otherwise(token)

    return array_join(
        transform(
            regexp_extract_all(json_text, lit(rf"{pair_pattern}|\\.|[^\\]+"), 0),
            unescape,
        ),
        "",
    )


def _expand_scientific_notation(json_text: Column) -> Column:
    """Convert Spark's scientific notation for large and small floats to plain decimals. Strings are unchanged."""

    def expand(token: Column) -> Column:
        plain_decimal = call_function(
            "format_number", token.try_cast("double"), lit(_PLAIN_DECIMAL_FORMAT)
        )
        return when(token.rlike(r"\A[-0-9.]++E"), plain_decimal).otherwise(token)

    tokens = regexp_extract_all(
        json_text, lit(rf'{_STRING_TOKEN}|[-0-9.E]++|[^-0-9"]++'), 0
    )
    return array_join(transform(tokens, expand), "")


def _quote_huge_numbers(payload: ColumnOrName) -> Column:
    """Convert numbers that Spark would parse as infinity to strings prefixed with ``_VERBATIM_MARKER``."""

    def quote_if_overflowing(token: Column) -> Column:
        overflows = F.abs(token.try_cast("double")) == float("inf")
        return when(
            overflows, concat(lit(f'"{_VERBATIM_MARKER}'), token, lit('"'))
        ).otherwise(token)

    tokens = regexp_extract_all(
        payload, lit(rf'{_STRING_TOKEN}|[-0-9][-+0-9.eE]*+|[^-0-9"]++'), 0
    )
    return array_join(transform(tokens, quote_if_overflowing), "")


def _may_have_overflowed(text: Column) -> Column:
    return text.contains('Infinity"')


def _may_need_rewriting(text: Column) -> Column:
    return (
        text.contains("\\uD")
        | (text.contains("E") & text.rlike("[0-9]E-?[0-9]"))
        | _may_have_overflowed(text)
    )


def _format_value(text: Column, kind: Column) -> Column:
    rewritten = regexp_replace(
        _unescape_surrogates(_expand_scientific_notation(text)),
        f'"{_VERBATIM_MARKER}([^"]++)"',
        "$1",
    )
    return (
        when(kind == "string", text)
        .when(text.startswith(_VERBATIM_MARKER), substr(text, lit(2)))
        .when(_may_need_rewriting(text) | text.contains(_VERBATIM_MARKER), rewritten)
        .otherwise(text)
    )


def _extract_fields(top_level: Column, payload: ColumnOrName) -> Column:
    def build_field(entry: Column, kind: Column) -> Column:
        return struct(
            entry["key"].alias("key"),
            _format_value(entry["value"], kind).alias("text"),
            kind.alias("kind"),
        )

    reparsed = from_json(_quote_huge_numbers(payload), "map<string,string>")
    record = when(
        exists(map_values(top_level), _may_have_overflowed), reparsed
    ).otherwise(top_level)
    return last_per_key(
        zip_with(
            map_entries(record),
            transform(_marked_values(payload), _infer_value_kind),
            build_field,
        )
    )


def record_fields(payload: ColumnOrName) -> Column:
    """Parse a JSON object into an array of ``key, text, kind`` structs; return null for any other payload.

    ``kind`` is one of ``VALUE_KINDS``, or null for JSON null. Use the faster ``parse_record`` if ``kind`` isn't
    needed.
    """
    return evaluate_once(
        _parse_top_level(payload), lambda record: _extract_fields(record, payload)
    )


def fields_to_map(fields: Column) -> Column:
    """Convert the result of ``record_fields`` to a map from key to text."""
    return map_from_arrays(fields["key"], fields["text"])


def parse_record(payload: ColumnOrName) -> Column:
    """Parse a JSON object into a map from key to text; return null for any other payload."""

    def normalise(record: Column) -> Column:
        has_duplicates = array_size(array_distinct(map_keys(record))) < size(record)
        needs_cleanup = has_duplicates | exists(map_values(record), _may_need_rewriting)
        return when(
            needs_cleanup,
            evaluate_once(_extract_fields(record, payload), fields_to_map),
        ).otherwise(record)

    return evaluate_once(_parse_top_level(payload), normalise)


def first_stated(record: ColumnOrName, *keys: str) -> Column:
    """Return the first non-null value among the given keys of a parsed record."""
    return coalesce(*(try_element_at(record, lit(key)) for key in keys))
