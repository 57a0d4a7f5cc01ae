"""Parses arrays of ``key=value`` tokens into columns or typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline, lit, map_from_entries, when

from sparkwrangle.functions.casts import parse_boolean_literal
from sparkwrangle.functions.columns import named
from sparkwrangle.functions.key_values import token_entries
from sparkwrangle.functions.numbers import parse_number
from sparkwrangle.operators.records import collect_column_types, map_to_columns


def explode_key_values(df: DataFrame, tokens_column: str) -> DataFrame:
    """Return one row per input row and ``key``, with the value in ``bool_value``, ``number_value`` or ``text_value``.

    Types are inferred per value: boolean if exactly TRUE or FALSE, numeric if a finite number, otherwise text.
    """
    other_columns = [named(name) for name in df.columns if name != tokens_column]
    parsed_df = df.select(
        *other_columns, inline(token_entries(named(tokens_column)))
    ).withColumns(
        {
            "bool_value": parse_boolean_literal("value"),
            "number_value": parse_number("value"),
        }
    )
    is_text = col("bool_value").isNull() & col("number_value").isNull()
    return parsed_df.withColumn("text_value", when(is_text, col("value"))).drop("value")


def parse_key_values(
    df: DataFrame,
    tokens_column: str,
    *,
    keys: Sequence[str] | None = None,
    convert_types: bool = True,
) -> DataFrame:
    """Replace the tokens column with one column per key. If ``keys`` is omitted, scan the data to discover them.

    With ``convert_types``, a column is cast to boolean or double if all its values parse as that type.
    """
    column_types = dict.fromkeys(keys or (), "string")
    if keys is None or convert_types:
        exploded_df = explode_key_values(df.select(named(tokens_column)), tokens_column)
        n_booleans = count("bool_value")
        n_numbers = count("number_value")
        n_strings = count("text_value")
        column_type = (
            when(
                lit(not convert_types)
                | (n_strings > 0)
                | ((n_booleans > 0) == (n_numbers > 0)),
                "string",
            )
            .when(n_booleans > 0, "boolean")
            .otherwise("double")
        )
        inferred_types = exploded_df.groupBy("key").agg(
            column_type.alias("column_type")
        )
        column_types |= collect_column_types(
            inferred_types
            if keys is None
            else inferred_types.filter(col("key").isin(list(keys)))
        )
    map_df = df.withColumn(
        tokens_column, map_from_entries(token_entries(named(tokens_column)))
    )
    return map_to_columns(map_df, tokens_column, column_types)
