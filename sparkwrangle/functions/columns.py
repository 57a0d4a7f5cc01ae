"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    get,
    sort_array,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def quote(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots, spaces or backticks."""
    return col(quote(name))


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression wherever it appears in a branch or a lambda, and once per element in a lambda.
    """
    return get(transform(array(value), func), 0)


def last_per_key(entries: Column) -> Column:
    """Deduplicate an array of structs by their non-null ``key`` field, keeping the last entry for each key."""

    def deduplicate(items: Column) -> Column:
        indexed = transform(
            items,
            lambda item, i: struct(item["key"].alias("key"), i, item.alias("item")),
        )
        return evaluate_once(
            sort_array(indexed),
            lambda ordered: F.filter(
                ordered,
                lambda entry, i: ~entry["key"].eqNullSafe(get(ordered, i + 1)["key"]),
            ),
        )["item"]

    def deduplicate_if_needed(items: Column) -> Column:
        has_duplicates = array_size(array_distinct(items["key"])) < array_size(items)
        return when(has_duplicates, deduplicate(items)).otherwise(items)

    return evaluate_once(entries, deduplicate_if_needed)
