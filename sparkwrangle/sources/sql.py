"""Run user-supplied SQL queries on Spark or an external database."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparkwrangle.sources.database import Database, read_in_ranges


def read_sql_query(
    spark: SparkSession,
    sql: str,
    *,
    tables: Mapping[str, DataFrame] | None = None,
    parameters: Mapping[str, Any] | None = None,
    database: Database | None = None,
    split_on: str | None = None,
) -> DataFrame:
    """Run a query against Spark's catalog, or ``database`` if given, and return the full result. Errors propagate.

    On Spark, ``tables`` are registered as temporary views and ``parameters`` are bound to ``:name`` markers.

    A database result is read over a single connection unless ``split_on`` names an integer column to partition by.
    Each task then runs the query for one range of that column, so the source tables must not change during the read.
    """
    if not isinstance(sql, str):
        raise TypeError(f"the query must be SQL text, not {type(sql).__name__}")
    if database is not None:
        if tables or parameters:
            raise ValueError(
                "a query that runs inside a database takes neither tables nor parameters"
            )
        return read_in_ranges(spark, database, f"({sql}\n) query_result", split_on)
    if split_on is not None:
        raise ValueError(
            "split_on is for queries that run inside a database; Spark splits its own"
        )
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(parameters or {}))
