"""Read a time range from a time-partitioned table with partition pruning.

Spark prunes only on the partition column and doesn't know that ``day_of_started_at`` is derived from ``started_at``.
This module converts a range on the time column into a range of partition values in the table's time unit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import TimestampType

from sparkwrangle.functions.columns import named
from sparkwrangle.sinks.tables import (
    CatalogTable,
    FolderTable,
    TimePartitioning,
    partition_value,
)

# Largest possible difference between the UTC offsets of two time zones.
_MAX_TIMEZONE_DIFFERENCE = dt.timedelta(hours=26)
_ONE_MICROSECOND = dt.timedelta(microseconds=1)


def _to_datetime(bound: dt.date) -> dt.datetime:
    return (
        bound
        if isinstance(bound, dt.datetime)
        else dt.datetime.combine(bound, dt.time())
    )


def _partition_for_bound(bound: dt.date, offset: dt.timedelta, unit: str) -> str:
    """Return the partition value for ``bound + offset``. These strings sort chronologically."""
    timestamp = _to_datetime(bound).replace(tzinfo=None)
    timestamp += max(
        min(offset, dt.datetime.max - timestamp), dt.datetime.min - timestamp
    )
    if unit == "HOUR":
        return timestamp.isoformat(timespec="hours")
    period_start = {"DAY": {}, "MONTH": {"day": 1}, "YEAR": {"month": 1, "day": 1}}[
        unit
    ]
    return timestamp.date().replace(**period_start).isoformat()


def _partition_range(
    start: dt.date | None, end: dt.date | None, unit: str, margin: dt.timedelta
) -> tuple[str, str]:
    first = _partition_for_bound(start or dt.datetime.min, -margin, unit)
    return first, _partition_for_bound(
        end or dt.datetime.max, margin - _ONE_MICROSECOND, unit
    )


def _scan_partitions(
    table: FolderTable | CatalogTable,
    partitioning: TimePartitioning,
    first: str,
    last: str,
) -> DataFrame:
    """Scan a table. Folder tables use explicit partition paths, as Spark would list all files before pruning."""
    if isinstance(table, CatalogTable):
        return table.read()
    folders = (
        name
        for name in table.partition_folders()
        if first <= (partition_value(name) or "") <= last
    )
    paths = [f"{table.path}/{name}" for name in folders]
    spark = table.spark
    template_df = (
        spark.read.parquet(paths[0])
        if paths
        else spark.createDataFrame([], table.data_schema())
    )
    return (
        spark.read.schema(partitioning.add_to(template_df).schema)
        .option("basePath", table.path)
        .parquet(*paths)
    )


def read_time_range(
    spark: SparkSession,
    source: str | CatalogTable,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read the rows of a folder or catalog table from ``start`` (inclusive) to ``end`` (exclusive).

    The time column and unit are inferred from the table. Each bound is a date (midnight), a datetime, or ``None``
    (unbounded). Rows with a null time are always excluded. For a timezone-aware column, naive bounds use the session
    time zone, and about one extra day is scanned on each side because the writer's time zone is unknown.
    """
    table = FolderTable(spark, source) if isinstance(source, str) else source
    partitioning = table.partitioning()
    if partitioning is None:
        raise ValueError(f"{source} is not a time-partitioned table")
    first, last = _partition_range(start, end, partitioning.unit, dt.timedelta())
    df = _scan_partitions(table, partitioning, first, last)
    if is_tz_aware := isinstance(
        df.schema[partitioning.column].dataType, TimestampType
    ):
        first, last = _partition_range(
            start, end, partitioning.unit, _MAX_TIMEZONE_DIFFERENCE
        )
        df = _scan_partitions(table, partitioning, first, last)

    def to_timestamp_literal(bound: dt.date) -> Column:
        return lit(_to_datetime(bound).isoformat()).cast(
            "timestamp_ltz" if is_tz_aware else "timestamp_ntz"
        )

    time_col = named(partitioning.column)
    partition_col = named(partitioning.name)
    df = df.filter(partition_col.isNotNull())
    if start is not None:
        df = df.filter(
            (partition_col >= first) & (time_col >= to_timestamp_literal(start))
        )
    if end is not None:
        df = df.filter((partition_col <= last) & (time_col < to_timestamp_literal(end)))
    return df.drop(partitioning.name)
