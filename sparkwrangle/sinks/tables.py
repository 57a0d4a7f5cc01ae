"""Folder and catalog Parquet tables with optional time partitioning."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, trunc
from pyspark.sql.types import DateType, StructType

from sparkwrangle import storage
from sparkwrangle.functions.casts import TIMESTAMP_TYPES
from sparkwrangle.functions.columns import named
from sparkwrangle.operators.rows import check_choice
from sparkwrangle.sinks.replacing import recover_pending_swaps, replace_folder

TIME_UNITS = ("HOUR", "DAY", "MONTH", "YEAR")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Table property marking a fully written catalog table whose swap is incomplete. Its value is the swap ID.
_PENDING_SWAP = "sparkwrangle.pending_swap"


def partition_value(folder: str) -> str | None:
    """Return the value of a ``key=value`` folder, or ``None`` for the null partition."""
    value = folder.partition("=")[2]
    return None if value == _NULL_PARTITION else value


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning by a date or timestamp column, truncated to a time unit.

    The partition column name encodes both, as in ``day_of_started_at``, so they can be inferred from a stored table.
    """

    unit: str
    column: str

    def __post_init__(self) -> None:
        check_choice("the time unit", self.unit, TIME_UNITS)

    @classmethod
    def from_name(cls, name: str) -> TimePartitioning:
        match = re.fullmatch(rf"({'|'.join(TIME_UNITS).lower()})_of_(.+)", name)
        if not match:
            raise ValueError(
                f"the table is partitioned by {name}, which is no unit of time"
            )
        return cls(match[1].upper(), match[2])

    @property
    def name(self) -> str:
        return f"{self.unit.lower()}_of_{self.column}"

    @property
    def value(self) -> Column:
        """The partition value: the period's start date, or a string such as ``2024-03-15T10`` for hourly partitions."""
        time_col = named(self.column)
        if self.unit == "HOUR":
            hour = substring_index(
                time_col.cast("timestamp_ntz").cast("string"), ":", 1
            )
            return F.replace(hour, lit(" "), lit("T"))
        return (
            time_col.cast("date")
            if self.unit == "DAY"
            else trunc(time_col.cast("date"), self.unit)
        )

    def last_day(self, folder: str) -> dt.date | None:
        """Return the last day covered by a partition folder, or ``None`` for the null partition."""
        value = partition_value(folder)
        if value is None:
            return None
        day = dt.date.fromisoformat(value[:10])
        if self.unit == "MONTH":
            return day.replace(day=calendar.monthrange(day.year, day.month)[1])
        return day.replace(month=12, day=31) if self.unit == "YEAR" else day

    def add_to(self, df: DataFrame) -> DataFrame:
        if self.column not in df.columns or not isinstance(
            df.schema[self.column].dataType, (DateType, *TIMESTAMP_TYPES)
        ):
            raise ValueError(f"{self.column} is not a date or timestamp column")
        return df.withColumn(self.name, self.value)


def by_month(column: str) -> TimePartitioning:
    return TimePartitioning("MONTH", column)


@dataclass(frozen=True)
class FolderTable:
    """A table stored as a folder of Parquet files."""

    spark: SparkSession
    path: str

    def partition_folders(self) -> list[str]:
        return storage.list_names(self.spark, self.path, "*=*")

    def exists(self) -> bool:
        """Complete any interrupted swap, then return whether the table exists."""
        recover_pending_swaps(self.spark, self.path)
        return storage.count_entries(self.spark, f"{self.path}/[^_.]*") > 0

    def partitioning(self) -> TimePartitioning | None:
        folders = self.partition_folders()
        return (
            TimePartitioning.from_name(unquote(folders[0].split("=")[0]))
            if folders
            else None
        )

    def data_schema(self) -> StructType:
        """Return the schema without the partition column, inferred from one partition to avoid listing them all."""
        return self.spark.read.parquet(
            "/".join([self.path, *self.partition_folders()[:1]])
        ).schema

    def count_files(self) -> int:
        n_files, _ = storage.folder_size(self.spark, self.path)
        return n_files - storage.count_entries(self.spark, f"{self.path}/_SUCCESS")

    def read(self, schema: StructType | None = None) -> DataFrame:
        return (
            self.spark.read if schema is None else self.spark.read.schema(schema)
        ).parquet(self.path)

    def read_partitions(
        self, values: Iterable[str | None], schema: StructType
    ) -> DataFrame:
        """Read the partitions with the given values, without listing files in other partitions."""
        requested_values = set(values)
        folders = [
            folder
            for folder in self.partition_folders()
            if partition_value(folder) in requested_values
        ]
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def append(self, writer: DataFrameWriter) -> None:
        writer.save(self.path)

    def replace(self, writer: DataFrameWriter) -> None:
        replace_folder(self.spark, self.path, writer.save)

    def create(self, df: DataFrame, partitioning: TimePartitioning | None) -> None:
        """Create an empty table with the schema of ``df``. An empty null partition records any partitioning."""
        df.limit(0).write.parquet(
            f"{self.path}/{partitioning.name}={_NULL_PARTITION}"
            if partitioning
            else self.path
        )


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in Spark's catalog."""

    spark: SparkSession
    name: str

    def _partition_columns(self) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]

    def _finish_pending_swaps(self) -> None:
        namespace, dot, table_name = self.name.rpartition(".")
        tables_df = self.spark.sql(
            f"SHOW TABLES {dot and 'IN'} {namespace} LIKE '{table_name}|{table_name}_new_*'"
        )
        for table in tables_df.filter("NOT isTemporary").collect():
            properties = dict(
                self.spark.sql(
                    f"SHOW TBLPROPERTIES {namespace}{dot}{table['tableName']}"
                ).collect()
            )
            if _PENDING_SWAP in properties:
                self._finish_swap(properties[_PENDING_SWAP])

    def exists(self) -> bool:
        """Complete any interrupted swap, then return whether the table exists."""
        self._finish_pending_swaps()
        return self.spark.catalog.tableExists(self.name)

    def partitioning(self) -> TimePartitioning | None:
        columns = self._partition_columns()
        return TimePartitioning.from_name(columns[0]) if columns else None

    def data_schema(self) -> StructType:
        return self.read().drop(*self._partition_columns()).schema

    def count_files(self) -> int:
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )
        return FolderTable(self.spark, metadata["location"]).count_files()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, writer: DataFrameWriter) -> None:
        self._finish_pending_swaps()
        writer.saveAsTable(self.name)

    def replace(self, writer: DataFrameWriter) -> None:
        """Write a staging table and swap it in. The old table is kept as ``<name>_replaced_<id>`` until dropped.

        Once fully written, the staging table is marked as a pending swap. An interruption before that leaves the
        table unchanged. After a later interruption, the next load completes the swap first.
        """
        if not self.exists():
            self.append(writer)
            return
        swap_id = uuid.uuid4().hex[:12]
        writer.saveAsTable(f"{self.name}_new_{swap_id}")
        self.spark.sql(
            f"ALTER TABLE {self.name}_new_{swap_id} SET TBLPROPERTIES ('{_PENDING_SWAP}' = '{swap_id}')"
        )
        self._finish_swap(swap_id)

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {table} RENAME TO {new_name}")

    def _finish_swap(self, swap_id: str) -> None:
        """Run the remaining steps of a swap, clearing the pending-swap property last."""
        staging = f"{self.name}_new_{swap_id}"
        backup = f"{self.name}_replaced_{swap_id}"
        table_exists = self.spark.catalog.tableExists
        if table_exists(staging):
            if table_exists(self.name) and table_exists(backup):
                raise RuntimeError(
                    f"another writer made {self.name} during a swap; move its rows to {staging} and drop it"
                )
            if table_exists(self.name):
                self._rename(self.name, backup)
            self._rename(staging, self.name)
        for table in (self.name, backup):
            # Some catalogs don't update partition locations when a table is renamed.
            if (
                table_exists(table)
                and CatalogTable(self.spark, table)._partition_columns()
            ):
                self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        self.spark.sql(
            f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ('{_PENDING_SWAP}')"
        )

    def create(self, df: DataFrame, partitioning: TimePartitioning | None) -> None:
        self.append(
            table_writer(
                rebalance_by_partition(df.limit(0), partitioning), partitioning
            )
        )


def table_writer(
    df: DataFrame, partitioning: TimePartitioning | None
) -> DataFrameWriter:
    writer = df.write.format("parquet").mode("append")
    return writer.partitionBy(partitioning.name) if partitioning else writer


def rebalance_by_partition(
    df: DataFrame, partitioning: TimePartitioning | None
) -> DataFrame:
    """Add the partition column and rebalance on it, avoiding small files while letting Spark split large partitions."""
    return (
        partitioning.add_to(df).hint("rebalance", named(partitioning.name))
        if partitioning
        else df
    )


def publish(
    df: DataFrame, path: str, partitioning: TimePartitioning | None = None
) -> DataFrame:
    """Replace a derived table, even if ``df`` is empty, and read it back without the partition column."""
    table = FolderTable(df.sparkSession, path)
    rebalanced_df = rebalance_by_partition(df, partitioning)
    table.replace(table_writer(rebalanced_df, partitioning))
    return table.read(rebalanced_df.schema).select(*map(named, df.columns))


def append_new_rows(
    df: DataFrame, path: str, keys: Sequence[str], partitioning: TimePartitioning
) -> None:
    """Deduplicate by ``keys`` and append the rows whose keys are not in the table. The call is idempotent.

    Rows with the same keys must be exact duplicates. They then share a partition, so only the key columns of the
    affected partitions need to be read. ``df`` is evaluated twice, so materialize it if it is expensive to compute.
    """
    table = FolderTable(df.sparkSession, path)
    new_df = df.dropDuplicates(list(keys))
    if table.exists():
        affected_partitions = [
            row[0]
            for row in df.select(partitioning.value.cast("string")).distinct().collect()
        ]
        if not affected_partitions:
            return
        new_df = new_df.join(
            table.read_partitions(affected_partitions, df.schema),
            list(keys),
            "left_anti",
        )
    table.append(
        table_writer(
            rebalance_by_partition(
                new_df.select(*map(named, df.columns)), partitioning
            ),
            partitioning,
        )
    )
