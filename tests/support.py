"""Helpers that compare Spark results with DuckDB and build small input tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
from collections import Counter
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from sparkwrangle.session import local_session
from sparkwrangle.sources.tables import SCHEMAS

day = dt.date.fromisoformat
moment = dt.datetime.fromisoformat

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session that stores its files under ``base_dir`` and retries failed tasks, as a cluster does."""
    session = local_session(
        8,
        {
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    input_type: str = "string",
) -> list:
    """Apply a column function to the values and return the results in input order. The shuffle forces codegen."""
    input_df = frame(
        spark, f"place int, value {input_type}", list(enumerate(values))
    ).repartition(1)
    return [
        row[1]
        for row in sorted(
            to_tuples(
                input_df.select("place", function(col("value")).alias("x")).toArrow()
            )
        )
    ]


def assert_results(
    spark: SparkSession,
    function: Callable[[Column], Column],
    expected: dict,
    input_type: str = "string",
) -> None:
    actual = dict(
        zip(
            expected,
            evaluate_column_function(spark, function, list(expected), input_type),
        )
    )
    assert actual == expected, {
        key: value for key, value in actual.items() if value != expected[key]
    }


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def build_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a record are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(data_dir: Path, **records: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Tables with no records given are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, records.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        (i, float(f"{value:.9g}"))
        for i, value in enumerate(row)
        if isinstance(value, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_rows(df: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance for summation order."""
    actual = sorted(
        to_tuples(df.toArrow() if isinstance(df, DataFrame) else df), key=_row_sort_key
    )
    expected = sorted(expected, key=_row_sort_key)
    rows_match = len(actual) == len(expected) and all(
        len(left) == len(right) and all(map(_is_close, left, right))
        for left, right in zip(actual, expected)
    )
    if not rows_match:
        actual_counts = Counter(map(repr, actual))
        expected_counts = Counter(map(repr, expected))
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}; surplus {list(actual_counts - expected_counts)[:5]}; "
            f"lacking {list(expected_counts - actual_counts)[:5]}"
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} for {_get_column_types(expected)}"
    assert_rows(actual, to_tuples(expected))
