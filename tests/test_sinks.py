"""Tests for warehouse tables, resumable loads, merges, datasets and snapshots, including write failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from sparkwrangle import operators as ops
from sparkwrangle import sinks
from tests.support import assert_rows, day, frame, moment, to_tuples

CALLS_SCHEMA = "id int, at timestamp_ntz, seen date"
CALL_ROWS = [
    (1, moment("2023-03-26 02:30"), day("2024-01-01")),
    (2, moment("2023-03-26 23:59"), day("2024-01-01")),
    (3, None, None),
]


def with_write_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that can be counted but raises an error when written."""
    return df.withColumn(
        "id",
        when(col("id") < 0, col("id")).otherwise(raise_error(lit("made-up failure"))),
    )


def list_partition_dirs(path):
    return sorted(
        entry.name
        for entry in path.iterdir()
        if entry.is_dir() and "HIVE_DEFAULT" not in entry.name
    )


@pytest.fixture(params=["folder", "catalog"])
def target(request, spark, tmp_path):
    """Return a target table that doesn't exist yet and a function that reads it."""
    if request.param == "folder":
        return str(tmp_path / "table"), lambda: spark.read.parquet(
            str(tmp_path / "table")
        )
    table = sinks.CatalogTable(spark, tmp_path.name)
    return table, table.read


def test_append_new_rows_is_idempotent(spark, tmp_path):
    for rows in (CALL_ROWS[1:] * 2, CALL_ROWS, CALL_ROWS):
        sinks.append_new_rows(
            frame(spark, CALLS_SCHEMA, rows),
            str(tmp_path),
            ["id"],
            sinks.TimePartitioning("MONTH", "at"),
        )
    assert_rows(spark.read.parquet(str(tmp_path)).drop("month_of_at"), CALL_ROWS)


@pytest.mark.parametrize("at_once, left_over", [(1, [2, 3]), (3, [2])])
def test_resumed_load_skips_completed_chunks_and_writes_no_duplicates(
    spark, tmp_path, at_once, left_over
):
    def fail_on_second_chunk(chunk_no, chunk_dir):
        if chunk_no == 2:
            spark.range(1000, 1003).write.mode("append").parquet(chunk_dir)
            raise OSError("made-up failure")

    df, path = spark.range(0, 70, 7), str(tmp_path)
    with pytest.raises(OSError):
        sinks.ResumableLoad(spark, path).run(
            df, "id", 3, at_once=at_once, verify=fail_on_second_chunk
        )
    first_chunk_files = set((tmp_path / "chunk_no=1").iterdir())

    assert sinks.ResumableLoad(spark, path).run(df, "id", 3) == left_over
    assert sinks.ResumableLoad(spark, path).run(df, "id", 3) == []
    assert set((tmp_path / "chunk_no=1").iterdir()) == first_chunk_files
    assert_rows(spark.read.parquet(path), [(7 * i, i // 4 + 1) for i in range(10)])
    assert_rows(
        sinks.ResumableLoad(spark, path).outcomes(),
        [
            (1, 1, 4, True, None),
            (2, 1, None, False, "made-up failure"),
            (2, 2, 4, True, None),
            (3, 2 if 3 in left_over else 1, 2, True, None),
        ],
    )


@pytest.mark.parametrize("name", ["sales.csv", "sales.tsv", "sales.json", "sales"])
def test_dataset_round_trip_preserves_values(spark, tmp_path, name):
    rows = [
        (' a,"b"\n\tя ', moment("2023-01-02 03:04:05.678901")),
        ("", None),
        (None, moment("2023-01-02")),
    ]
    df = frame(spark, "text string, at timestamp_ntz", rows)
    assert_rows(
        sinks.read_dataset(
            spark, sinks.write_on_conflict(df, str(tmp_path / name)), df.schema
        ),
        rows,
    )


def test_conflict_actions(spark, tmp_path):
    def read_ids(path):
        return to_tuples(sinks.read_dataset(spark, path, "id long").toArrow())

    path = sinks.write_on_conflict(spark.range(1), str(tmp_path / "sales.csv"), "error")
    renamed_path = sinks.write_on_conflict(
        spark.range(1, 2), path, now=moment("2024-03-15 10:20:30")
    )
    assert (renamed_path, read_ids(renamed_path)) == (
        str(tmp_path / "sales_20240315_102030.csv"),
        [(1,)],
    )
    with pytest.raises(FileExistsError):
        sinks.write_on_conflict(spark.range(2, 3), path, "error")
    with pytest.raises(ValueError, match="action"):
        sinks.write_on_conflict(spark.range(2, 3), path, "merge")
    assert read_ids(sinks.write_on_conflict(spark.range(3, 4), path, "skip")) == [(0,)]
    assert read_ids(sinks.write_on_conflict(spark.range(4, 5), path, "overwrite")) == [
        (4,)
    ]


def test_diff_tables_reports_changed_removed_and_added_rows(spark):
    old_df = frame(spark, "id int, stage string", [(1, None), (2, "new"), (3, None)])
    new_df = frame(spark, "id int, stage string", [(1, None), (2, None), (4, None)])
    assert_rows(
        ops.diff_tables(old_df, new_df, ["id"]),
        [
            (2, "changed", "new", None),
            (3, "removed", None, None),
            (4, "added", None, None),
        ],
    )
