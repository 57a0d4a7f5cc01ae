"""Tests for row numbering, gap filling and chunking against plain Python references, on groups spanning many slices."""

import itertools
import random

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from sparkwrangle import operators as ops
from sparkwrangle.operators import ordering
from sparkwrangle.operators.sizing import TableSize
from sparkwrangle.session import changed_settings
from tests.support import assert_rows, frame

SCHEMA = "g string, place double, tie int, value string"


@pytest.fixture(scope="module")
def rows():
    """Generate rows with two hot keys (one null), many small groups and values so sparse that most slices have none."""
    rng = random.Random(5)
    group_keys = ["hot"] * 200 + [None] * 100 + [f"g{i}" for i in range(200)]
    sort_keys = [None, float("-inf"), -0.5, *map(float, range(50))]
    return [
        (
            rng.choice(group_keys),
            rng.choice(sort_keys),
            i,
            rng.choice(["", str(i)]) if rng.random() < 0.01 else None,
        )
        for i in range(6000)
    ]


def in_order(rows, grouped):
    def group_key(row):
        return repr(row[0]) if grouped else ""

    sorted_rows = sorted(
        rows, key=lambda row: (group_key(row), row[1] is not None, row[1] or 0, row[2])
    )
    return [list(group) for _, group in itertools.groupby(sorted_rows, group_key)]


def reference_forward_fill(values):
    return list(
        itertools.accumulate(
            values, lambda last, value: last if value is None else value
        )
    )


@pytest.mark.parametrize("partition_by", [["g"], []])
def test_fill_gaps_matches_python_reference(spark, rows, partition_by):
    expected = []
    for group in in_order(rows, partition_by):
        values = [row[3] for row in group]
        expected += zip(
            [row[2] for row in group],
            reference_forward_fill(values),
            reference_forward_fill(values[::-1])[::-1],
        )
    df = frame(spark, SCHEMA, rows).repartition(5)
    filled_df = ops.fill_gaps(
        df,
        ["place", "tie"],
        forward=["value"],
        backward={"next": "value"},
        partition_by=partition_by,
    )
    assert_rows(filled_df.select("tie", "value", "next"), expected)


@pytest.mark.parametrize("partition_by", [["g"], []])
def test_number_rows_matches_python_reference(spark, rows, partition_by):
    expected = [
        (row[2], n)
        for group in in_order(rows, partition_by)
        for n, row in enumerate(group, start=1)
    ]
    numbered_df = ops.number_rows(
        frame(spark, SCHEMA, rows), ["place", "tie"], partition_by=partition_by
    )
    assert_rows(numbered_df.select("tie", "row_number"), expected)


def test_single_group_is_distributed_across_partitions(spark):
    df = spark.range(200_000).withColumns(
        {"g": lit(1), "value": when(col("id") == 0, array(lit(7)))}
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        filled_df = ops.fill_gaps(df, ["id"], forward=["value"], partition_by=["g"])
        partition_counts = [
            row[1]
            for row in filled_df.groupBy(spark_partition_id())
            .agg(count("value"))
            .collect()
        ]
    assert sum(partition_counts) == 200_000
    assert max(partition_counts) < 200_000 / 3


def test_number_rows_is_exact_at_max_slice_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 1)
    numbered_df = ops.number_rows(spark.range(1, 600_001), ["id"])
    assert (
        numbered_df.agg(count_if(col("row_number") == col("id"))).first()[0] == 600_000
    )


def test_fill_gaps_rejects_both_directions_for_same_column(spark):
    with pytest.raises(ValueError, match="both directions"):
        ops.fill_gaps(spark.range(1), ["id"], forward=["id"], backward=["id"])


@pytest.mark.parametrize(
    "size, rows_per_chunk",
    [(9_900_000, 10), (9_900_001, 5), (27_000_000, 4), (10**9, 1)],
)
def test_table_is_chunked_only_above_size_tolerance(size, rows_per_chunk):
    assert ops.ChunkBudget().rows_per_chunk(TableSize(10, size)) == rows_per_chunk


def test_only_last_chunk_is_partial(spark):
    df = spark.range(0, 100, 10).withColumn(
        "text", repeat(lit("я"), (2_700_000 - 8) // 2)
    )
    assert_rows(
        ops.assign_chunks(df, ["id"]).drop("text"),
        list(zip(range(0, 100, 10), [1] * 4 + [2] * 4 + [3] * 2)),
    )


def test_table_size_includes_nested_values(spark):
    df = spark.sql(
        "SELECT 1 AS a, array('я', NULL, 'xy') AS b, map('k', 1L) AS c, named_struct('d', true) AS d"
    )
    assert ops.measure(df) == TableSize(rows=1, bytes=4 + 4 + 9 + 1)


@pytest.mark.parametrize("by", [[], ["upload"]])
def test_load_report_success_rate_counts_chunks_not_rows(spark, by):
    chunks_df = frame(
        spark,
        "upload int, n_rows int, success boolean",
        [(None, 4, True), (None, 4), (None, 2, True)],
    )
    assert_rows(
        ops.load_report(chunks_df, by).select(
            "success", "share_pct", col("success_pct").cast("string")
        ),
        [(True, 40, "66.7"), (False, 40, "66.7"), (True, 20, "66.7")],
    )
