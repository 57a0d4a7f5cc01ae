"""Tests for schema contracts, casts, unions and categorical (factor) encoding."""

import json

import pytest
from pyspark.sql.functions import col, format_string, from_json

from sparkwrangle import operators as ops
from tests.support import assert_rows, day, frame, moment


def test_conform_columns_preserves_input_order_and_dropped_values(spark, caplog):
    df = spark.sql("SELECT 1 AS b, 'я' AS `x.y`, 2 AS a, CAST(NULL AS INT) AS z")
    conformed_df = ops.conform_columns(df, ["a", "b", "c"], dropped_into="rest")
    assert conformed_df.dtypes == [
        ("b", "int"),
        ("a", "int"),
        ("c", "string"),
        ("rest", "string"),
    ]
    assert_rows(conformed_df, [(1, 2, None, '{"x.y":"я","z":null}')])
    assert "extra columns: ['x.y', 'z']; missing columns: ['c']" in caplog.text


def test_conform_columns_is_case_sensitive(spark):
    assert_rows(
        ops.conform_columns(spark.sql("SELECT 1 AS A"), ["a"], dropped_into="rest"),
        [(None, '{"A":1}')],
    )
    assert_rows(
        ops.conform_columns(spark.sql("SELECT 1 AS a"), ["a"], dropped_into="rest"),
        [(1, "{}")],
    )


def test_compare_columns(spark):
    left_df = frame(spark, "id int, phone string", [(1, ""), (1, None)])
    right_df = frame(spark, "id decimal(5,2), Phone array<int>", [(None, [])])
    assert_rows(
        ops.compare_columns(left_df, right_df),
        [
            ("id", True, True, "int", "decimal", 2, 0),
            ("phone", True, False, "string", None, 1, None),
            ("Phone", False, True, None, "array", None, 1),
        ],
    )


def test_column_in_two_groups_is_cast_twice_in_group_order(spark):
    df = frame(
        spark, "`a.b` string, flag boolean", [("2.7", True), ("0", False), ("T", None)]
    )
    typed_df = ops.cast_columns(
        df, {"boolean": ["a.b"], "number": ["a.b"], "text": ["flag"]}
    )
    assert_rows(typed_df, [(True, "TRUE"), (False, "FALSE"), (None, None)])


def test_casting_missing_columns_warns_or_fails(spark):
    df = frame(spark, "a string", [("2.7",)])
    cast_groups = {"integer": ["a", "gone"]}
    with pytest.warns(UserWarning, match="gone"):
        assert_rows(ops.cast_columns(df, cast_groups), [(2,)])
    with pytest.raises(ValueError, match="gone"):
        ops.cast_columns(df, cast_groups, on_missing="error")
    with pytest.warns(UserWarning, match="unknown cast groups: money"):
        assert_rows(ops.cast_columns(df, {"money": ["a"]}), [("2.7",)])


def test_nested_values_round_trip_through_json(spark):
    value = {"at": moment("2023-01-02 03:04:05.678901"), "tags": ["🏠", None]}
    struct_type = "struct<at:timestamp_ntz,tags:array<string>>"
    json_df = ops.nested_to_json(
        frame(
            spark,
            f"s {struct_type}, m map<string,int>",
            [(value, {"k": None}), (None, None)],
        )
    )
    assert_rows(
        json_df.withColumn("s", from_json("s", struct_type)),
        [(value, json.dumps({"k": None}, separators=",:")), (None, None)],
    )


def test_factor_levels_are_sorted_with_optional_null_level_last(spark):
    rows = [
        ("B", day("2023-01-02")),
        (None, None),
        ("A", day("2023-01-01")),
        ("B", day("2023-01-01")),
    ]
    encoded_df = ops.encode_factor(
        frame(spark, "a string, b date", rows),
        ["a", "b"],
        null_level=["a"],
        ordered=True,
    )
    assert_rows(
        encoded_df.select("a_code", "b_code"), [(2, 2), (3, None), (1, 1), (2, 1)]
    )
    assert encoded_df.schema["a_code"].metadata == {"n_levels": 3, "ordered": True}
    assert ops.encode_factor(encoded_df, ["a"]) is encoded_df


def test_high_cardinality_factor_has_consecutive_codes(spark):
    labels_df = spark.range(60_000).select(
        "id", format_string("%06d", col("id")).alias("label")
    )
    assert (
        ops.encode_factor(labels_df, ["label"])
        .filter(col("label_code") == col("id") + 1)
        .count()
        == 60_000
    )


def test_relabel_factor_with_explicit_levels(spark):
    factor_df = ops.apply_factor_levels(
        frame(spark, "p string", [("high",), ("low",), ("mid",)]),
        {"p": ["low", "high"]},
    )
    assert_rows(
        ops.relabel_factor(factor_df, "p", ["cold", "hot", "spare"]),
        [("hot", 2), ("cold", 1), (None, None)],
    )
    with pytest.raises(ValueError, match="only 1 labels"):
        ops.relabel_factor(factor_df, "p", ["cold"])


def test_cast_columns_combines_casts_with_explicit_and_inferred_levels(spark):
    df = frame(spark, "size string, n string", [("s", "10"), ("L", "9"), (None, "x")])
    with pytest.warns(UserWarning, match="absent"):
        cast_groups = {"factor": ["size", "n", "absent"], "integer": ["n"]}
        typed_df = ops.cast_columns(
            df, cast_groups, levels={"size": ["m", "s"]}, ordered=True
        )
    assert_rows(
        typed_df, [("s", 10, 2, 2), (None, 9, None, 1), (None, None, None, None)]
    )
    assert ops.factor_levels(typed_df, "size").collect() == [(1, "m"), (2, "s")]
    assert ops.factor_levels(typed_df, "n").collect() == [(1, 9), (2, 10)]
    assert typed_df.schema["n_code"].metadata["ordered"]


def test_cast_columns_adds_null_level_and_relabels_existing_factor(spark):
    stages_df = frame(
        spark, "stage string, size string", [("won", "s"), (None, "m"), ("new", "s")]
    )
    encoded_df = ops.cast_columns(stages_df, {"factor": ["size"]})
    typed_df = ops.cast_columns(
        encoded_df,
        {"factor": ["stage", "size"]},
        levels={"size": ["mid", "small"]},
        null_level=True,
    )
    assert_rows(
        typed_df.select("stage", "stage_code", "size", "size_code"),
        [("won", 2, "small", 2), (None, 3, "mid", 1), ("new", 1, "small", 2)],
    )
