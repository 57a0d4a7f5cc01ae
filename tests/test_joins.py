"""Tests for lookup joins on skewed data and connected components over shared keys."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    nullif,
    repeat,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from sparkwrangle import operators as ops
from sparkwrangle.session import changed_settings
from tests.support import NO_BROADCAST_CONF, assert_rows, frame, physical_plan


def test_lookup_is_broadcast_only_within_threshold(spark):
    fact_df = spark.range(100_000)
    lookup_df = spark.range(1000).withColumn("text", repeat(lit("x"), 200))
    assert "BroadcastHashJoin" in physical_plan(
        ops.join_lookup(fact_df, lookup_df, ["id"])
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert "Broadcast" not in physical_plan(
            ops.join_lookup(fact_df, lookup_df, ["id"])
        )


def test_large_lookup_is_not_broadcast_when_spark_underestimates_size(spark):
    exploded_df = spark.range(1).select(
        explode(sequence("id", lit(1_000_000))).alias("id")
    )
    assert "Broadcast" in physical_plan(spark.range(10).join(exploded_df, "id", "left"))
    assert "Broadcast" not in physical_plan(
        ops.join_lookup(spark.range(10), exploded_df, ["id"])
    )


@pytest.mark.parametrize(
    "hot_key, null_safe, matched",
    [(0, False, 900_000), (None, True, 900_000), (None, False, 90_000)],
)
def test_hot_key_is_distributed_across_partitions(spark, hot_key, null_safe, matched):
    fact_df = spark.range(900_000, numPartitions=40).select(
        when(col("id") % 10 == 0, col("id")).otherwise(hot_key).alias("key")
    )
    lookup_df = spark.range(-10, 900_000, 10).select(
        nullif("id", lit(-10)).cast("int").alias("key"), "id"
    )
    with changed_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = ops.join_lookup(fact_df, lookup_df, ["key"], null_safe=null_safe)
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("id"))
            .collect()
        )
    assert (
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ) == (900_000, matched)
    assert max(row[1] for row in partition_counts) < 300_000


def test_hot_key_in_single_input_partition_is_redistributed(spark):
    join_key = when(col("id") % 10 == 0, col("id")).otherwise(0).alias("key")
    nested_columns = struct(col("id").alias("a.b")).alias("detail"), create_map(
        "id", "id"
    ).alias("unhashable")
    fact_df = spark.range(900_000).select(join_key, *nested_columns).repartition("key")
    lookup_df = spark.range(0, 900_000, 10).select(col("id").alias("key"), "id")
    with changed_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = ops.join_lookup(fact_df, lookup_df, ["key"])
        partition_counts = [
            row[1]
            for row in joined_df.groupBy(spark_partition_id())
            .agg(count("id"))
            .collect()
        ]
    assert sum(partition_counts) == 900_000 and max(partition_counts) < 300_000


def test_link_groups_matches_label_propagation(spark):
    rng = random.Random(6)
    chain = rng.sample(range(-500, 500), 300)
    edges = [
        (member, f"chain{i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(1000 + i, "shared by many") for i in range(500)] + [
        (5000, None),
        (5001, None),
        (1000, "shared by many"),
    ]
    edges += [
        (rng.randrange(1400, 1900), f"key{rng.randrange(600)}") for _ in range(600)
    ]

    labels = {member: member for member, _ in edges}
    min_label_by_key = {}
    for _ in chain:
        for member, key in edges:
            if key is not None:
                labels[member] = min_label_by_key[key] = min(
                    labels[member], min_label_by_key.get(key, member)
                )
    component_sizes = Counter(labels.values())

    groups_df = ops.link_groups(
        frame(spark, "member long, key string", edges), "member", "key"
    )
    assert_rows(
        groups_df,
        [(member, label, component_sizes[label]) for member, label in labels.items()],
    )
