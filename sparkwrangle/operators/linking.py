"""Groups members that are transitively connected by shared keys.

Connected components are found by randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration removes a constant fraction of the nodes on average, regardless of graph topology, so
even long chains converge in few iterations and each iteration is cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from sparkwrangle.functions.columns import named
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.sizing import TableSize
from sparkwrangle.storage import materialize, materialize_counted


def _id_table_size(n_rows: int, columns: int = 2) -> TableSize:
    return TableSize(n_rows, n_rows * columns * 8)


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, parent``, where the parent has the lowest pseudo-random rank among a node and its neighbours."""

    def hash_rank(name: str) -> Column:
        return xxhash64(lit(seed), name)

    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        min_by("neighbour", hash_rank("neighbour")).alias("neighbour")
    )
    parent = when(
        hash_rank("neighbour") < hash_rank("node"), col("neighbour")
    ).otherwise(col("node"))
    return min_neighbours.select("node", parent.alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame, n_nodes: int) -> DataFrame:
    """Merge nodes with the same parent and return the remaining edges, without self-loops or duplicates."""
    for endpoint in ("a", "b"):
        parent_lookup = parents.toDF(endpoint, f"parent_{endpoint}")
        edges = join_lookup(
            edges,
            parent_lookup,
            [endpoint],
            "inner",
            lookup_size=_id_table_size(n_nodes),
        )
    non_loop_edges = edges.filter(col("parent_a") != col("parent_b"))
    return non_loop_edges.select(
        least("parent_a", "parent_b").alias("a"),
        greatest("parent_a", "parent_b").alias("b"),
    ).distinct()


def _find_component_roots(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``connected_components`` result and the node count."""
    iterations: list[tuple[DataFrame, int]] = []
    while True:
        parents, n_nodes = materialize_counted(
            _choose_parents(edges, seed=len(iterations))
        )
        iterations.append((parents, n_nodes))
        edges, n_edges = materialize_counted(_contract_edges(edges, parents, n_nodes))
        if not n_edges:
            break

    roots, n_roots = iterations.pop()
    for parents, n_nodes in reversed(iterations):
        joined_df = join_lookup(
            parents,
            roots.toDF("parent", "root"),
            ["parent"],
            lookup_size=_id_table_size(n_roots),
        )
        roots = materialize(
            joined_df.select("node", coalesce("root", "parent").alias("root"))
        )
        n_roots = n_nodes
    return roots.toDF("node", "root"), n_roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node in the edge list ``a, b``. The root is its component's representative node.

    The edges are scanned several times, so materialize them if they are expensive to compute.
    """
    return _find_component_roots(edges)[0]


def link_groups(df: DataFrame, member_column: str, key_column: str) -> DataFrame:
    """Return one row per integer member ID, with its group's smallest ID as ``group_id`` and the ``group_size``.

    Null keys create no links. Members that share a key are linked to its smallest member rather than pairwise, so
    the edge count grows linearly, not quadratically, with the number of members per key.
    """
    pairs = materialize(
        df.select(
            named(member_column).cast("long").alias("node"),
            named(key_column).alias("key"),
        ).distinct()
    )
    keyed_pairs = pairs.filter(col("key").isNotNull())
    hubs = (
        keyed_pairs.groupBy("key")
        .agg(F.min("node").alias("hub"), count("*").alias("members"))
        .filter("members > 1")
    )
    edges = join_lookup(keyed_pairs, hubs.drop("members"), ["key"], "inner").filter(
        col("node") != col("hub")
    )

    roots, n_linked = _find_component_roots(
        materialize(edges.select("hub", "node").toDF("a", "b"))
    )
    groups = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_nodes = join_lookup(
        roots,
        groups,
        ["root"],
        "inner",
        lookup_size=_id_table_size(n_linked // 2, columns=3),
    )
    return (
        pairs.select("node")
        .distinct()
        .join(linked_nodes, "node", "left")
        .select(
            col("node").alias(member_column),
            coalesce("group_id", "node").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
