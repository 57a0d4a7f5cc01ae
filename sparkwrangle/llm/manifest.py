"""Build a Merkle manifest of a corpus: a single root that commits to every row, and an inclusion proof for each row.

Each corpus partition, such as a language, has a tree over its rows ordered by id, and a top-level tree combines the
partition subroots. Proofs are built by pointer jumping (Wyllie, 1979). Each node starts with a parent pointer and the
sibling digests for that step. A self-join appends the ancestor's proof segment and adopts its pointer, doubling the
distance covered. Leaves in a run (a group of siblings) share the path above it, so they are joined only once, last.

Texts are hashed map-side, so only digests are shuffled. Digests are SHA-256, encoded as lowercase hex strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from sparkwrangle import storage
from sparkwrangle.functions.columns import named
from sparkwrangle.llm.documents import stage, stage_with_row_id
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.ordering import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
# Name of the top-level tree over the subroots. Partition tree names are never empty, so it can't collide.
_TOP_TREE = ""
_TABLES = ("leaves", "runs")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<UTF-8 byte count>:<text>``, or ``-`` if null."""
    values = (named(name).cast("string") for name in fields)
    encoded = (
        coalesce(concat(octet_length(col).cast("string"), lit(":"), col), lit("-"))
        for col in values
    )
    return sha2(concat(*encoded), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof: the concatenated ``left`` and ``right`` siblings at each level."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["left"], digest, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


def _node(level: Column, index: Column, tree: Column | None = None) -> Column:
    tree = F.col("tree") if tree is None else tree
    return struct(
        tree.alias("tree"), level.alias("level"), index.cast("long").alias("index")
    )


def _is_root() -> Column:
    """Check whether a run holds the only node at its level. That node is the tree's root and isn't hashed again."""
    return (F.col("index") == 0) & (size("children") == 1)


def _proof_segment(slot: Column) -> Column:
    """Return the proof segment from the child at ``slot`` to its run."""
    left = F.slice("children", 1, slot)
    right = F.slice("children", slot + 2, size("children"))
    step = struct(
        array_join(left, "").alias("left"), array_join(right, "").alias("right")
    )
    return when(~_is_root(), array(step)).otherwise(array())


def _build_levels(nodes: DataFrame, fan_out: int, first_level: int) -> list[DataFrame]:
    """Build each level of runs (``tree, index, children, level``) above the nodes (``tree, position, digest``)."""
    levels = []
    last_position = nodes.agg(zeroifnull(F.max("position"))).first()[0]
    while True:
        runs = nodes.groupBy("tree", expr(f"position div {fan_out}").alias("index"))
        children = sort_array(collect_list(struct("position", "digest")))[
            "digest"
        ].alias("children")
        levels.append(
            stage(runs.agg(children)).withColumn(
                "level", lit(first_level + len(levels))
            )
        )
        if last_position == 0:
            return levels
        digest = sha2(array_join("children", ""), 256).alias("digest")
        nodes = (
            levels[-1]
            .filter(~_is_root())
            .select("tree", F.col("index").alias("position"), digest)
        )
        last_position //= fan_out


def _parent_pointers(runs: DataFrame, fan_out: int) -> DataFrame:
    """Return a parent pointer (``node, ancestor, segment``) for each child of each run."""
    slot = F.col("slot")
    return runs.withColumn(
        "slot", explode(sequence(lit(0), size("children") - 1))
    ).select(
        _node(F.col("level") - 1, F.col("index") * fan_out + slot).alias("node"),
        _node(F.col("level"), F.col("index")).alias("ancestor"),
        _proof_segment(slot).alias("segment"),
    )


def _jump_pointers(pointers: DataFrame, distance: int) -> DataFrame:
    """Run one pointer jumping round, doubling the ``distance`` each pointer spans. Pointers past the root are null.

    Higher ancestors are fewer and have more nodes pointing to them, which skews the join key. ``join_lookup``
    broadcasts them once they are few enough, and until then spreads each hot key over several tasks.
    """
    next_hop = struct("ancestor", "segment", "subroot", "root").alias("beyond")
    ancestors = pointers.filter(F.col("node.level") > distance).select(
        F.col("node").alias("ancestor"), next_hop
    )
    advanced = join_lookup(
        pointers.filter(isnotnull("ancestor")), ancestors, ["ancestor"], "inner"
    ).select(
        "node",
        F.col("beyond.ancestor").alias("ancestor"),
        concat("segment", "beyond.segment").alias("segment"),
        *(
            coalesce(name, F.col("beyond")[name]).alias(name)
            for name in ("subroot", "root")
        ),
    )
    return advanced.unionByName(pointers.filter(isnull("ancestor")))


def _paths_to_root(levels: list[DataFrame], fan_out: int) -> DataFrame:
    """Return the path to the root (``tree, index, segment, subroot, root``) for every run of leaves."""
    node_id = _node(F.col("level"), F.col("index")).alias("node")
    digest = F.col("children")[0]
    tree_roots = (
        reduce(DataFrame.union, levels)
        .filter(_is_root())
        .select("tree", node_id, digest.alias("digest"))
    )
    subroots = stage(
        number_rows(stage(tree_roots), ["tree"]).withColumn(
            "position", F.col("row_number") - 1
        )
    )
    # Level numbering continues into the top tree, so a node's level always exceeds its distance from the leaf runs.
    base_level = len(levels) + 1
    top_tree = lit(_TOP_TREE)
    top_levels = _build_levels(
        subroots.withColumn("tree", top_tree), fan_out, base_level + 1
    )

    top_leaf = _node(lit(base_level), F.col("position"), top_tree).alias("ancestor")
    pointer_dfs = [
        _parent_pointers(reduce(DataFrame.union, levels[1:] + top_levels), fan_out),
        subroots.select(
            "node", top_leaf, array().alias("segment"), F.col("digest").alias("subroot")
        ),
        top_levels[-1].select(node_id, array().alias("segment"), digest.alias("root")),
    ]
    pointers = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        pointer_dfs,
    )
    distance = 1
    while distance < base_level + len(top_levels):
        pointers = _jump_pointers(stage(pointers), distance)
        distance = 2 * distance
    return pointers.filter(F.col("node.level") == 1).select(
        "node.tree", "node.index", "segment", "subroot", "root"
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest: ``leaves`` with their positions, and ``runs`` of sibling leaves with their shared paths."""

    leaves: DataFrame
    runs: DataFrame
    fields: Sequence[str]
    fan_out: int

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty corpus."""
        row = self.runs.select("root").first()
        return row and row["root"]

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        indexed_leaves = leaves.withColumn(
            "index", expr(f"position div {self.fan_out}")
        )
        proof = concat(
            _proof_segment((F.col("position") % self.fan_out).cast("int")), "segment"
        )
        return join_lookup(
            indexed_leaves, self.runs, ["tree", "index"], "inner"
        ).withColumn("proof", proof)

    def proofs(self) -> DataFrame:
        """Return ``doc_id, leaf, subroot, root, proof`` for every row of the corpus."""
        return self._with_proofs(self.leaves).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of a corpus copy, returning its id's ``proofs`` row plus ``folded_root`` and ``verified``.

        ``folded_root`` is recomputed from the row's current content and the stored proof, and the row is verified if it
        equals the root. If the manifest has several leaves for an id, the row is compared with a matching leaf, falling
        back to the first. An unknown id fails verification and has nulls in all other columns.
        """
        digests = stage(
            docs.select(
                F.col("doc_id").cast("long"), leaf_digest(self.fields).alias("claim")
            )
        )
        entry = struct("tree", "position", "leaf")
        by_id = self.leaves.groupBy("doc_id").agg(
            F.min(entry).alias("first"), (count("*") > 1).alias("is_shared")
        )
        by_id = stage(by_id)
        matched = join_lookup(digests, by_id, ["doc_id"], null_safe=True)
        if not (duplicate_ids := by_id.filter("is_shared").select("doc_id")).isEmpty():
            candidates = join_lookup(
                self.leaves, duplicate_ids, ["doc_id"], "inner", null_safe=True
            )
            by_leaf = stage(
                candidates.groupBy(F.col("leaf").alias("claim")).agg(
                    F.min(entry).alias("equal")
                )
            )
            matched = join_lookup(matched, by_leaf, ["claim"]).withColumn(
                "first", coalesce("equal", "first")
            )
        matched = stage(matched.select("doc_id", "claim", "first.*"))

        computed = self._with_proofs(matched).withColumn(
            "folded_root", root_from_proof(F.col("claim"), F.col("proof"))
        )
        results = computed.unionByName(
            matched.filter(isnull("leaf")), allowMissingColumns=True
        )
        verified = (
            (F.col("folded_root") == F.col("root")).eqNullSafe(True).alias("verified")
        )
        return results.select(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The metadata file is written last and acts as a completion marker."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        metadata = {
            "root": self.root(),
            "fields": list(self.fields),
            "fan_out": self.fan_out,
        }
        storage.write_marker(
            self.leaves.sparkSession, f"{path}/manifest.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        metadata = storage.read_marker(spark, f"{path}/manifest.json")
        tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
        return cls(*tables, metadata["fields"], metadata["fan_out"])


def build_manifest(
    docs: DataFrame,
    *,
    fields: Sequence[str] = FIELDS,
    partition_col: str = "lang",
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Build a corpus manifest with one leaf per row, the ``leaf_digest`` of its ``fields``.

    Within each value of ``partition_col``, leaves are sorted by ascending ``doc_id``. Each group of ``fan_out``
    consecutive nodes (the last may be smaller) is concatenated and hashed, until only the subroot remains. The
    subroots, in byte order of their partition values with null first, are combined into the root in the same way.

    Null and empty fields hash differently, and long texts are hashed in full. Null ids sort last, rows with the same id
    are ordered by leaf digest, and each duplicate row gets its own leaf. Other columns are ignored. A single row is
    its own root and has an empty proof; empty input has no root and no proofs.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    tree = coalesce(
        concat(lit("="), named(partition_col).cast("string")), lit("-")
    ).alias("tree")
    doc_id = F.col("doc_id").cast("long")
    leaf = leaf_digest(fields).alias("leaf")
    hashed = stage_with_row_id(
        docs.select(tree, doc_id.isNull().alias("unnamed"), doc_id, leaf)
    )
    numbered = number_rows(
        hashed,
        ["unnamed", "doc_id", "leaf", "row_id"],
        partition_by=["tree"],
        into="position",
    )
    leaves = stage(
        numbered.select(
            "doc_id", "tree", (F.col("position") - 1).alias("position"), "leaf"
        )
    )

    levels = _build_levels(leaves.withColumnRenamed("leaf", "digest"), fan_out, 1)
    runs = (
        levels[0]
        .drop("level")
        .join(_paths_to_root(levels, fan_out).hint("merge"), ["tree", "index"])
    )
    return Manifest(leaves, stage(runs), tuple(fields), fan_out)
