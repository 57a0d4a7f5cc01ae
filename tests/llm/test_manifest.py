"""Tests for Merkle manifests against reference trees built level by level in pure Python."""

import hashlib
from collections import defaultdict

from pyspark.sql.functions import col, isnull, lit

from sparkwrangle.llm import jobs
from sparkwrangle.llm.manifest import build_manifest, proof_digest
from sparkwrangle.session import changed_settings
from tests.llm.corpus import make_edge_case_documents, read_table_rows
from tests.support import NO_BROADCAST_CONF, assert_rows, frame, sample_data_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's inclusion proof (its left and right siblings at every level)."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fan_out
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fan_out]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Return ``(row, leaf, subroot, root, proof)`` for each row."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, compute_leaf_hash(row))
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        reference_merkle_tree(
            [compute_leaf_hash(row) for row in rows_by_lang[lang]], fan_out
        )
        for lang in langs
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row, compute_leaf_hash(row), subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(
            langs, subtrees, subroot_proofs
        )
        for row, proof in zip(rows_by_lang[lang], proofs)
    ]


def assert_proofs(proofs_df, rows, fan_out=8):
    expected = [
        (
            row[0],
            *digests,
            [{"left": left, "right": right} for left, right in proof],
            digest(*map("".join, proof)),
        )
        for row, *digests, proof in reference_manifest(rows, fan_out)
    ]
    assert_rows(
        proofs_df.withColumn("proof_sha256", proof_digest(col("proof"))), expected
    )


def corpus(spark, rows):
    docs = frame(
        spark,
        "doc_id long, source string, lang string, n_chars long, text string",
        rows,
    )
    return docs.withColumns(
        dict.fromkeys(
            ("tree", "leaf", "position", "row_id", "unnamed", "claim", "root"), lit(1)
        )
    )


def test_saved_manifest_matches_reference_and_verifies_corpus(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    manifest_dir = str(tmp_path / "manifest")
    rows = read_table_rows(data_dir, "documents", *FIELDS)
    assert_proofs(jobs.save_manifest(spark, data_dir, manifest_dir), rows)
    assert_rows(
        jobs.verify_documents(spark, data_dir, manifest_dir)
        .groupBy("verified")
        .count(),
        [(True, len(rows))],
    )


def test_deep_unbalanced_trees_handle_edge_cases_and_detect_tampering(spark):
    sizes = {
        None: 1,
        "": 2,
        "-": 3,
        "en": 130,
        "é": 64,
        "😀": 65,
        "\uffff": 5,
        "Z": 1,
        "a:b": 4,
    }
    rows = [
        (1000 * n + i, None, lang, i, f"t{i}")
        for n, (lang, size) in enumerate(sizes.items())
        for i in range(size)
    ]
    rows += [
        (doc_id, source, "en", None, text)
        for doc_id, text, source in make_edge_case_documents()
    ]
    tampered_rows = [
        (3000, None, "en", 0, "T0"),
        (3001, "", "en", 1, "t1"),
        (9009, "a", "en", None, "x"),
        (77, *rows[0][1:]),
    ]
    with changed_settings(spark, NO_BROADCAST_CONF):
        manifest = build_manifest(corpus(spark, rows), fan_out=2)
        assert_proofs(manifest.proofs(), rows, fan_out=2)
        result_df = manifest.verify(corpus(spark, rows + tampered_rows)).select(
            "doc_id", "verified", isnull("folded_root")
        )
        assert_rows(
            result_df,
            [(row[0], row in rows, row[0] == 77) for row in rows + tampered_rows],
        )


def test_single_row_root_equals_leaf_hash(spark):
    row = (1, "a", "en", 1, "x")
    manifest = build_manifest(corpus(spark, [row]))
    assert_rows(manifest.proofs(), [(1, *[compute_leaf_hash(row)] * 3, [])])
    assert manifest.root() == compute_leaf_hash(row)


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(corpus(spark, []))
    assert manifest.root() is None and manifest.proofs().isEmpty()
    assert_rows(
        manifest.verify(corpus(spark, [(1, "a", "en", 1, "x")])),
        [(1, *[None] * 5, False)],
    )
