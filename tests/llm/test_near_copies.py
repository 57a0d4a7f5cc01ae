import random
from itertools import combinations

import pytest
import xxhash

from sparkwrangle.llm import jobs
from sparkwrangle.llm.near_copies import Ring, build_fingerprint_edges
from tests.llm.corpus import make_edge_case_documents, prose, tokenize, write_corpus
from tests.support import assert_rows, frame


def reference_simhash(text):
    words = tokenize(text)
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    edited_docs = [(i, prose(i % 5, 1500) + " " + prose(i, i % 7)) for i in range(60)]
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text, *_ in edited_docs + make_edge_case_documents()
    ]
    fingerprints = {fp for _, fp in rows}
    components = groups(fingerprints, find_near_duplicate_pairs(fingerprints, 2))
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fp):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in components[fp] and doc_id is not None
            ),
            default=None,
        )

    actual = jobs.near_copy_groups(
        spark,
        write_corpus(tmp_path, documents=edited_docs + make_edge_case_documents()),
    ).toArrow()
    assert_rows(
        actual.drop_columns("kept"),
        [(doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in rows],
    )
    assert sum(actual["kept"].to_pylist()) == len(set(components.values()))


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"),
    [(0, 32), (1, 4), (2, 1000), (2, 1), (2, 8), (3, 8)],
)
def test_edges_yield_same_components_as_brute_force(
    spark, max_distance, crowded_bucket
):
    rng, fingerprints = random.Random(1), set()
    for _ in range(12):
        centre, mutable_bits = rng.getrandbits(64), [
            63,
            *rng.sample(range(63), rng.choice([8, 20, 60])),
        ]
        for _ in range(rng.choice([3, 50])):
            flipped = centre ^ sum(
                1 << bit for bit in rng.sample(mutable_bits, rng.randint(1, 4))
            )
            fingerprints.add(flipped - 2**64 * (flipped >> 63))
    fingerprints_df = frame(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    edges = build_fingerprint_edges(
        fingerprints_df, max_distance, crowded_bucket
    ).collect()
    assert all(0 < hamming_distance(a, b) <= max_distance for a, b in edges)
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_ring_filter_has_no_false_negatives_within_max_distance(max_distance):
    ring = Ring(max_distance)
    keys = [(key_mask, ring.chain(start)) for start, key_mask in ring.keys()]
    budgets = list(enumerate(ring.budgets, 1))
    for bits in combinations(range(0, 64, 1 if max_distance < 3 else 3), max_distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all(
                (diff_mask & sum(chain[:length])).bit_count() <= budget
                for length, budget in budgets
            )
            for key_mask, chain in keys
            if not diff_mask & key_mask
        )
