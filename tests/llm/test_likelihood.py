import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sparkwrangle.llm import jobs, subword_lattice
from sparkwrangle.llm.likelihood import score_documents
from sparkwrangle.llm.subword_lattice import Lattice, SubwordModel
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    tokenize,
    write_corpus,
)
from tests.support import assert_rows

SCORES = {
    b" ": -2.0,
    b" a": -1.0,
    b"a": -1.5,
    b"b": -1.5,
    b"ab": -1.2,
    b" ab": -2.5,
    b"ba": -3.0,
    "é".encode(): -4.0,
}
WEIGHTS = {bytes([byte]): math.exp(-4.0) for byte in range(256)} | {
    k: math.exp(v) for k, v in SCORES.items()
}
TOTAL_WEIGHT = sum(WEIGHTS.values()) + math.exp(-4.0)


def iter_segmentations(text):
    if not text:
        yield []
    for size in range(1, len(text) + 1):
        if text[:size] in WEIGHTS:
            yield from (
                [text[:size], *rest] for rest in iter_segmentations(text[size:])
            )


def probability(pieces):
    return math.prod(WEIGHTS[piece] / TOTAL_WEIGHT for piece in pieces)


@pytest.mark.parametrize("common_words", [0, 2, 100])
def test_score_sums_over_all_segmentations(spark, common_words):
    rows = [(1, "ab ABa\n bab"), (2, "éa 字 ab ab"), (3, None), (4, " a ")]

    def log_probability(text):
        encoded = "".join(f" {word}" for word in tokenize(text)).encode()
        return math.log10(
            sum(map(probability, iter_segmentations(encoded)))
            * math.exp(-4.0)
            / TOTAL_WEIGHT
        )

    model = SubwordModel.from_scores(SCORES)
    scored_df = score_documents(
        documents(spark, rows), model, fitting_steps=0, common_words=common_words
    )
    assert_rows(
        scored_df.select("doc_id", "score"),
        [(doc_id, log_probability(text)) for doc_id, text in rows],
    )


def test_long_text_without_spaces_is_scored_in_short_segments():
    repeats = 200_000
    model = SubwordModel.from_scores(SCORES)
    lattice = Lattice(model, pa.array([b"b", b"-abab" * repeats]))
    word_logp, space_logp, segment_logp = (
        math.log(sum(map(probability, iter_segmentations(text))))
        for text in (b" b", b" ", b"-abab")
    )
    assert lattice.log_marginals() == pytest.approx(
        [word_logp, space_logp + repeats * segment_logp]
    )
    assert lattice.expected_counts(np.array([1, 1]))[ord("-")] == pytest.approx(
        repeats, rel=1e-12
    )


@pytest.mark.parametrize("window", [1, 2, 7, 500])
def test_marginals_and_counts_are_independent_of_window_size(monkeypatch, window):
    words = pa.array([b"b", b"ab" * 700 + b"-" + b"ba" * 9, "éabab".encode()])
    frequencies = np.array([1, 2, 3])
    lattice = Lattice(SubwordModel.from_scores(SCORES), words)
    marginals = lattice.log_marginals()
    counts = lattice.expected_counts(frequencies)
    monkeypatch.setattr(subword_lattice, "WINDOW_BYTES", window)
    assert (lattice.log_marginals(), lattice.expected_counts(frequencies)) == (
        pytest.approx(marginals),
        pytest.approx(counts),
    )


def test_repeated_character_marginal_is_exact_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(subword_lattice, "WINDOW_BYTES", 512)
    length = 100_000
    model = SubwordModel.from_scores({b"=" * size: 0.0 for size in range(1, 9)})
    recurrence = np.vstack([np.full(8, np.exp(model.log_probs[0])), np.eye(8)[:-1]])
    spectral_radius = np.abs(np.linalg.eigvals(recurrence)).max()
    run_logp = length * math.log(spectral_radius) + math.log(
        np.linalg.matrix_power(recurrence / spectral_radius, length)[0, 0]
    )
    tracemalloc.start()
    marginals = Lattice(model, pa.array([b"=" * length])).log_marginals()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        marginals == pytest.approx([model.log_probs[0] + run_logp], rel=1e-10)
        and peak_bytes < 40 * length
    )


def test_expected_counts_weight_segmentations_by_probability():
    expected = Counter()
    for word, frequency in ((b" abab", 3), (b" b", 2)):
        segmentations = list(iter_segmentations(word))
        for pieces in segmentations:
            for piece in pieces:
                expected[piece] += (
                    frequency
                    * probability(pieces)
                    / sum(map(probability, segmentations))
                )
    counts = Lattice(
        SubwordModel.from_scores(SCORES), pa.array([b"abab", b"b"])
    ).expected_counts(np.array([3, 2]))
    assert counts.tolist() == pytest.approx(
        [*(expected[piece] for piece in WEIGHTS), 0]
    )


def test_word_counts_match_reference_on_edge_case_rows(spark, tmp_path):
    rows = [(i, prose(i).title()) for i in range(40)] + make_edge_case_documents()
    tokenized_docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            [*tokenize(text), None],
        )
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    n_tokens, vocab_size = counts.total(), len(counts)

    def compute_metrics(tokens):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (n_tokens + vocab_size + 1))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            n_tokens,
            base_score,
        )

    scored = jobs.document_likelihoods(
        spark, write_corpus(tmp_path, documents=rows)
    ).toArrow()
    assert_rows(
        scored.drop_columns("score"),
        [
            (doc_id, held_out, *compute_metrics(tokens))
            for doc_id, held_out, tokens in tokenized_docs
        ],
    )
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_fitting_generalises_to_unseen_text_and_ignores_held_out_rows(spark):
    model = SubwordModel.from_scores(
        dict.fromkeys([b"ka", b"ther", b"ren", b"sto", b"ing", b"ak", b"reht"], -1.0)
    )
    train_rows = [(i, prose(i, 200)) for i in range(20)]
    held_out_rows = [(100, prose(100)), (101, prose(100)[::-1])]

    def compute_scores(rows):
        scored_df = score_documents(
            documents(spark, rows), model, held_out=col("doc_id") >= 100
        )
        return dict(scored_df.select("doc_id", "score").collect())

    scores = compute_scores(train_rows + held_out_rows)
    assert scores[100] > scores[101] + 30
    assert compute_scores([*train_rows, *held_out_rows, (102, "zzz " * 5000)])[
        100
    ] == pytest.approx(scores[100])
