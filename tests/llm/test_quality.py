import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sparkwrangle.llm import jobs, quality
from sparkwrangle.llm.ngram_features import NgramFeaturiser
from sparkwrangle.llm.quality import (
    dual_coordinate_descent,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    create_table_df,
    write_corpus,
)
from tests.support import assert_rows, sample_data_dir, to_tuples


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels(spark):
    labels = dict(
        read_table_rows(sample_data_dir("sf0.1"), "labels", "doc_id", "quality")
    )
    rows = jobs.quality_scores(spark, sample_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > min_recall


def test_scores_edge_cases_without_leaking_held_out_labels(spark, tmp_path):
    # Simulate low-quality documents with synthetic all-caps text.
    rows = [
        (i, prose(i) if i % 3 else prose(i).upper().replace(" ", "!! "))
        for i in range(120)
    ] + make_edge_case_documents()
    labels = [(i, int(i % 3 > 0)) for i in range(100)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (777, 0),
        (9001, 0),
        (9009, 1),
    ]
    altered_labels = [
        (doc_id, 0 if is_held_out(doc_id) else label) for doc_id, label in labels
    ]
    scores = to_tuples(
        jobs.quality_scores(
            spark, write_corpus(tmp_path, documents=rows, labels=labels)
        ).toArrow()
    )
    assert len(scores) == len(rows) and all(
        0 <= score <= 1 for _, _, score, _ in scores
    )
    assert all(
        predicted == (doc_id % 3 > 0)
        for doc_id, _, _, predicted in scores
        if doc_id in range(120)
    )
    assert_rows(
        jobs.quality_scores(
            spark, write_corpus(tmp_path, documents=rows[::-1], labels=altered_labels)
        ),
        scores,
    )


@pytest.mark.parametrize(
    ("n_labels", "lowest", "highest"), [(0, 0.5, 0.5), (20, 0.8, 1)]
)
def test_empty_or_all_positive_labels_keep_all_documents(
    spark, n_labels, lowest, highest
):
    docs_df = documents(spark, [*((i, prose(i)) for i in range(30)), (30, None)])
    model = train_quality_model(
        docs_df, create_table_df(spark, "labels", [(i, 1) for i in range(n_labels)])
    )
    assert all(
        lowest <= row.score <= highest
        for row in score_quality(docs_df, model).collect()
    )


def test_dual_coordinate_descent_approximates_grid_search_optimum():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 2))
    labels = np.where(points @ [1, -2] + 0.5 + rng.normal(size=40) > 0, 1, -1)

    def objective(models):
        margins = labels * (models[:, :2] @ points.T + models[:, 2:])
        return (models**2).sum(axis=1) / 2 + np.maximum(1 - margins, 0).sum(axis=1)

    fitted = np.append(
        *dual_coordinate_descent(
            [(np.arange(2), point) for point in points], labels.tolist(), 2, 1.0
        )
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2.5, 2.5, 51)] * 3), axis=-1).reshape(
        -1, 3
    )
    assert math.isclose(
        objective(fitted[None, :])[0], objective(grid).min(), rel_tol=0.02
    )


def test_features_cover_full_text_and_are_independent_of_batch():
    texts = [
        b"a a",
        b"",
        b"a",
        prose(1, 3000).encode(),
        (prose(1, 3000) + " END!!").encode(),
        b" ",
    ]
    rows, features = NgramFeaturiser()(pa.array(texts))
    unbatched_features = [
        NgramFeaturiser()(pa.array([text]))[1].tolist() for text in texts
    ]
    assert [
        features[rows == row].tolist() for row in range(len(texts))
    ] == unbatched_features
    assert set(unbatched_features[3]) < set(unbatched_features[4])


@pytest.mark.parametrize(
    "features_per_block", [10**9, 6_000], ids=["one block", "small blocks"]
)
def test_scores_match_dense_reference_regardless_of_block_size(
    spark, monkeypatch, features_per_block
):
    # Simulate low-quality documents with synthetic all-caps text, and flip every eleventh label to add label noise.
    texts = [prose(i, 30) + prose(-i, 12).upper() * (i % 3 == 0) for i in range(200)]
    is_positive = np.array([(i % 3 > 0) != (i % 11 == 0) for i in range(200)])
    rows, features = NgramFeaturiser()(pa.array([text.encode() for text in texts]))
    feature_matrix = np.zeros((200, len(set(features.tolist()))))
    feature_matrix[rows, np.unique(features, return_inverse=True)[1]] = 1
    train_mask = (
        np.array(
            [xxhash.xxh64_intdigest(text.encode(), 42) for text in texts], np.uint64
        ).view(np.int64)
        % 5
        > 0
    )

    feature_matrix = feature_matrix[:, feature_matrix[train_mask].sum(axis=0) > 1]
    pos_counts, neg_counts = (
        feature_matrix[train_mask & (is_positive == label)].sum(axis=0) + 1
        for label in (True, False)
    )
    scaled = feature_matrix * np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    )
    points = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(200)]
    )
    signed = (points * np.where(is_positive, 1, -1)[:, None])[train_mask]
    duals = np.zeros(train_mask.sum())
    gram = signed @ signed.T
    for _ in range(30_000):
        duals = np.clip(duals - (gram @ duals - 1) / np.trace(gram), 0, 1)
    inputs = np.column_stack([points @ (duals @ signed), np.ones(200)])
    prior = np.array([3.0, 0.0])
    platt_params = prior
    for _ in range(5_000):
        scores = 1 / (1 + np.exp(-inputs @ platt_params))
        platt_params = platt_params + 0.02 * (
            (is_positive - scores)[~train_mask] @ inputs[~train_mask]
            + prior
            - platt_params
        )

    monkeypatch.setattr(quality, "FEATURES_PER_BLOCK", features_per_block)
    docs_df = documents(spark, list(enumerate(texts)))
    labels = list(enumerate(is_positive.astype(int).tolist()))
    actual = sorted(
        score_quality(
            docs_df,
            train_quality_model(docs_df, create_table_df(spark, "labels", labels)),
        ).collect()
    )
    assert [row.score for row in actual] == pytest.approx(scores, abs=0.003)
