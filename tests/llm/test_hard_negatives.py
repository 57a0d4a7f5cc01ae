"""Tests for hard-negative mining against a brute-force reference implementation."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from sparkwrangle.llm import hard_negatives, jobs
from sparkwrangle.llm.hard_negatives import mine_hard_negatives
from sparkwrangle.llm.jobs_sql import HARD_NEGATIVES
from sparkwrangle.llm.shared_lists import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    ScoreBands,
    Points,
    SharedListSearch,
    fit_centroids,
    nearest_centroids,
)
from sparkwrangle.session import changed_settings
from tests.llm.corpus import create_table_df
from tests.support import NO_BROADCAST_CONF, assert_rows, sample_data_dir


def clamp_to_int64(value: int) -> int:
    return max(LOWEST_SCORE, min(value, HIGHEST_SCORE))


def reference_triples(
    rows,
    anchor_stride,
    n_positives=5,
    n_negatives=5,
    min_percent=80,
    max_percent=100,
    scale=256,
):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid_rows[vec_id] = max(
                valid_rows.get(vec_id, (label, vector)), (label, vector)
            )
    quantised = {
        i: (label, [clamp_to_int64(math.floor(scale * x)) for x in xs])
        for i, (label, xs) in valid_rows.items()
    }
    triples = []
    for anchor in (i for i in quantised if i % anchor_stride == 0):
        anchor_label, anchor_vector = quantised[anchor]
        scores = {
            i: clamp_to_int64(sum(a * b for a, b in zip(anchor_vector, xs)))
            for i, (_, xs) in quantised.items()
            if i != anchor
        }
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if quantised[i][0] == anchor_label][
            :n_positives
        ]:
            low, high = min_percent * scores[positive], max_percent * scores[positive]
            negatives = [
                i
                for i in ranked
                if quantised[i][0] != anchor_label and low <= 100 * scores[i] <= high
            ]
            for rank, negative in enumerate(negatives[:n_negatives], 1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triples


def test_sample_triples_match_reference_sql(spark):
    data_dir = sample_data_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = connection.sql(HARD_NEGATIVES).fetchall()
    assert len(expected) > 400
    assert_rows(jobs.hard_negatives(spark, data_dir), expected)


def test_handles_ties_and_skew_across_blocks_and_batches(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (900, 4)) * rng.choice([1.0, 2.5], (900, 1))
    vectors[rng.random(900) < 1 / 3] = [3, 3, -2, 1]
    rows = [
        (i - 50, vector, int(rng.integers(4)))
        for i, vector in enumerate(vectors.tolist())
    ]
    options = {
        "n_positives": 3,
        "n_negatives": 4,
        "min_percent": 55,
        "max_percent": 95,
        "scale": 1,
    }
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 2_000)
    with changed_settings(
        spark,
        {**NO_BROADCAST_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "37"},
    ):
        triples_df = mine_hard_negatives(
            create_table_df(spark, "embeddings", rows),
            col("vec_id") % 3 == 0,
            **options,
        )
        assert_rows(triples_df, reference_triples(rows, 3, **options))


def test_edge_case_rows_match_reference(spark):
    rows = [(i, [math.sin(i), math.cos(i * i), i % 3 / 4], i % 3) for i in range(60)]
    rows += [
        (100, None, 0),
        (102, [1.0, None], 0),
        (104, [math.nan, 1.0], 1),
        (106, [-math.inf], 1),
    ]
    rows += [
        (None, [1.0, 1.0], 0),
        (110, [], 0),
        (112, [0.0, 0.0, 0.0], 1),
        (114, [0.9], 2),
        (116, [0.5] * 3_000, 0),
    ]
    rows += [
        rows[4],
        rows[4],
        (6, [0.7, 0.7, 0.0], 2),
        (108, [1.0], None),
        (118, [0.3, 0.3, 0.3], 7),
    ]
    # Scores that lose precision as doubles, and scores that overflow int64.
    rows += [(200 + i, [0.0, 0.0, 0.0, 4e6 + i / 256], i % 2 + 8) for i in range(8)]
    rows += [(300 + i, [0.0, 0.0, 0.0, 0.0, -1e30], i % 2 + 10) for i in range(4)]
    expected = reference_triples(rows, 2)
    assert {110, 116, 206, 300} <= {anchor for anchor, *_ in expected}
    assert_rows(
        mine_hard_negatives(
            create_table_df(spark, "embeddings", rows), col("vec_id") % 2 == 0
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], 0)], [(2, [1.0], 0)]],
    ids=["empty", "no anchor", "no positive"],
)
def test_returns_empty_dataframe_when_no_triples_exist(spark, rows):
    triples_df = mine_hard_negatives(
        create_table_df(spark, "embeddings", rows), col("vec_id") % 2 == 0
    )
    assert triples_df.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]
    assert triples_df.isEmpty()


def test_search_terminates_early_with_exact_top_k_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 32))
    vectors = np.floor(
        100
        * (
            centroids[rng.integers(20, size=20_000)]
            + 0.15 * rng.normal(size=(20_000, 32))
        )
    )
    candidates = Points(
        np.arange(20_000), np.zeros(20_000, np.int64), vectors.astype(np.int64)
    )
    anchors = Points(*(column[:640] for column in candidates))
    clusters = nearest_centroids(anchors.vectors, fit_centroids(anchors.vectors, 20))
    bands = ScoreBands(
        np.ones(640, int), np.full(640, LOWEST_SCORE), np.full(640, HIGHEST_SCORE)
    )
    search = SharedListSearch(anchors, clusters, bands, k=5, same_label=True)
    search.walk(candidates)

    scores = vectors[:640] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        search.results()[2].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert search.n_scored < 0.15 * scores.size
