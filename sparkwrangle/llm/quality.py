"""Text quality classifier: a support vector machine over Naive Bayes features (NBSVM; Wang and Manning, 2012).

Spark computes each n-gram's log-count ratio from its document frequency in good and bad examples. Binary features are
scaled by these ratios and L2-normalised, and the hinge loss is minimised by dual coordinate descent (Hsieh et al.,
2008). The solver keeps one block of examples in memory at a time (Chang and Roth, 2011). After each block, Spark
evaluates the global model on all examples, and those that violate the optimality (KKT) conditions form the next block.
Block size therefore affects the number of iterations, but not the result. A fifth of the examples is held out to
calibrate margins into probabilities (Platt, 1999).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from sparkwrangle.llm.batches import Columns, lists_by_row, map_batches, map_texts
from sparkwrangle.llm.documents import drop_documents, select_keyed_texts, stage
from sparkwrangle.llm.ngram_features import N_FEATURES, NgramFeaturiser

log = logging.getLogger(__name__)

MAX_EXAMPLES = 40_000
# Bounds the solver's memory use, regardless of the number and length of the examples.
FEATURES_PER_BLOCK = 2_000_000
MIN_SCORE = 0.3
# Convergence threshold: the solver stops when no example's KKT violation exceeds this value.
TOLERANCE = 1e-3

# A sparse feature vector: distinct feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights (8 MB in total), plus sigmoid parameters that map margins to scores."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 3.0
    intercept: float = 0.0

    def margins(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        return (
            np.bincount(
                rows,
                _normalised_ratios(rows, features, self.ratios)
                * self.weights[features],
                n_rows,
            )
            + self.bias
        )

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * margins + self.intercept)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _normalised_ratios(
    rows: np.ndarray, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalised per row."""
    values = ratios[features].astype(float)
    return values / np.sqrt(np.maximum(np.bincount(rows, values**2), 1e-12))[rows]


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()


def _kkt_violations(
    gradients: np.ndarray, duals: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each dual variable's KKT violation from its gradient (signed margin minus one).

    The result is negative for variables that are held at a bound.
    """
    return np.maximum(
        np.where(duals < cost, -gradients, -np.inf),
        np.where(duals > 0, gradients, -np.inf),
    )


def _optimise_duals(
    examples: Sequence[Example],
    signs: Sequence[int],
    duals: np.ndarray,
    weights: np.ndarray,
    bias: float,
    cost: float,
    tolerance: float = TOLERANCE,
) -> float:
    """Optimise the dual variables and the corresponding weights in place, and return the new bias.

    Each step solves exactly for one dual variable. Shrinking removes variables held at a bound from the active set
    until the maximum violation of the rest has dropped tenfold.
    """
    hessian_diag = [values @ values + 1 for _, values in examples]
    gradients = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    active = np.arange(len(examples))
    while True:
        for i in rng.permutation(active).tolist():
            features, values = examples[i]
            feature_weights = weights.take(features)
            gradients[i] = gradient = (
                signs[i] * (float(feature_weights @ values) + bias) - 1
            )
            optimum = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (optimum - duals[i]) * signs[i]:
                duals[i], weights[features], bias = (
                    optimum,
                    feature_weights + step * values,
                    bias + step,
                )
        violations = _kkt_violations(gradients[active], duals[active], cost)
        max_violation = violations.max(initial=0)
        if len(active) == len(examples):
            if max_violation <= tolerance:
                return float(bias)
            target_violation = max(max_violation / 10, tolerance)
        active = (
            active[violations >= 0]
            if max_violation > target_violation
            else np.arange(len(examples))
        )


def dual_coordinate_descent(
    examples: Sequence[Example], signs: Sequence[int], n_features: int, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss."""
    weights = np.zeros(n_features)
    return weights, _optimise_duals(
        examples, signs, np.zeros(len(examples)), weights, 0.0, cost
    )


def _build_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``text_hash, good, features`` for the distinct texts of at most ``max_examples`` labelled ids."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isNotNull())
    # Downsample the ids by hash first to reduce the load on the single task that applies the exact limit.
    n_ids = valid_labels.agg(approx_count_distinct("doc_id")).first()[0]
    downsampled = valid_labels.filter(
        xxhash64("doc_id") / 2.0**64 + 0.5 <= 2 * max_examples / max(n_ids, 1)
    )
    votes = downsampled.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("vote")
    )
    sample = votes.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = select_keyed_texts(docs).join(broadcast(sample), "doc_id")
    texts = labelled.groupBy("doc_id", "vote").agg(F.max("text").alias("text"))
    deduplicated = texts.groupBy("text").agg((avg("vote") >= 0.5).alias("good"))
    featuriser = NgramFeaturiser()

    def featurise(batch: pa.Array) -> Columns:
        rows, features = featuriser(batch)
        return [lists_by_row(rows, len(batch), features.astype(np.int32))]

    return map_texts(
        deduplicated.withColumn("text_hash", xxhash64("text")),
        featurise,
        "features array<int>",
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(2 * N_FEATURES, np.int64)
    for batch in batches:
        rows, features = _flatten_lists(batch["features"])
        counts += np.bincount(
            2 * features + batch["good"].to_numpy(zero_copy_only=False)[rows],
            minlength=len(counts),
        )
    seen = np.flatnonzero(counts[::2] + counts[1::2])
    yield [seen, counts[2 * seen], counts[2 * seen + 1]]


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute each feature's good-to-bad log-count ratio with add-one smoothing. Features seen only once get zero."""
    partial_counts = map_batches(
        examples, _count_features, "feature int, bad long, good long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    table = counts.filter(col("bad") + col("good") > 1).toArrow()
    good = table["good"].to_numpy() + 1
    bad = table["bad"].to_numpy() + 1
    ratios = np.zeros(N_FEATURES, np.float32)
    ratios[table["feature"].to_numpy()] = np.log(good / good.sum()) - np.log(
        bad / bad.sum()
    )
    return ratios


def _compute_margins(model: QualityModel, examples: DataFrame) -> pa.Table:
    """Return ``text_hash, good, size, margin`` for every example, sorted by ``text_hash``."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        margins = model.margins(*_flatten_lists(batch["features"]), batch.num_rows)
        return [
            batch["text_hash"],
            batch["good"],
            pc.list_value_length(batch["features"]),
            margins,
        ]

    schema = "text_hash long, good boolean, size long, margin double"
    return (
        map_batches(examples, partial(map, score_batch), schema)
        .toArrow()
        .sort_by("text_hash")
    )


def _select_next_block(violations: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Select the next block by interleaving the worst KKT violators with the examples closest to violating."""
    order = np.argsort(-violations, kind="stable")
    n_violators = (violations > TOLERANCE).sum()
    interleaved = order[
        np.argsort(np.r_[:n_violators, : len(order) - n_violators], kind="stable")
    ]
    return np.sort(
        interleaved[
            : np.searchsorted(np.cumsum(sizes[interleaved]), FEATURES_PER_BLOCK) + 1
        ]
    )


def _load_block(
    examples: DataFrame, hashes: np.ndarray, ratios: np.ndarray
) -> tuple[list[Example], np.ndarray]:
    """Collect a block of examples and return them with the global indices of the features they use.

    Features are reindexed within the block by descending frequency for CPU cache locality.
    """
    in_block = expr(
        f"text_hash IN ({', '.join(f'{value}L' for value in hashes.tolist())})"
    )
    collected = [
        row.values.to_numpy()
        for row in examples.filter(in_block).toArrow().sort_by("text_hash")["features"]
    ]
    informative = [features[ratios[features] != 0] for features in collected]
    doc_freq = np.zeros(N_FEATURES, np.int32)
    for features in informative:
        doc_freq[features] += 1
    block_features = np.flatnonzero(doc_freq)
    local_indices = np.zeros(N_FEATURES, np.intp)
    block_features = block_features[
        np.argsort(-doc_freq[block_features], kind="stable")
    ]
    local_indices[block_features] = np.arange(len(block_features))
    return [
        (
            local_indices[features],
            _normalised_ratios(np.zeros_like(features), features, ratios),
        )
        for features in informative
    ], block_features


def _fit_svm(examples: DataFrame, ratios: np.ndarray, cost: float) -> QualityModel:
    """Fit a single SVM to all examples, one block at a time."""
    table = (
        examples.select("text_hash", "good", size("features"))
        .toArrow()
        .sort_by("text_hash")
    )
    hashes, labels, sizes = (column.to_numpy() for column in table.columns)
    signs = np.where(labels, 1, -1)
    duals = np.zeros(len(hashes))
    margins = np.zeros(len(hashes))
    weights = np.zeros(N_FEATURES)
    model = QualityModel(ratios, np.zeros(N_FEATURES, np.float32))
    while (violations := _kkt_violations(signs * margins - 1, duals, cost)).max(
        initial=0
    ) > TOLERANCE:
        block = _select_next_block(violations, sizes)
        vectors, block_features = _load_block(examples, hashes[block], ratios)
        # Relax the tolerance while other examples are far from optimal: the next block would undo an exact solution.
        tolerance = max(
            TOLERANCE / 2, violations.max() / 50 * (len(block) < len(duals))
        )
        block_duals = duals[block]
        block_weights = weights[block_features]
        bias = _optimise_duals(
            vectors,
            signs[block].tolist(),
            block_duals,
            block_weights,
            model.bias,
            cost,
            tolerance,
        )
        duals[block], weights[block_features] = block_duals, block_weights
        del vectors
        model = QualityModel(ratios, weights.astype(np.float32), bias)
        margins = _compute_margins(model, examples)["margin"].to_numpy()
        log.info(
            "fitted a block of %d of %d examples; %d support the model",
            len(block),
            len(duals),
            sum(duals > 0),
        )
    return model


def _calibrate(model: QualityModel, examples: DataFrame) -> QualityModel:
    """Fit the sigmoid on held-out examples (Platt scaling). With few examples, it stays near its initial parameters."""
    table = _compute_margins(model, examples)
    inputs = np.column_stack([table["margin"].to_numpy(), np.ones(table.num_rows)])
    labels = table["good"].to_numpy()
    # Use an upper bound on the Hessian, because Newton steps overshoot when the classes are well separated.
    step_sizes = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    prior = params = np.array([model.slope, model.intercept])
    for _ in range(500):
        params = params + step_sizes @ (
            inputs.T @ (labels - _sigmoid(inputs @ params)) + prior - params
        )
    return replace(model, slope=float(params[0]), intercept=float(params[1]))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the texts of at most ``max_examples`` ids, sampled by hash from ``labels`` (``doc_id, quality``).

    Null labels and labels with no matching document are ignored. Conflicting labels for an id or for identical texts
    are resolved by majority vote, with ties counted as good. If an id has several texts, the lexicographically greatest
    is used. With no examples, the model scores every text 0.5.
    """
    examples = stage(_build_examples(docs, labels, max_examples))
    is_holdout = pmod("text_hash", lit(5)) == 0
    training = examples.filter(~is_holdout)
    return _calibrate(
        _fit_svm(training, _log_count_ratios(training), cost),
        examples.filter(is_holdout),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, text_hash, score`` for every row, where ``score`` is the probability that the text is good.

    Null or blank texts have no features and are scored by the bias alone. Long texts are not truncated, and identical
    texts get the same score. Only the text affects the score; other columns are ignored. Empty input returns no rows.
    """
    featuriser = NgramFeaturiser()

    def score_batch(texts: pa.Array) -> Columns:
        return [model.scores(model.margins(*featuriser(texts), len(texts)))]

    return map_texts(select_keyed_texts(docs), score_batch, "score double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop rows that ``score_quality`` scores below ``min_score``, preserving all columns."""
    return drop_documents(
        docs, score_quality(docs, model).filter(col("score") < min_score)
    )
