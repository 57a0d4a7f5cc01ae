"""Scores calls by how likely they are to be a buyer's enquiry, with a logistic regression on hashed tokens."""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    from_json,
    get,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    when,
)

from sparkwrangle.storage import materialize

HASH_BUCKETS = 1 << 14
MAX_ITERATIONS = 25
# A token per step that a call's length reaches lets a linear model learn any rising or falling curve.
TALK_THRESHOLDS_SECONDS = (1, 15, 30, 45, 60, 90, 120, 180, 240, 360, 600)
# The weight of a Gaussian prior on every coefficient, which counts for less the more calls are labelled.
PRIOR_PRECISION = 3.0


def call_tokens() -> Column:
    """What a call offers to learn from: the words of its note, its length, outcome, channel, tags and desks."""

    def prefixed(kind: str, values: Column) -> Column:
        return transform(
            array_compact(coalesce(values, array())),
            lambda value: concat(lit(kind), value),
        )

    steps = array(
        *(
            when(col("talk_seconds") >= step, str(step))
            for step in TALK_THRESHOLDS_SECONDS
        )
    )
    return concat(
        prefixed("word:", regexp_extract_all(lower("note"), lit(r"[\p{L}\p{Nd}]+"), 0)),
        prefixed(
            "talk:", when(isnull("talk_seconds"), lit(["unknown"])).otherwise(steps)
        ),
        prefixed("outcome:", array("outcome")),
        prefixed("channel:", array("utm.utm_source", "utm.utm_medium")),
        prefixed("tag:", col("tags")),
        prefixed("desk:", col("legs.desk")),
    )


def _token_ids() -> Column:
    """Tokens as integers, because ``HashingTF`` and SQL's ``hash`` agree on integers but not on text."""
    return transform(call_tokens(), lambda token: F.hash(token))


def _predict_probability(intercept: float, coefficients: list[float]) -> Column:
    """The fitted model as a built-in expression, so that scoring ships no model object to the executors."""
    weights = from_json(lit(json.dumps(coefficients)), "array<double>")
    buckets = array_distinct(
        transform(_token_ids(), lambda token: pmod(F.hash(token), lit(HASH_BUCKETS)))
    )
    margin = aggregate(
        buckets, lit(intercept), lambda so_far, bucket: so_far + get(weights, bucket)
    )
    return 1 / (1 + exp(-margin))


def score_calls(training: DataFrame, calls: DataFrame) -> DataFrame:
    """Adds ``score``, the estimated chance of ``is_target``, to calls. Only the training calls' labels are read.

    If the training calls don't show both labels, every call gets their smoothed rate.
    """
    examples = materialize(
        training.select(
            _token_ids().alias("tokens"), col("is_target").cast("double").alias("label")
        )
    )
    n_calls, n_targets = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_targets in (0, n_calls):
        return calls.withColumn("score", lit((n_targets + 1) / (n_calls + 2)))

    hashing = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / n_calls,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
    )
    model = regression.fit(hashing.transform(examples))
    return calls.withColumn(
        "score",
        _predict_probability(model.intercept, model.coefficients.toArray().tolist()),
    )
