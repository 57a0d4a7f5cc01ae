"""Score documents by their probability under a subword unigram model, marginalised over all segmentations.

Subword pieces never span whitespace, so a document's lattice is the concatenation of its word lattices, and the forward
algorithm runs once per distinct word. A bounded number of the most frequent words are looked up map-side. The rest
are joined, and none of them is frequent enough to cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    when,
    zeroifnull,
)

from sparkwrangle.llm.batches import (
    Columns,
    split_batches,
    lists_by_row,
    map_batches,
    map_texts,
)
from sparkwrangle.llm.documents import stage, stage_with_row_id, text_or_empty
from sparkwrangle.llm.subword_lattice import Lattice, SubwordModel
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.sizing import measure, estimate_task_count

# The common words sent to every task take at most 16 MB, including their metrics.
MAX_COMMON_WORDS = 2**18
_COMMON_WORD_BYTES = 32
_BATCH_BYTES = 8 * 2**20
# Approximate per-byte cost of processing a word's lattice, relative to a scan.
_LATTICE_COST = 8
_METRIC_COLUMNS = ("known", "log_count", "score")


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on whitespace and return the row indices and the ASCII-lowercased words."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = pc.list_flatten(word_lists).view(pa.binary())
    non_empty = pc.greater(pc.binary_length(words), 0)
    return pc.list_parent_indices(word_lists).filter(
        non_empty
    ).to_numpy(), words.filter(non_empty)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, max_bytes=_BATCH_BYTES):
        rows, words = _words(batch["text"])
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        size = len(encoded.dictionary)
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)[rows]
        yield [
            encoded.dictionary,
            np.bincount(codes, minlength=size),
            np.bincount(codes[is_train], minlength=size),
        ]


def _expected_piece_counts(
    batches: Iterator[pa.RecordBatch], model: SubwordModel
) -> Iterator[Columns]:
    counts = np.zeros(len(model.log_probs))
    for batch in split_batches(batches, "word"):
        counts += Lattice(model, batch["word"]).expected_counts(
            batch["trained"].to_numpy()
        )
    yield [np.flatnonzero(counts), counts[counts != 0]]


def _fit(
    prior: SubwordModel, word_counts: DataFrame, n_texts: int, steps: int
) -> SubwordModel:
    """Fit the piece probabilities to the training words using expectation-maximisation."""
    model = prior
    train_words = word_counts.filter(col("trained") > 0)
    for _ in range(steps):
        expected = map_batches(
            train_words,
            partial(_expected_piece_counts, model=model),
            "piece int, uses double",
        )
        totals = (
            expected.groupBy("piece")
            .agg(F.round(F.sum("uses"), 4).alias("uses"))
            .toArrow()
        )
        counts = np.zeros(len(prior.log_probs))
        counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
        counts[-1] = n_texts
        model = prior.updated(counts)
    return model


def _score_words(word_counts: DataFrame, model: SubwordModel) -> DataFrame:
    word_stats = word_counts.select(
        "word",
        "uses",
        (col("trained") > 0).cast("long").alias("known"),
        log10(col("trained") + 1).alias("log_count"),
        col("word").alias("text"),
    )
    return map_texts(
        word_stats,
        lambda batch: [Lattice(model, batch).log_marginals() / math.log(10)],
        "score double",
    )


def _common_word_filter(lexicon: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` frequent words, using a histogram of counts to avoid a sort."""
    frequency_bin = when(
        octet_length("word") <= _COMMON_WORD_BYTES, floor(log2("uses"))
    ).otherwise(-1)
    running_total = 0
    for bin_index, bin_size in sorted(
        lexicon.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        running_total += bin_size
        if running_total > limit:
            return frequency_bin > bin_index
    return frequency_bin >= 0


def _sum_common_words(texts: pa.Array, common: pa.Table) -> Columns:
    rows, words = _words(texts)
    indices = pc.index_in(words, value_set=common["word"]).fill_null(-1).to_numpy()
    is_common = indices >= 0
    common_rows, indices = rows[is_common], indices[is_common]
    sums = [
        np.bincount(common_rows, common[name].to_numpy()[indices], len(texts))
        for name in _METRIC_COLUMNS
    ]
    rare_words = lists_by_row(rows[~is_common], len(texts), words.filter(~is_common))
    return [np.bincount(rows, minlength=len(texts)), *sums, rare_words]


def score_documents(
    docs: DataFrame,
    model: SubwordModel,
    *,
    held_out: Column | None = None,
    fitting_steps: int = 2,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    A text's tokens are its ASCII-lowercased words plus one end-of-text token. ``score`` is its log10 probability under
    the model, whose piece probabilities are first fitted to the rows that aren't ``held_out``. The vocabulary is fixed,
    and ``fitting_steps=0`` skips fitting. ``base_score`` is the log10 probability under a word unigram baseline with
    add-one smoothing, estimated from the same rows.

    A null or blank text has only the end-of-text token. Scores are summed in log space, so long texts can't underflow.
    Duplicate rows are each counted. A null ``held_out`` is treated as false. Other columns are ignored, and empty
    input returns no rows.
    """
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        text_or_empty().cast("binary").alias("text"),
    )
    batch_counts = map_batches(
        texts.drop("doc_id"), _count_words, "word binary, uses long, trained long"
    )
    words = stage(
        batch_counts.groupBy("word").agg(
            F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
        )
    )
    n_texts = texts.filter(~col("held_out")).count()
    n_words, n_distinct = words.agg(
        zeroifnull(F.sum("trained")), count_if(col("trained") > 0)
    ).first()

    words = words.repartition(
        estimate_task_count(docs.sparkSession, _LATTICE_COST * measure(words).bytes)
    )
    model = _fit(model, words, n_texts, fitting_steps)
    lexicon = stage(_score_words(words, model))
    is_common = _common_word_filter(lexicon, common_words)
    common = (
        lexicon.filter(is_common)
        .select("word", *_METRIC_COLUMNS)
        .toArrow()
        .combine_chunks()
    )

    schema = (
        "n_words long, known long, log_count double, score double, rare array<binary>"
    )
    sums = stage_with_row_id(
        map_texts(
            texts, partial(_sum_common_words, common=common), schema, _BATCH_BYTES
        )
    )
    rare = join_lookup(
        sums.select("row_id", explode("rare").alias("word")),
        lexicon.filter(~is_common),
        ["word"],
    )
    rare_sums = rare.groupBy("row_id").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _METRIC_COLUMNS)
    )
    known, log_count, score = (
        col(name) + zeroifnull(f"rare_{name}") for name in _METRIC_COLUMNS
    )

    n_tokens = col("n_words") + 1
    eos_known = int(n_texts > 0)
    log_total = math.log10(n_words + n_texts + n_distinct + eos_known + 1)
    return sums.join(rare_sums.hint("merge"), "row_id", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (known + eos_known).alias("n_known"),
        lit(n_words + n_texts).cast("long").alias("train_tokens"),
        (log_count + math.log10(n_texts + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
        (score + float(model.log_probs[-1]) / math.log(10)).alias("score"),
    )
