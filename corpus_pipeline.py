"""Pipeline that builds a training stream from raw documents: quality filtering, deduplication, decontamination, mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the input tables. The four
filter stages return a subset of their input rows and preserve all columns, regardless of name. Every stage treats null
text as empty, processes long texts without truncation, allows nulls in other columns, and returns an empty output for
an empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkwrangle.llm.curriculum import build_training_stream
from sparkwrangle.llm.decontamination import drop_contaminated
from sparkwrangle.llm.documents import read_corpus_table, stage_with_cleanup
from sparkwrangle.llm.exact_copies import drop_exact_duplicates
from sparkwrangle.llm.jobs import train_quality_with_holdout, plan_standard_mix
from sparkwrangle.llm.near_copies import drop_near_duplicates
from sparkwrangle.llm.quality import drop_low_quality


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``.

    Identical texts get the same prediction. If there are no labels, all rows are kept.
    """
    return drop_low_quality(
        docs,
        train_quality_with_holdout(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are linked when the SimHashes of their three-word shingles are within a Hamming distance of 2.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. If there are no items, all rows are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, one row per occurrence, with ``epoch, words, moment`` columns added.

    These three columns overwrite input columns of the same names. Blank documents are excluded. Duplicate rows are
    treated as separate documents, and each keeps its own values in the other columns.
    """
    return build_training_stream(docs, plan_standard_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, mix_stage) = STAGES
    for _, filter_stage in filter_stages:
        docs = stage_with_cleanup(spark, partial(filter_stage, spark, docs, sf_dir))
    return mix_stage(spark, docs, sf_dir)
