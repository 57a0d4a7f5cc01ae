"""Predefined corpus jobs that run on a directory of Parquet tables.

- ``documents``: ``doc_id, text, source`` and any extra columns. Manifests also require ``lang, n_chars``.
- ``labels``: ``doc_id, quality`` for a subset of the documents, where 1 means high quality.
- ``benchmark``: ``item_id, text``, the evaluation items that must not leak into the training data.
- ``pages``: ``page_id, url, html``.
- ``embeddings``: ``vec_id, embedding, label``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from sparkwrangle.llm import personal_data, secret_scan
from sparkwrangle.llm.curriculum import measure_documents, plan_curriculum
from sparkwrangle.llm.decontamination import flag_contaminated
from sparkwrangle.llm.documents import DOCUMENT_KEY, in_fold, read_corpus_table, stage
from sparkwrangle.llm.exact_copies import find_exact_duplicates
from sparkwrangle.llm.hard_negatives import mine_hard_negatives
from sparkwrangle.llm.likelihood import score_documents
from sparkwrangle.llm.main_text import (
    extract_main_text,
    train_extractor,
    build_training_pages,
)
from sparkwrangle.llm.manifest import Manifest, build_manifest
from sparkwrangle.llm.near_copies import find_near_duplicates
from sparkwrangle.llm.quality import (
    MIN_SCORE,
    QualityModel,
    score_quality,
    train_quality_model,
)
from sparkwrangle.llm.repeated_passages import remove_repeated_passages
from sparkwrangle.llm.spans import Rule, count_spans_of_kind, format_spans
from sparkwrangle.llm.subword_lattice import SubwordModel
from sparkwrangle.llm.web_archives import (
    read_archives,
    resolve_revisits,
    write_archives,
)
from sparkwrangle.operators.ordering import number_rows
from sparkwrangle.storage import temporary_folder

VOCABULARY_FILE = "piece_bpe_32k.model"
# Weights at the start and end of training, averaging 5, 2 and 1. Assigned round-robin to sources in name order.
SCHEDULES = ([3.0, 7.0], [2.0, 2.0], [1.5, 0.5])
WORD_BUDGET = 1.5
MAX_REPEATS = 2


def document_likelihoods(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model and a word-count model, holding out one of seven folds.

    ``vocabulary`` is the path to a SentencePiece model. It defaults to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``.
    """
    model = SubwordModel.from_sentencepiece(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), model, held_out=in_fold(7, 2)
    )


def _span_report(rules: Sequence[Rule]) -> list[Column]:
    """Return columns for per-rule match counts, a digest of those matches for comparing scans, and formatted spans."""
    return [
        *(
            count_spans_of_kind(col("rule_spans"), rule.kind).alias(f"n_{rule.kind}")
            for rule in rules
        ),
        sha2(format_spans(col("rule_spans")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document: addresses, card and phone numbers, and identifiers found in the same contexts."""
    findings = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return findings.select("doc_id", *_span_report(personal_data.RULES))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret spans per document: password assignments, access keys and other random-looking tokens."""
    findings = secret_scan.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return findings.select("doc_id", *_span_report(secret_scan.RULES))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as repeated 200-byte passages, with a digest of the remainder."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using a model trained on sampled articles rendered in many layouts."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = train_extractor(build_training_pages(pages))
    return extract_main_text(pages, model).withColumn(
        "n_chars", length("text").cast("long")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a curriculum with ``SCHEDULES``, a budget of 1.5x the total word count and at most two uses per document."""
    doc_sizes = measure_documents(docs)
    sources = stage(
        doc_sizes.select("source", col("source").isNull().alias("unnamed")).distinct()
    )
    schedule_index = ((col("place") - 1) % len(SCHEDULES)).cast("int")
    weights = get(array(*map(lit, SCHEDULES)), schedule_index).alias("weights")
    schedules = stage(
        number_rows(sources, ["unnamed", "source"], into="place").select(
            "source", weights
        )
    )
    return plan_curriculum(
        doc_sizes, schedules, budget=WORD_BUDGET, max_repeats=MAX_REPEATS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix uses from each document and when the document is first scheduled."""
    plan = stage(plan_standard_mix(read_corpus_table(spark, data_dir, "documents")))
    by_document = plan.groupBy(
        *DOCUMENT_KEY, "copy", "source", "size", "source_size", "target"
    )
    totals = by_document.agg(
        F.sum("words").alias("taken"), F.min("moment").alias("first_moment")
    )
    return totals.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_moment"
    )


def _is_held_out() -> Column:
    return in_fold(5, 0)


def train_quality_with_holdout(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model, holding out the labels for one fifth of the ids for evaluation."""
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the ``MIN_SCORE`` threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs,
        train_quality_with_holdout(docs, read_corpus_table(spark, data_dir, "labels")),
    )
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, *, anchor_every: int = 100
) -> DataFrame:
    """Mine training triplets: an anchor, a similar row with the same label, and a nearly as similar row with another.

    The anchors are the rows whose id is divisible by ``anchor_every``.
    """
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"),
        col("vec_id") % anchor_every == 0,
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back to report how each page was stored."""
    archive_dir = out_dir or temporary_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def save_manifest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Save the Merkle manifest of the documents to a new directory and return each document's inclusion proof."""
    manifest = build_manifest(read_corpus_table(spark, data_dir, "documents"))
    manifest.save(out_dir)
    return manifest.proofs()


def verify_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Verify each document against the Merkle root of a saved manifest."""
    return Manifest.load(spark, manifest_dir).verify(
        read_corpus_table(spark, data_dir, "documents")
    )
