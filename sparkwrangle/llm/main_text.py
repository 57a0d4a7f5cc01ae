"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks.

The model must first be trained on pages labelled with their main text. If none are available, ``build_training_pages``
derives them from the corpus: plainly structured articles used as is, plus synthetic pages that reuse their words in
other layouts.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, size, xxhash64

from sparkwrangle.llm.batches import Columns, map_batches, map_texts
from sparkwrangle.llm.block_features import N_FEATURES, extract_block_features
from sparkwrangle.llm.chain_crf import (
    ChainCrf,
    SequenceBatch,
    SparseBinaryMatrix,
    fit_crf,
)
from sparkwrangle.llm.documents import stage
from sparkwrangle.llm.html_blocks import HEADINGS, Block, extract_leaf_blocks
from sparkwrangle.llm.page_layouts import generate_page
from sparkwrangle.operators.rows import repartition_evenly

BLOCK_SEPARATOR = "\n\n"
# Byte budget for the labelled pages used in training.
TRAINING_BYTES = 32 * 2**20
# Defaults for ``build_training_pages``: corpus bytes to search for plain articles, and synthetic pages to generate.
SAMPLE_BYTES = 2**20
SYNTHETIC_PAGES = 3_200

_BATCH_BYTES = 2 * 2**20
_PENALTY = 0.3
# Features that occur on fewer pages, such as generated names, would only overfit the model to those pages.
_MIN_PAGES_PER_FEATURE = 3


def untrained_extractor() -> ChainCrf:
    """Return a model with all-zero weights. Both labels tie on every block, so it extracts no main text."""
    return ChainCrf(np.zeros(N_FEATURES), np.zeros((2, 2)))


def _html() -> Column:
    return coalesce(col("html"), lit(""))


def _parse_pages(pages: pa.Array) -> list[list[Block]]:
    return [
        extract_leaf_blocks(page.decode(errors="replace")) for page in pages.to_pylist()
    ]


def sample_pages(pages: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct pages by a hash of their ``html``, totalling about ``max_bytes`` of HTML."""
    total_bytes = pages.agg(F.sum(octet_length("html"))).first()[0] or 1
    draw = pmod(xxhash64(_html()), lit(2**53)) / 2**53
    return pages.filter(
        (draw < max_bytes / total_bytes) & (octet_length("html") <= max_bytes)
    ).dropDuplicates(["html"])


def _extract_plain_article(blocks: Sequence[Block]) -> str | None:
    """Return the text of a page's only ``article`` if it contains only unnamed headings and paragraphs, else None."""
    article_of, content = {None: None}, []
    for block in blocks:
        path = [block.element]
        while path[-1] not in article_of:
            path.append(path[-1].parent)
        for element in reversed(path[:-1]):
            article_of[element] = (
                element if element.tag == "article" else article_of[element.parent]
            )
        content += [block] if article_of[block.element] else []
    is_plain = all(
        element.tag in (*HEADINGS, "p") and not element.names and links < 1
        for _, links, element in content
    )
    parents = {block.element.parent for block in content}
    is_single_article = len(parents) == 1 and parents.pop().tag == "article"
    return (
        BLOCK_SEPARATOR.join(block.text for block in content)
        if is_plain and is_single_article
        else None
    )


def build_training_pages(
    pages: DataFrame,
    *,
    sample_bytes: int = SAMPLE_BYTES,
    n_synthetic: int = SYNTHETIC_PAGES,
) -> DataFrame:
    """Build labelled pages (``html, main_text``): sampled plain articles and synthetic pages that reuse their words."""

    def label_pages(texts: pa.Array) -> Columns:
        return [list(map(_extract_plain_article, _parse_pages(texts)))]

    sample = sample_pages(pages.select("html"), sample_bytes).withColumn(
        "text", col("html")
    )
    labelled = stage(map_texts(sample, label_pages, "main_text string").dropna())
    articles = sorted(labelled.select("main_text").toArrow()["main_text"].to_pylist())
    paragraphs = [
        paragraph
        for article in articles
        for paragraph in article.split(BLOCK_SEPARATOR)
    ]

    def generate_batch(batch: pa.RecordBatch) -> Columns:
        synthetic = [
            generate_page(paragraphs, seed) for seed in batch["id"].to_pylist()
        ]
        return [
            [page for page, _ in synthetic],
            [BLOCK_SEPARATOR.join(blocks) for _, blocks in synthetic],
        ]

    seeds = pages.sparkSession.range(n_synthetic)
    return stage(
        map_batches(
            seeds, partial(map, generate_batch), "html string, main_text string"
        )
    ).union(labelled)


def _build_examples(batch: pa.RecordBatch) -> Columns:
    """Return the block features and labels of each page. A block is labelled 1 if it is a main text paragraph."""
    features, labels = [], []
    for blocks, main_text in zip(
        _parse_pages(batch["html"]), batch["main_text"].to_pylist()
    ):
        paragraphs = {
            " ".join(paragraph.split())
            for paragraph in main_text.split(BLOCK_SEPARATOR)
        }
        features.append(
            [sorted(feature_ids) for feature_ids in extract_block_features(blocks)]
        )
        labels.append([int(block.text in paragraphs) for block in blocks])
    return [
        batch["key"],
        features,
        [list(set().union(*page)) for page in features],
        labels,
    ]


def _fit(examples: pa.Table) -> ChainCrf:
    blocks, pages, labels = (
        examples[name].combine_chunks().flatten()
        for name in ("features", "on_page", "labels")
    )
    page_counts = np.bincount(pages.to_numpy(), minlength=N_FEATURES)
    is_used = page_counts >= min(_MIN_PAGES_PER_FEATURE, page_counts.max())
    columns = blocks.flatten().to_numpy()
    rows = pc.list_parent_indices(blocks).to_numpy()
    mask = is_used[columns]
    features = SparseBinaryMatrix(
        (np.cumsum(is_used) - 1)[columns[mask]], np.bincount(rows[mask]), is_used.sum()
    )
    sequences = SequenceBatch(
        features, pc.list_value_length(examples["labels"]).to_numpy()
    )
    fitted = fit_crf(sequences, labels.to_numpy(), penalty=_PENALTY)
    weights = np.zeros(N_FEATURES)
    weights[is_used] = fitted.weights
    return ChainCrf(weights, fitted.transitions)


def train_extractor(pages: DataFrame, *, max_bytes: int = TRAINING_BYTES) -> ChainCrf:
    """Fit the model to a sample of about ``max_bytes`` of whole pages (``html, main_text``), ignoring null labels.

    Return ``untrained_extractor()`` if there are no labelled pages.
    """
    labelled = pages.filter(col("main_text").isNotNull()).select(
        _html().alias("html"), "main_text"
    )
    sample = repartition_evenly(sample_pages(labelled, max_bytes))
    sample = sample.select(
        xxhash64("html").alias("key"), col("html").cast("binary"), "main_text"
    )
    schema = (
        "key long, features array<array<int>>, on_page array<int>, labels array<int>"
    )
    examples = (
        map_batches(sample, partial(map, _build_examples), schema)
        .filter(size("labels") > 0)
        .toArrow()
    )
    return _fit(examples.sort_by("key")) if examples.num_rows else untrained_extractor()


def _extract(texts: pa.Array, model: ChainCrf) -> Columns:
    pages = _parse_pages(texts)
    rows = [
        feature_ids
        for blocks in pages
        for feature_ids in extract_block_features(blocks)
    ]
    columns = np.fromiter(itertools.chain.from_iterable(rows), np.int64)
    features = SparseBinaryMatrix(
        columns, np.fromiter(map(len, rows), np.int64), N_FEATURES
    )
    labels = iter(
        SequenceBatch(features, np.array([len(blocks) for blocks in pages]))
        .viterbi(model)
        .tolist()
    )
    return [
        [
            BLOCK_SEPARATOR.join(block.text for block in blocks if next(labels))
            for blocks in pages
        ]
    ]


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return ``page_id, url, text`` for every row, joining the blocks selected by Viterbi decoding with blank lines.

    A null or empty page, or one without main text, yields an empty string. Malformed, truncated, deeply nested and very
    long pages are parsed in full. Null ids, null URLs and duplicate rows are preserved, and blocks whose labels tie are
    excluded. Other columns are ignored, and empty input returns no rows.
    """
    texts = pages.select("page_id", "url", _html().alias("text"))
    return map_texts(texts, partial(_extract, model=model), "text string", _BATCH_BYTES)
