"""Detects benchmark items in training documents, even when their numbers, names and units have been changed.

Items and documents are split into token windows (n-grams), both verbatim and templated, and joined on the window hash.
Items with the same form are deduplicated and searched for only by their rarest windows, the *seeds*. A leak must
contain wording specific to the item, so an instruction shared by all items produces no join matches. A fixed-size Bloom
filter drops other corpus windows before the join. Each seed match is then extended over the whole item to recover the
value in each slot. A re-parameterised question fills its slots consistently: where the item repeats a name, so does
the copy.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from sparkwrangle.llm.alignment import LeakRule, Passage, find_best_leak
from sparkwrangle.llm.batches import (
    Columns,
    split_batches,
    lists_by_row,
    map_batches,
    ranges,
    run_starts,
)
from sparkwrangle.llm.bloom import BloomFilter
from sparkwrangle.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    drop_documents,
    select_keyed_texts,
    stage,
    stage_with_row_id,
    text_or_empty,
)
from sparkwrangle.llm.templates import LITERAL, Canonicaliser, Tokens
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.rows import repartition_evenly

log = logging.getLogger(__name__)

DEFAULT_RULE = LeakRule()
_FILTER_BITS_PER_WINDOW = 256
_SEED_JOIN_KEYS = ["templated", "window"]
_TOKENS_SCHEMA = "templated boolean, kinds array<tinyint>, values array<long>"


def _token_lists(tokens: Tokens, starts: np.ndarray, lengths: np.ndarray) -> Columns:
    """Return the ``kinds`` and ``values`` list columns for the given token spans."""
    positions = ranges(starts, lengths)
    row_indices = np.repeat(np.arange(len(starts)), lengths)
    return [
        lists_by_row(row_indices, len(starts), field[positions])
        for field in (tokens.kind, tokens.value.view(np.int64))
    ]


def _tokenise_items(
    batches: Iterator[pa.RecordBatch], canonicaliser: Canonicaliser, rule: LeakRule
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        for templated, tokens in zip((False, True), canonicaliser.views(batch["text"])):
            token_counts = np.bincount(tokens.row, minlength=len(batch))
            hashes = np.zeros(len(tokens.row), np.uint64)
            is_window_start = np.zeros(len(hashes), bool)
            for width in range(rule.min_item_tokens, rule.window + 1):
                starts, windows = tokens.windows(width)
                matches_width = (
                    np.minimum(token_counts, rule.window)[tokens.row[starts]] == width
                )
                (
                    is_window_start[starts[matches_width]],
                    hashes[starts[matches_width]],
                ) = (True, windows[matches_width])
            windows = lists_by_row(
                tokens.row[is_window_start],
                len(batch),
                hashes[is_window_start].view(np.int64),
            )
            token_columns = _token_lists(
                tokens, np.cumsum(token_counts) - token_counts, token_counts
            )
            yield [
                batch["item_id"],
                batch["item_hash"],
                [templated] * len(batch),
                *token_columns,
                windows,
            ]


def _build_item_views(
    benchmark: DataFrame, canonicaliser: Canonicaliser, rule: LeakRule
) -> DataFrame:
    """Build a verbatim and a templated row for each item, with the ``_TOKENS_SCHEMA`` columns and ``windows``.

    Both rows carry the item's verbatim hash (``wording``) and its ``template`` hash; ``form`` is the one that applies
    to the row. The template hash also encodes which slots have the same value.
    """
    text = text_or_empty().cast("binary")
    items = benchmark.select(
        col("item_id").cast("long"),
        xxhash64(text).alias("item_hash"),
        text.alias("text"),
    )
    tokenise = partial(_tokenise_items, canonicaliser=canonicaliser, rule=rule)
    views = map_batches(
        items.distinct(),
        tokenise,
        f"item_id long, item_hash long, {_TOKENS_SCHEMA}, windows array<long>",
    )

    def normalise_token(kind: Column, value: Column) -> Column:
        return when(kind == LITERAL, value).otherwise(array_position("values", value))

    hashed_views = views.withColumn(
        "form",
        xxhash64("templated", "kinds", zip_with("kinds", "values", normalise_token)),
    )
    by_item = Window.partitionBy("item_id", "item_hash")
    hashes = {
        "wording": min_by("form", "templated").over(by_item),
        "template": max_by("form", "templated").over(by_item),
    }
    return stage(hashed_views.withColumns(hashes))


def _build_searchable_forms(views: DataFrame, rule: LeakRule) -> DataFrame:
    """Return one row per form that is long enough to search for.

    ``sharing`` counts the distinct items containing each of its ``windows``. Counts up to ``rule.max_sharing`` are
    stored as 1.
    """
    view = F.min(struct("template", "kinds", "values", "windows")).alias("view")
    forms = views.filter(size("windows") > 0).groupBy("templated", "form")
    forms = (
        forms.agg(view, count_distinct("wording").alias("n_items"))
        .select("*", "view.*")
        .drop("view")
    )
    form_windows = forms.select(
        "templated",
        "form",
        "n_items",
        explode(array_distinct("windows")).alias("window"),
    )
    window_counts = form_windows.groupBy(_SEED_JOIN_KEYS).agg(
        F.sum("n_items").alias("sharing")
    )
    common_windows = stage(window_counts.filter(col("sharing") > rule.max_sharing))
    indexed_windows = forms.select(
        "templated", "form", posexplode("windows").alias("at", "window")
    )
    ordered_counts = sort_array(
        collect_list(struct("at", coalesce("sharing", lit(1)).alias("n")))
    )["n"]
    counts_by_form = join_lookup(
        indexed_windows, common_windows, _SEED_JOIN_KEYS
    ).groupBy("templated", "form")
    return stage(
        forms.join(
            counts_by_form.agg(ordered_counts.alias("sharing")), ["templated", "form"]
        )
    )


def _select_seeds(forms: DataFrame) -> DataFrame:
    """Return ``templated, form, at, window`` for the rarest windows of each form."""
    exploded = posexplode(arrays_zip("windows", "sharing")).alias("at", "own")
    indexed_windows = forms.select(
        "templated", "form", array_min("sharing").alias("fewest"), exploded
    )
    return indexed_windows.filter("own.sharing = fewest").selectExpr(
        "templated", "form", "at", "own.windows AS window"
    )


def _candidate_windows(
    tokens: Tokens, widths: Sequence[int], bloom: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the windows that pass the Bloom filter, sorted by position."""
    candidates = [np.zeros((2, 0), np.int64)]
    for width in widths:
        starts, hashes = tokens.windows(width)
        hits = bloom.passing(hashes)
        candidates.append(np.stack([starts[hits], hashes[hits].view(np.int64)]))
    starts, hashes = np.concatenate(candidates, axis=1)
    return np.sort(starts), hashes[np.argsort(starts)]


def _candidate_passages(
    batches: Iterator[pa.RecordBatch],
    canonicaliser: Canonicaliser,
    sift: Callable,
    reach: int,
) -> Iterator[Columns]:
    """Yield a passage for each chunk of ``reach`` tokens in which ``sift`` finds candidate ``seeds``.

    A passage spans the start positions of those seeds, plus up to ``reach`` tokens of context on each side.
    """
    for batch in split_batches(batches):
        for templated, tokens in zip((False, True), canonicaliser.views(batch["text"])):
            starts, hashes = sift(tokens)
            if not len(starts):
                continue
            row_indices = tokens.row[starts]
            text_starts, text_ends = (
                np.searchsorted(tokens.row, row_indices, side)
                for side in ("left", "right")
            )
            seed_offsets = run_starts(starts - (starts - text_starts) % reach)
            seed_counts = np.diff(seed_offsets, append=len(starts))
            span_starts = np.maximum(starts - reach, text_starts)[seed_offsets]
            span_ends = np.minimum(starts + reach, text_ends)[
                seed_offsets + seed_counts - 1
            ]
            seeds = pa.StructArray.from_arrays(
                [hashes, starts - np.repeat(span_starts, seed_counts)],
                ["window", "place"],
            )
            seed_lists = pa.ListArray.from_arrays(
                np.append(seed_offsets, len(starts)).astype(np.int32), seeds
            )
            keys = batch.select(DOCUMENT_KEY).take(row_indices[seed_offsets]).columns
            yield [
                *keys,
                [templated] * len(seed_offsets),
                *_token_lists(tokens, span_starts, span_ends - span_starts),
                seed_lists,
            ]


def _score_candidates(batch: pa.RecordBatch, rule: LeakRule) -> Columns:
    def iter_passages(column: str) -> Iterator[Passage]:
        return (
            Passage(*(field.values.to_numpy().tolist() for field in row.values()))
            for row in batch[column]
        )

    candidates = zip(
        iter_passages("item"),
        batch["sharing"],
        iter_passages("text"),
        batch["ats"],
        batch["places"],
    )
    leaks = [
        find_best_leak(
            item,
            counts.as_py(),
            text,
            zip(item_starts.as_py(), text_starts.as_py()),
            rule,
        )
        or (None, None)
        for item, counts, text, item_starts, text_starts in candidates
    ]
    return [
        *batch.select([*DOCUMENT_KEY, "templated", "form", "template"]).columns,
        *zip(*leaks),
    ]


def _comparisons(
    docs: DataFrame, forms: DataFrame, canonicaliser: Canonicaliser, rule: LeakRule
) -> DataFrame:
    """Pair each ``text`` passage with each ``item`` whose seed it contains, keeping one seed per alignment offset."""
    width = size("kinds") - size("windows") + 1
    token_count = size("kinds")
    stats = forms.agg(
        zeroifnull(F.sum(token_count)),
        zeroifnull(F.max(token_count)),
        collect_set(width),
    )
    n_tokens, max_tokens, widths = stats.first()
    bloom = BloomFilter.of(
        _select_seeds(forms), col("window"), _FILTER_BITS_PER_WINDOW * n_tokens
    )
    prefilter = partial(_candidate_windows, widths=widths, bloom=bloom)
    extract_passages = partial(
        _candidate_passages,
        canonicaliser=canonicaliser,
        sift=prefilter,
        reach=2 * (max_tokens + rule.window),
    )
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    schema = f"doc_id long, text_hash long, {_TOKENS_SCHEMA}, seeds array<struct<window: long, place: long>>"
    passages = stage_with_row_id(map_batches(texts, extract_passages, schema))

    hits = join_lookup(
        passages.select("row_id", "templated", inline("seeds")),
        _select_seeds(forms),
        _SEED_JOIN_KEYS,
        "inner",
    )
    alignments = hits.groupBy("row_id", "form", expr("place - at")).agg(
        F.min(struct("at", "place")).alias("seed")
    )
    pairs = alignments.groupBy("row_id", "form").agg(
        collect_list("seed").alias("seeds")
    )
    tokens = struct("kinds", "values")
    with_texts = pairs.join(
        passages.select("row_id", *DOCUMENT_KEY, tokens.alias("text")).hint("merge"),
        "row_id",
    )
    items = forms.select(
        "form", "templated", "template", "sharing", tokens.alias("item")
    )
    candidates = join_lookup(repartition_evenly(with_texts), items, ["form"], "inner")
    return candidates.withColumns(
        {"ats": col("seeds.at"), "places": col("seeds.place")}
    ).drop("seeds")


def describe_items(benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE) -> DataFrame:
    """Return ``item_id, n_tokens, is_searched, template`` for each benchmark item.

    ``is_searched`` is false for items that are too short. Several items may share a ``template``.
    """
    verbatim_views = _build_item_views(
        benchmark, Canonicaliser(rule.words), rule
    ).filter(~col("templated"))
    return verbatim_views.selectExpr(
        "item_id",
        "size(kinds) AS n_tokens",
        "size(windows) > 0 AS is_searched",
        "template",
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id, text_hash, item_id, item_share, changed_slots`` for each item found in each document.

    ``benchmark`` has ``item_id, text``. The metrics come from the match with the highest coverage, with ties broken by
    the fewest changed slots. When items share a template, those that appear verbatim are reported, or otherwise the one
    with the smallest ID; use ``describe_items`` to find the rest. Logs the number of items too short to search for.
    """
    canonicaliser = Canonicaliser(rule.words)
    views = _build_item_views(benchmark, canonicaliser, rule)
    if n_short := views.filter("NOT templated AND size(windows) = 0").count():
        log.warning(
            "%d items have fewer than %d tokens and aren't searched for",
            n_short,
            rule.min_item_tokens,
        )

    candidates = _comparisons(
        docs, _build_searchable_forms(views, rule), canonicaliser, rule
    )
    schema = "doc_id long, text_hash long, templated boolean, form long, template long, share double, changed int"
    leaks = map_batches(
        candidates, partial(map, partial(_score_candidates, rule=rule)), schema
    ).dropna(subset="share")
    verbatim_coverage = F.max(when(~col("templated"), col("share"))).over(
        Window.partitionBy(*DOCUMENT_KEY, "template")
    )
    leaks = leaks.withColumn("copied", zeroifnull(verbatim_coverage)).filter(
        "NOT templated OR share > copied"
    )
    item_lookup = views.groupBy("form", when(~col("templated"), col("item_id"))).agg(
        F.min("item_id").alias("item_id")
    )
    item_leaks = join_lookup(
        stage(leaks), item_lookup.select("form", "item_id"), ["form"], "inner"
    )
    metrics = struct(
        col("share").alias("item_share"), col("changed").alias("changed_slots")
    )
    best_match = max_by(metrics, struct("share", -col("changed"))).alias("best")
    return (
        item_leaks.groupBy(*DOCUMENT_KEY, "item_id")
        .agg(best_match)
        .select(*DOCUMENT_KEY, "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, item_share, reparameterised`` for every input row.

    ``item_share`` is the largest fraction of any item found in the text, and ``reparameterised`` is true if an item
    appears with different slot values. Null and empty texts are clean, null and empty items match nothing, and long
    texts are searched in full. Duplicate rows get the same result and duplicate items count once. An item with a null
    ID still flags a document but is omitted from ``item_ids``. Other columns are ignored. An empty benchmark leaves all
    rows clean, and empty input produces no rows.
    """
    leaks_by_doc = find_leaks(docs, benchmark, rule).groupBy(*DOCUMENT_KEY)
    summary = leaks_by_doc.agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("item_share").alias("item_share"),
        F.max("changed_slots").alias("changed_slots"),
    )
    return join_lookup(
        docs.select(*document_key()), stage(summary), DOCUMENT_KEY, null_safe=True
    ).select(
        "doc_id",
        col("item_share").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("item_share").alias("item_share"),
        (zeroifnull("changed_slots") > 0).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, keeping all input columns."""
    return drop_documents(docs, find_leaks(docs, benchmark, rule))
