"""Detects secrets with regex rules, and keys of unknown formats with statistical randomness tests.

Passing the randomness tests isn't enough, since short identifiers such as ``setRetryInterval`` sometimes pass too.
Candidates are therefore compared with decoys: synthetic identifiers with the same alphabet and lengths. A candidate's
empirical p-value is the fraction of decoys that look at least as random, and the adaptive Benjamini-Hochberg procedure
sets a corpus-wide threshold for each stratum (encoding and length band). Short tokens, which are hard to distinguish
from identifiers, thus need stronger evidence.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from sparkwrangle.llm.batches import Columns, map_batches, map_texts
from sparkwrangle.llm.decoys import generate_decoys
from sparkwrangle.llm.documents import stage, text_or_empty
from sparkwrangle.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    randomness_p_values,
    to_symbols,
)
from sparkwrangle.llm.spans import Rule, find_rule_spans, sort_by_start, span
from sparkwrangle.operators.rows import repartition_evenly

RANDOM_KIND = "random"
# Minimum token length of each band.
LENGTH_BANDS = (20, 24, 32, 48, 64, 128, 256)
# Oversampling factor on the number of decoys a stratum needs to resolve its keys' p-values. Short tokens get extra.
_SPARE_DECOYS = 16
_DECOY_CHARS = 2**17
# Level 0 is the most random. A token at the last level fails the randomness tests at p < 0.001 and is never reported.
_LEVELS_PER_DECADE = 20
_FAILURE_LEVEL = 3 * _LEVELS_PER_DECADE
_N_STRATA = len(ENCODINGS) * len(LENGTH_BANDS)

_CANDIDATE = rf"[A-Za-z0-9+/_-]{{{LENGTH_BANDS[0]},}}"
# Match the parts of a candidate, split on all separators or only on those outside the base64 or base64url alphabet.
_PART_PATTERNS = [
    re.compile(rf"[A-Za-z0-9{extra_chars}]{{{LENGTH_BANDS[0]},}}")
    for extra_chars in ("", "+/", "_-")
]
_WORDS_BEFORE = r"[+/_-]*(?:[a-z]{3,}[+/_-]+)+"
_WORDS_AFTER = r"(?:[+/_-]+[a-z]{3,})+[+/_-]*"
_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
RULES = (
    Rule(
        "assign",
        _ASSIGNMENT,
        lambda value: F.length(regexp_extract(value, _ASSIGNMENT, 1)) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}+", clue="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}+"),
)

_CANDIDATES_SCHEMA = """candidates array<struct<
    start: int, end: int, encoding: string, p_random: double, token_hash: binary, stratum: int, level: int>>"""


def _significance_levels(p_values: np.ndarray) -> np.ndarray:
    return np.minimum(-_LEVELS_PER_DECADE * np.log10(p_values), _FAILURE_LEVEL).astype(
        int
    )


def _long_parts(run: str) -> list[tuple[int, int]]:
    """Return the spans of a run's long parts, skipping those that only add lower-case words around a core part.

    A core part has no lower-case word at either end.
    """
    parts = {
        match.span(): match[0]
        for pattern in _PART_PATTERNS
        for match in pattern.finditer(run)
    }
    core_spans = {
        bounds
        for bounds, part in parts.items()
        if not any(re.match(_WORDS_BEFORE, text) for text in (part, part[::-1]))
    }
    masked = list(run)
    for start, end in core_spans:
        masked[start:end] = "#" * (end - start)
    affix_pattern = re.compile(f"(?:{_WORDS_BEFORE})?#+(?:{_WORDS_AFTER})?")
    return sorted(
        bounds
        for bounds in parts
        if bounds in core_spans
        or not affix_pattern.fullmatch("".join(masked[slice(*bounds)]))
    )


def _candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of candidate tokens. A match with separators, such as a URL path, yields all its long parts."""
    for match in re.finditer(_CANDIDATE, text):
        if match[0].isalnum():
            yield match.span()
        else:
            yield from (
                (match.start() + start, match.start() + end)
                for start, end in _long_parts(match[0])
            )


def _score_tokens(tokens: Iterable[str]) -> dict[str, tuple]:
    """Run the randomness tests on the tokens, batched by encoding and length."""
    groups, results = defaultdict(list), {}
    for token in tokens:
        groups[infer_encoding(token), len(token)].append(token)
    for (encoding, length), group in groups.items():
        stratum = (
            list(ENCODINGS).index(encoding) * len(LENGTH_BANDS)
            + bisect_right(LENGTH_BANDS, length)
            - 1
        )
        p_values = randomness_p_values(
            to_symbols("".join(group), encoding).reshape(-1, length), encoding
        )
        for token, p_value, level in zip(
            group, p_values.tolist(), _significance_levels(p_values).tolist()
        ):
            results[token] = (
                encoding,
                p_value,
                xxhash.xxh3_128_digest(token.encode()),
                stratum,
                level,
            )
    return results


def _score_texts(texts: pa.Array) -> Columns:
    decoded = (text.decode(errors="replace") for text in texts.to_pylist())
    candidates_per_text = [
        [(start, end, text[start:end]) for start, end in _candidate_spans(text)]
        for text in decoded
    ]
    results = _score_tokens(
        {token for candidates in candidates_per_text for _, _, token in candidates}
    )
    return [
        [
            [(start, end, *results[token]) for start, end, token in candidates]
            for candidates in candidates_per_text
        ]
    ]


def benjamini_hochberg_threshold(
    token_counts: np.ndarray, decoy_counts: np.ndarray, false_discovery_rate: float
) -> int:
    """Compute the Benjamini-Hochberg threshold from per-level token and decoy counts, or -1 if no level passes."""
    p_values = (np.cumsum(decoy_counts) + 1) / (decoy_counts.sum() + 1)
    passing_levels = np.flatnonzero(
        (
            p_values * token_counts.sum()
            <= false_discovery_rate * np.cumsum(token_counts)
        )[:_FAILURE_LEVEL]
    )
    return int(passing_levels[-1]) if len(passing_levels) else -1


def _estimate_non_key_fraction(
    token_counts: np.ndarray, decoy_counts: np.ndarray
) -> float:
    """Estimate the fraction of non-key tokens from those no more random than the median decoy (Storey et al., 2004)."""
    if not token_counts.any() or not decoy_counts.any():
        return 1.0
    in_tail = 2 * np.cumsum(decoy_counts) > decoy_counts.sum()
    return min(
        (1 + token_counts[in_tail].sum())
        / token_counts.sum()
        / (decoy_counts[in_tail].sum() / decoy_counts.sum()),
        1.0,
    )


def _score_decoys(batch: pa.RecordBatch) -> Columns:
    """Generate decoys for each ``stratum, length, count, share`` row and count them by stratum and level."""
    counts = np.zeros((_N_STRATA, _FAILURE_LEVEL + 1), np.int64)
    for stratum, length, count, chunk_offset in zip(*batch.to_pydict().values()):
        encoding = list(ENCODINGS)[stratum // len(LENGTH_BANDS)]
        decoys = generate_decoys(
            encoding, length, count, [stratum, length, chunk_offset]
        )
        counts[stratum] += np.bincount(
            _significance_levels(randomness_p_values(decoys, encoding)),
            minlength=_FAILURE_LEVEL + 1,
        )
    return [*np.nonzero(counts), counts[counts > 0]]


def _collect_histograms(level_counts: DataFrame) -> np.ndarray:
    histograms = np.zeros((_N_STRATA, _FAILURE_LEVEL + 1))
    for stratum, level, count in (
        level_counts.groupBy("stratum", "level").agg(F.sum("count")).collect()
    ):
        histograms[stratum, level] = count
    return histograms


def _compute_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> list[int]:
    """Compute the highest accepted level for each stratum.

    Tokens are deduplicated, and only fixed-size histograms are collected to the driver. The rarer random tokens are in
    a stratum, the smaller the p-values they need, so the more decoys are generated for it.
    """
    length = (col("end") - col("start")).alias("length")
    distinct_tokens = candidates.select(
        "token_hash", "stratum", "level", length
    ).distinct()
    level_counts = stage(distinct_tokens.groupBy("stratum", "level", "length").count())
    token_counts = _collect_histograms(level_counts)
    # 90% of keys, but few identifiers, fall in the first decade of levels. A single key gets twice the decoys it needs.
    n_keys = np.maximum(
        token_counts[:, :_LEVELS_PER_DECADE].sum(axis=1), _SPARE_DECOYS / 2
    )
    decoy_ratio = get(lit(_SPARE_DECOYS / false_discovery_rate / n_keys), "stratum")
    min_decoy_ratio = get(
        lit(_DECOY_CHARS / np.maximum(token_counts.sum(axis=1), 1)), "stratum"
    ) / col("length")

    has_passing_tokens = col("stratum").isin(
        np.flatnonzero(token_counts[:, :_FAILURE_LEVEL].any(axis=1)).tolist()
    )
    rounding_jitter = xxhash64("stratum", "length") / 2.0**64 + 0.5
    total = floor(
        F.sum("count") * greatest(decoy_ratio, min_decoy_ratio) + rounding_jitter
    ).alias("total")
    decoy_totals = (
        level_counts.filter(has_passing_tokens)
        .groupBy("stratum", "length")
        .agg(total)
        .filter("total > 0")
    )
    chunk_size = ceil(_DECOY_CHARS / col("length"))
    chunk_offsets = decoy_totals.withColumn(
        "share", explode(sequence(lit(0), col("total") - 1, chunk_size))
    )
    chunks = repartition_evenly(
        chunk_offsets.withColumn(
            "total", least(chunk_size, col("total") - col("share"))
        )
    )
    decoy_counts = _collect_histograms(
        map_batches(
            chunks, partial(map, _score_decoys), "stratum int, level int, count long"
        )
    )
    strata = zip(token_counts, decoy_counts)
    return [
        benjamini_hochberg_threshold(
            *stratum, false_discovery_rate / _estimate_non_key_fraction(*stratum)
        )
        for stratum in strata
    ]


def find_secrets(docs: DataFrame, *, false_discovery_rate: float = 0.01) -> DataFrame:
    """Scan for secrets and return ``doc_id, rule_spans, random_tokens, spans`` for every row.

    ``rule_spans`` holds the assignments, access keys and long hexadecimal strings matched by ``RULES``.
    ``random_tokens`` holds ``start, end, encoding, p_random`` for the tokens that look random, of which about
    ``false_discovery_rate`` are expected to be ordinary identifiers. ``spans`` combines both, sorted by start, with
    kind ``random`` for the latter. The two kinds may overlap, as may tokens within a path, since a separator there may
    be part of a key. Secret values are never stored in the output or in intermediate tables.

    Null and empty texts have no spans, and long texts and tokens are tested in full. Duplicate texts and rows get the
    same spans and don't affect the thresholds. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must lie between 0 and 1")
    text = text_or_empty()
    candidate_text = when(text.rlike(_CANDIDATE), text).otherwise("")
    with_rule_spans = docs.select(
        "doc_id",
        find_rule_spans(text, RULES).alias("rule_spans"),
        candidate_text.alias("text"),
    )
    scored = stage(map_texts(with_rule_spans, _score_texts, _CANDIDATES_SCHEMA))
    thresholds = lit(
        _compute_thresholds(scored.select(inline("candidates")), false_discovery_rate)
    )

    def to_output_struct(token: Column) -> Column:
        return struct(
            *(
                token[name].alias(name)
                for name in ("start", "end", "encoding", "p_random")
            )
        )

    random_tokens = F.filter(
        "candidates", lambda token: token["level"] <= get(thresholds, token["stratum"])
    )
    random_spans = transform(
        random_tokens, lambda token: span(RANDOM_KIND, token["start"], token["end"])
    )
    return scored.select(
        "doc_id",
        "rule_spans",
        transform(random_tokens, to_output_struct).alias("random_tokens"),
        sort_by_start(concat("rule_spans", random_spans)).alias("spans"),
    )
