"""Detects personal data (PII) with rules, then bootstraps from their matches (Brin, 1998; Agichtein, 2000).

Every identifier-like token is an instance, and the surrounding words are its context patterns. Instances matched by a
rule are the seeds. Trust scores propagate iteratively over the bipartite pattern-instance graph: a pattern gets the
mean trust of its distinct instances, and an instance the maximum trust of its patterns. For example, once "call me on"
is seen before international numbers, it detects a local number that no rule matches. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from sparkwrangle.functions.columns import evaluate_once
from sparkwrangle.functions.numbers import total
from sparkwrangle.llm.documents import stage, stage_with_row_id, text_or_empty
from sparkwrangle.llm.spans import (
    Rule,
    find_rule_spans,
    sort_by_start,
    find_matches,
    span,
)
from sparkwrangle.operators.joins import join_lookup

LEARNT_KIND = "identifier"
MIN_IDENTIFIER_CHARS = 5
# Pseudocount of untrusted instances added to every pattern, so a few chance matches can't produce a high score.
TRUST_SMOOTHING = 3


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = substring(digits, -position, lit(1)).cast("int") * (
                2 - position % 2
            )
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return evaluate_once(_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds don't affect what matches. They keep runtime linear and stack depth
# constant on very long character runs.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, clue="+"),
)

_TOKEN = r"[\p{L}0-9@_.%+/-]"
# Matches digit groups with separators such as spaces or brackets, or one token containing a digit, @ or underscore.
_IDENTIFIER = (
    rf"(?<!{_TOKEN})(?:[+(]?[0-9]++(?:[\x20()./-]{{1,2}}[0-9]++(?![\p{{L}}@_]))++"
    rf"|[\p{{L}}.%+/-]*+[0-9@_]{_TOKEN}*+)"
)


def _context_patterns(match: Column) -> Column:
    """Build context patterns from the previous word, the previous two, the next two, and one word on each side.

    The nearest words are used regardless of their distance from the match.
    """

    def tokenise(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)

    def first_two_words(text: Column) -> Column:
        return regexp_extract(text, r"\p{L}++(?:\P{L}++\p{L}++)?", 0)

    def build_patterns(before: Column, after: Column) -> Column:
        slot, space = lit("_"), lit(" ")
        left = concat(get(before, 0), space, slot)
        right = concat(space, get(after, 0))
        left_bigram = concat(get(before, 1), space, left)
        right_bigram = concat(slot, right, space, get(after, 1))
        return F.filter(
            array(left, left_bigram, right_bigram, concat(left, right)),
            lambda x: x.isNotNull(),
        )

    return evaluate_once(
        reverse(tokenise(reverse(first_two_words(reverse(match["before"]))))),
        lambda before: evaluate_once(
            tokenise(first_two_words(match["after"])),
            lambda after: build_patterns(before, after),
        ),
    )


def _extract_mentions(text: Column) -> Column:
    """Extract candidate identifiers as ``array<struct<start, instance, patterns>>``."""

    def to_mention(match: Column) -> Column:
        instance = rtrim(match["value"], lit(".%+/-"))
        return struct(
            match["start"].alias("start"),
            instance.alias("instance"),
            _context_patterns(match).alias("patterns"),
        )

    mentions = transform(find_matches(text, _IDENTIFIER), to_mention)
    return F.filter(
        mentions, lambda mention: length(mention["instance"]) >= MIN_IDENTIFIER_CHARS
    )


def _seed_kind(instance: Column) -> Column:
    """Return the kind of the rule with the longest match, since a phone number may also match the card rule."""
    matches = [
        struct(
            rule.longest_match(instance).alias("length"), lit(rule.kind).alias("kind")
        )
        for rule in RULES
    ]
    return evaluate_once(
        greatest(*matches),
        lambda longest: when(longest["length"].isNotNull(), longest["kind"]),
    )


def _most_trusted_per_key(scored: DataFrame, key: str) -> DataFrame:
    return (
        scored.groupBy(key)
        .agg(F.max(struct("trust", "kind")).alias("best"))
        .select(key, "best.*")
    )


def _trusted_patterns(
    edges: DataFrame, instances: DataFrame, min_trust: float
) -> DataFrame:
    """Return ``pattern, trust, kind`` for patterns whose best-supported kind scores at least ``min_trust``."""
    grouped = join_lookup(edges, instances, ["instance"]).groupBy("pattern", "kind")
    # Sum as decimals so that the result doesn't depend on row order.
    kind_stats = grouped.agg(
        total(col("trust").cast("decimal(10,9)")).alias("support"),
        count("*").alias("n"),
    )
    top_kinds = kind_stats.groupBy("pattern").agg(
        F.max(struct("support", "kind")).alias("best"), F.sum("n").alias("n")
    )
    trust = col("best.support").cast("double") / (col("n") + TRUST_SMOOTHING)
    return top_kinds.select("pattern", trust.alias("trust"), "best.kind").filter(
        col("trust") >= min_trust
    )


def _discover_instances(
    mentions: DataFrame, iterations: int, min_trust: float
) -> DataFrame:
    """Return ``instance, trust, kind`` for the non-seed instances matched by trusted patterns."""
    edges = stage(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    kind = _seed_kind(col("instance")).alias("kind")
    candidates = stage(
        edges.select("instance")
        .distinct()
        .select("instance", lit(1.0).alias("trust"), kind)
    )
    seeds = instances = candidates.filter(col("kind").isNotNull())
    total_trust = seeds.count()
    for _ in range(iterations):
        patterns = stage(_trusted_patterns(edges, instances, min_trust))
        matched = join_lookup(edges, patterns, ["pattern"], "inner").drop("pattern")
        instances = stage(_most_trusted_per_key(matched.unionByName(seeds), "instance"))
        # Trust scores never decrease, so an unchanged sum means that they have all converged.
        prev_total = total_trust
        total_trust = instances.agg(total(col("trust").cast("decimal(10,9)"))).first()[
            0
        ]
        if total_trust == prev_total:
            break
    return instances.filter(col("trust") < 1)


def find_personal_data(
    docs: DataFrame, *, iterations: int = 3, min_trust: float = 0.6
) -> DataFrame:
    """Detect personal data and return ``doc_id, rule_spans, discovered, spans`` for every row.

    ``rule_spans`` contains the email addresses, IP addresses, card numbers and phone numbers matched by ``RULES``.
    ``discovered`` contains ``start, end, resembles, trust`` for every mention of an identifier learnt from context
    within ``iterations`` bootstrapping rounds. ``spans`` combines both, sorted by start offset, with learnt spans
    labelled ``identifier``.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate texts and rows get the same spans
    and don't affect trust scores. Ties between kinds resolve to the last alphabetically. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < min_trust < 1:
        raise ValueError("min_trust must lie between 0 and 1")
    # Prefilter: every rule and identifier requires one of these characters, and most prose has none.
    prefiltered = docs.select(
        "doc_id",
        when(text_or_empty().rlike("[0-9@_]"), text_or_empty())
        .otherwise("")
        .alias("text"),
    )
    text = col("text")
    extracted = stage_with_row_id(
        prefiltered.select(
            "doc_id",
            find_rule_spans(text, RULES).alias("rule_spans"),
            _extract_mentions(text).alias("mentions"),
        )
    )
    mentions = extracted.select("row_id", inline("mentions"))
    learnt_mentions = join_lookup(
        mentions.drop("patterns"),
        _discover_instances(mentions, iterations, min_trust),
        ["instance"],
        "inner",
    )
    end = col("start") + length("instance")
    mention_struct = struct(
        "start", end.alias("end"), col("kind").alias("resembles"), "trust"
    )
    learnt_by_row = learnt_mentions.groupBy("row_id").agg(
        sort_array(collect_list(mention_struct)).alias("discovered")
    )

    discovered = coalesce("discovered", array())
    learnt_spans = transform(
        discovered, lambda mention: span(LEARNT_KIND, mention["start"], mention["end"])
    )
    return extracted.join(learnt_by_row.hint("merge"), "row_id", "left").select(
        "doc_id",
        "rule_spans",
        discovered.alias("discovered"),
        sort_by_start(concat("rule_spans", learnt_spans)).alias("spans"),
    )
