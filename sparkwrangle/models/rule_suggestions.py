"""Suggest tagging rules for untagged texts, based on the texts that the rules already match.

A *term* is a unigram or bigram. Suggestions use two signals. *Spelling*: a rare term within one typo of a term that is
frequent in tagged texts is corrected to that term, and the rules are reapplied to the corrected text.
*Context*: a term that almost always co-occurs with a rule, such as the name of a housing project, is enough to
suggest that rule. Both signals count distinct texts, so a bot repeating the same text does not skew the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    trim,
    when,
)

from sparkwrangle.functions.columns import named
from sparkwrangle.operators.joins import join_lookup
from sparkwrangle.operators.rows import with_column_no_pushdown
from sparkwrangle.operators.tagging import (
    Rule,
    first_matching_rule,
    matching_rules,
    text_counts,
)
from sparkwrangle.session import run_concurrently
from sparkwrangle.storage import materialize

# Shorter terms are within one edit of too many others, and longer strings are not real words.
CORRECTABLE_LENGTHS = (4, 40)
MIN_FREQUENCY_RATIO = 2
MIN_CUE_CONFIDENCE = 0.8


def _extract_terms(text: Column) -> Column:
    unigrams = regexp_extract_all(text, lit("[^ ]+"), 0)
    bigrams = regexp_extract_all(text, lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"), 1)
    return array_union(unigrams, bigrams)


def _deletion_variants(term: Column) -> Column:
    """Return the term and all its single-character deletions. Terms one edit apart share at least one variant."""

    def delete_char_at(position: Column) -> Column:
        return concat(substr(term, lit(1), position - 1), substr(term, position + 1))

    return array_distinct(transform(sequence(lit(1), length(term) + 1), delete_char_at))


def _sorted_characters(term: Column) -> Column:
    return sort_array(regexp_extract_all(term, lit("[^ ]"), 0))


def _find_typo_corrections(occurrences: DataFrame) -> DataFrame:
    """Return ``term, known, sureness`` (typo, correction, confidence) for likely typos, without pairwise comparison."""
    vocabulary = (
        occurrences.filter(length("term").between(*CORRECTABLE_LENGTHS))
        .groupBy("term")
        .agg(count("*").alias("n_texts"), count_if(size("hits") > 0).alias("n_tagged"))
    )
    # Window partitions are bounded: a deletion variant is shared by at most one term per character and position.
    best_candidate = F.max(struct("n_tagged", "term")).over(
        Window.partitionBy("spelling")
    )
    # In a bigram, a different letter often forms another valid word, so only misplaced letters and spaces are typos.
    term = col("term")
    correction = col("neighbour.term")
    is_plausible = ~concat(term, correction).contains(" ") | (
        _sorted_characters(term) == _sorted_characters(correction)
    )
    return (
        vocabulary.withColumn("spelling", explode(_deletion_variants(col("term"))))
        .withColumn("neighbour", best_candidate)
        .filter(
            (col("neighbour.n_tagged") >= MIN_FREQUENCY_RATIO * col("n_texts"))
            & is_plausible
        )
        .groupBy("term", "n_texts")
        .agg(F.max("neighbour").alias("best"))
        .select(
            "term",
            col("best.term").alias("known"),
            (col("best.n_tagged") / (col("best.n_tagged") + col("n_texts"))).alias(
                "sureness"
            ),
        )
    )


def _find_rule_cues(occurrences: DataFrame) -> DataFrame:
    """Return predictive terms (``known``), each with the rule matching the largest fraction of its texts (``cue``)."""
    # Append a null rule ID to get each term's total text count from the same aggregation.
    hits_with_total = array_append("hits", lit(None).cast("bigint"))
    counts = (
        occurrences.select("term", explode(hits_with_total).alias("rule_id"))
        .groupBy("term", "rule_id")
        .count()
    )
    confidence = col("count") / (F.max("count").over(Window.partitionBy("term")) + 1)
    return (
        counts.withColumn("confidence", confidence)
        .filter(col("rule_id").isNotNull() & (col("confidence") >= MIN_CUE_CONFIDENCE))
        .groupBy(col("term").alias("known"))
        .agg(F.max(struct("confidence", "rule_id", "term")).alias("cue"))
    )


def _apply_corrections(text: Column, corrections: Column) -> Column:
    """Apply typo corrections to a text, longest term first, matching whole words only."""

    def pad_with_spaces(value: Column) -> Column:
        return concat(lit(" "), value, lit(" "))

    def apply_correction(acc: Column, correction: Column) -> Column:
        return replace(
            acc,
            pad_with_spaces(correction["term"]),
            pad_with_spaces(correction["known"]),
        )

    return trim(
        aggregate(
            sort_array(corrections, asc=False), pad_with_spaces(text), apply_correction
        )
    )


def suggest_rules(df: DataFrame, column: str, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per untagged text for which a rule can be suggested.

    The output has the text plus ``n_rows, rule_id, evidence, read_as, confidence``. When ``evidence`` is ``spelling``,
    ``read_as`` is the lowercased, corrected text the rule matches; for ``context``, it is the term predicting the rule.
    """
    texts = materialize(
        text_counts(df, column).withColumns(
            {
                "text_id": monotonically_increasing_id(),
                "hits": matching_rules(named(column), rules),
                "plain": regexp_replace(lower(named(column)), r"[\s\p{Z}]+", " "),
            }
        )
    )
    occurrences = texts.select(
        "text_id", "hits", explode(_extract_terms(col("plain"))).alias("term")
    )
    corrections, cues = run_concurrently(
        df.sparkSession,
        lambda: materialize(_find_typo_corrections(occurrences)),
        lambda: materialize(_find_rule_cues(occurrences)),
    )

    is_untagged = size("hits") == 0
    terms = join_lookup(occurrences.filter(is_untagged), corrections, ["term"])
    correction = when(isnotnull("sureness"), struct(length("term"), "term", "known"))
    evidence = (
        join_lookup(
            terms.withColumn("known", coalesce("known", "term")), cues, ["known"]
        )
        .groupBy("text_id")
        .agg(
            collect_list(correction).alias("slips"),
            F.min("sureness").alias("sureness"),
            F.max("cue").alias("cue"),
        )
    )
    candidates = texts.filter(is_untagged).join(evidence, "text_id")
    candidates = candidates.withColumn(
        "corrected", _apply_corrections(col("plain"), col("slips"))
    )
    candidates = with_column_no_pushdown(
        candidates, "matched", first_matching_rule(col("corrected"), rules)
    )
    is_spelling_match = isnotnull("matched")
    return candidates.filter(is_spelling_match | isnotnull("cue")).select(
        named(column),
        "n_rows",
        coalesce("matched", "cue.rule_id").alias("rule_id"),
        when(is_spelling_match, "spelling").otherwise("context").alias("evidence"),
        when(is_spelling_match, col("corrected"))
        .otherwise(col("cue.term"))
        .alias("read_as"),
        when(is_spelling_match, coalesce("sureness", lit(1.0)))
        .otherwise(col("cue.confidence"))
        .alias("confidence"),
    )
