"""Jobs that tag search phrases and campaign labels using prioritised regex rules and audit rule coverage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sparkwrangle import operators as ops
from sparkwrangle.operators.tagging import first_matching_rule, text_counts
from sparkwrangle.plans.outputs import resolve_output_folder
from sparkwrangle.sinks.tables import publish
from sparkwrangle.sources.tables import read_table
from sparkwrangle.storage import materialize

log = logging.getLogger(__name__)

# The table and column to which each rule set applies.
RULE_TARGETS = {
    "campaign": ("ad_stats", "campaign"),
    "phrase": ("site_visits", "search_phrase"),
}


def first_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each visit's search phrase, first matching rule and matched text as ``tagged_phrases``."""
    rules = ops.load_rules(read_table(spark, data_dir, "tag_rules"), "phrase")
    phrases = read_table(spark, data_dir, "site_visits").select(
        "visit_id", "search_phrase"
    )
    metrics = Observation()
    output_path = resolve_output_folder(spark, out_dir, "first_match")
    tagged = publish(
        ops.first_match(phrases, "search_phrase", rules, counts=metrics),
        f"{output_path}/tagged_phrases",
    )
    log.info("tagged %(rows)d rows, %(unmatched)d of them without a match", metrics.get)
    return tagged


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's match count, first-match count and the earlier rule that most often shadows it."""
    rules = read_table(spark, data_dir, "tag_rules")
    coverage = ops.union_fill(
        [
            ops.rule_coverage(
                read_table(spark, data_dir, table),
                column,
                ops.load_rules(rules, rule_set),
            )
            for rule_set, (table, column) in RULE_TARGETS.items()
        ]
    )
    return (
        rules.select("rule_id", "rule_set")
        .join(coverage, "rule_id", "left")
        .fillna({"n_matched": 0, "n_won": 0})
    )


def approx_frequent_untagged_phrases(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return phrases that account for at least ``min_share`` of untagged rows, as candidates for new rules.

    Phrases must be counted before regex matching anyway, so the counts are exact and no sketch is needed.
    """
    rules = ops.load_rules(read_table(spark, data_dir, "tag_rules"), "phrase")
    phrase = col("search_phrase")
    phrase_counts = text_counts(
        read_table(spark, data_dir, "site_visits").filter(phrase != ""), "search_phrase"
    )
    # Filter on the count rather than the phrase so Spark cannot push the regex predicate below the aggregation.
    untagged_count = when(first_matching_rule(phrase, rules).isNull(), col("n_rows"))
    untagged = materialize(phrase_counts.filter(untagged_count.isNotNull()))
    untagged_with_total = untagged.withColumn(
        "n_untagged", untagged.agg(F.sum("n_rows")).scalar()
    )
    return untagged_with_total.filter(col("n_rows") / col("n_untagged") >= min_share)
