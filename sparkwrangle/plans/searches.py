"""Site search log analysis that uses a visitor's retyped query to infer the intent of the original query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    col,
    concat,
    desc,
    explode,
    get,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from sparkwrangle import models
from sparkwrangle import operators as ops
from sparkwrangle.operators.rows import with_column_no_pushdown
from sparkwrangle.operators.tagging import first_matching_rule, text_counts
from sparkwrangle.sources.tables import read_table
from sparkwrangle.storage import materialize

_SEARCH_ATTEMPTS = ("typed", "retyped")
# Matched tokens contain no regex metacharacters, so they need no escaping.
_KEYWORD_PART = "[a-zа-яё0-9]+"


def _words(phrase_col: str) -> Column:
    return regexp_extract_all(lower(phrase_col), lit(r"[^\s\p{Z}]+"), 0)


def _strip_common_prefix_and_reverse(attempts: Column) -> Column:
    """Strip the common prefix from two word arrays and reverse them. Apply twice to trim both ends."""
    matches = zip_with(
        *(attempts[name] for name in _SEARCH_ATTEMPTS),
        lambda typed, retyped: typed.eqNullSafe(retyped),
    )
    first_mismatch = array_position(array_append(matches, False), False).cast("int")
    suffixes = (
        reverse(F.slice(attempts[name], first_mismatch, size(attempts[name]))).alias(
            name
        )
        for name in _SEARCH_ATTEMPTS
    )
    return struct(*suffixes)


def search_rewrites(
    spark: SparkSession, data_dir: str, min_searches: int = 3
) -> DataFrame:
    """Find common query rewrites, such as corrections for typos, slang or the wrong keyboard layout.

    A rewrite is the span that differs between the original and retyped queries. It is included if it occurs at least
    ``min_searches`` times and accounts for more than half of all rewrites of the same words.
    """
    pairs = (
        read_table(spark, data_dir, "site_searches")
        .groupBy("typed_phrase", "retyped_phrase")
        .count()
        .dropna()
    )
    pairs = with_column_no_pushdown(
        pairs,
        "tries",
        struct(*(_words(f"{name}_phrase").alias(name) for name in _SEARCH_ATTEMPTS)),
    )
    for _ in range(2):
        pairs = with_column_no_pushdown(
            pairs, "tries", _strip_common_prefix_and_reverse(col("tries"))
        )
    changed_spans = pairs.select(
        *(array_join(col("tries")[name], " ").alias(name) for name in _SEARCH_ATTEMPTS),
        "count",
    )
    rewrites = (
        changed_spans.filter("typed != '' AND retyped != ''")
        .groupBy(*_SEARCH_ATTEMPTS)
        .agg(F.sum("count").alias("count"))
    )
    top_rewrites = rewrites.groupBy("typed").agg(
        max_by("retyped", "count").alias("retyped"),
        F.max("count").alias("n_searches"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    return top_rewrites.filter(
        (col("n_searches") >= min_searches) & (col("share") > 0.5)
    )


def top_keywords(searches: DataFrame, n_keywords: int) -> list[str]:
    """Return the top bigrams ranked by the number of retyped queries containing them, breaking ties alphabetically."""
    words = regexp_extract_all(lower("retyped_phrase"), lit(_KEYWORD_PART), 0)
    phrases = with_column_no_pushdown(
        text_counts(searches, "retyped_phrase"), "words", words
    )
    bigrams = transform(
        "words", lambda word, index: concat(word, lit(" "), get("words", index + 1))
    )
    keywords = phrases.select(
        explode(array_distinct(array_compact(bigrams))).alias("keyword"), "n_rows"
    )
    keyword_counts = keywords.groupBy("keyword").agg(F.sum("n_rows").alias("n_rows"))
    return [
        row["keyword"]
        for row in keyword_counts.orderBy(desc("n_rows"), "keyword").take(n_keywords)
    ]


def search_keyword_tags(
    spark: SparkSession, data_dir: str, n_keywords: int = 1_000
) -> DataFrame:
    """Tag each search with its highest-ranked matching keyword, ignoring case and spacing between words.

    The keywords are the ``n_keywords`` most frequent bigrams in retyped queries, similar to a keyword bid list.
    A rule set this large is indexed, so each search is only tested against the few patterns whose words it contains.
    """
    searches = read_table(spark, data_dir, "site_searches")
    keywords = top_keywords(searches, n_keywords)
    rules = ops.rules_from_patterns(
        ["(?iu)" + keyword.replace(" ", r"\p{Z}*") for keyword in keywords]
    )
    tagged = ops.first_match(
        searches.select("search_id", "typed_phrase"), "typed_phrase", rules
    )
    keyword = get(split(lit(",".join(keywords)), ","), col("rule_id").cast("int") - 1)
    return tagged.withColumn("keyword", keyword).withColumnRenamed(
        "rule_id", "keyword_rank"
    )


def suggested_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the rule suggested for an untagged search is the one that tags its retyped query.

    Suggestions are learned from original queries only. Returns one row per ``evidence`` type, with null ``evidence``
    for searches without a suggestion. Some visitors change topic, so even perfect suggestions cannot score 100%.
    """
    searches = read_table(spark, data_dir, "site_searches")
    rules = ops.load_rules(read_table(spark, data_dir, "tag_rules"), "phrase")
    suggestions = models.suggest_rules(searches, "typed_phrase", rules).select(
        "typed_phrase", "rule_id", "evidence"
    )
    expected_rule = when(
        first_matching_rule(col("typed_phrase"), rules).isNull(),
        first_matching_rule(col("retyped_phrase"), rules),
    )
    pairs = with_column_no_pushdown(
        searches.groupBy("typed_phrase", "retyped_phrase").count(),
        "meant",
        expected_rule,
    )
    eval_pairs = ops.join_lookup(
        pairs.filter(col("meant").isNotNull()),
        materialize(suggestions),
        ["typed_phrase"],
    )
    n_correct = F.sum(when(col("rule_id") == col("meant"), col("count")).otherwise(0))
    return eval_pairs.groupBy("evidence").agg(
        F.sum("count").alias("n_searches"), n_correct.alias("n_agreeing")
    )
