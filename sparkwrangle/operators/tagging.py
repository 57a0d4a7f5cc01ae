"""Tag text using prioritized rule sets of Java regexes.

A rule set of any size compiles to one expression, split into blocks in priority order. Each pattern is therefore
compiled once per task, matching short-circuits on the first match, and no join with the rules is needed.

Large rule sets also get a trigram index. Most patterns require a literal substring, whose rarest trigram serves as the
rule's index key. The trigrams of each input are looked up in a hash set of all keys, blocks and groups of rules with no
matching key are skipped, and a pattern runs only if the input contains the full literal. The index is purely an
optimization and doesn't affect results.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    call_function,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    try_reflect,
    when,
)

from sparkwrangle.functions.casts import to_text
from sparkwrangle.functions.columns import evaluate_once, named
from sparkwrangle.functions.required_literals import fold_case, required_literals

log = logging.getLogger(__name__)

# With fewer rules, evaluating them directly is faster than an index lookup.
MIN_INDEXED_RULES = 50
_RULES_PER_BLOCK = 500
_RULES_PER_GROUP = 25
_KEY_CHARS = 3
_MATCH_CONDITION = "t.text RLIKE {regex}"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    regex: str


def rules_from_patterns(patterns: Sequence[str]) -> list[Rule]:
    return [
        Rule(position, pattern) for position, pattern in enumerate(patterns, start=1)
    ]


def load_rules(table: DataFrame, rule_set: str) -> list[Rule]:
    """Load one rule set from a table of ``rule_id, rule_set, priority, regex``, sorted by priority, then id.

    Invalid patterns are logged and skipped. A rule set is configuration, so it is collected and inlined in the plan.
    """
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), col("regex"))
    selected_rules = table.filter(col("rule_set") == rule_set).withColumn(
        "is_valid", compiled.isNotNull()
    )
    rows = sorted(
        selected_rules.collect(), key=lambda row: (row["priority"], row["rule_id"])
    )
    if invalid_ids := [row["rule_id"] for row in rows if not row["is_valid"]]:
        log.warning("skipping rules with invalid patterns: %s", invalid_ids)
    return [Rule(row["rule_id"], row["regex"]) for row in rows if row["is_valid"]]


def _sql_string_literal(text: str) -> str:
    """Render a SQL string literal, hex-encoded if it contains a single quote, backslash or dollar sign.

    Plain literals are much faster to plan, but how backslashes and dollar signs are parsed depends on session config.
    """
    return (
        f"CAST(X'{text.encode().hex()}' AS STRING)"
        if set(text) & set("'\\$")
        else f"'{text}'"
    )


def _chunk_rules(rules: Sequence[Rule], size: int) -> list[Sequence[Rule]]:
    return [rules[start : start + size] for start in range(0, len(rules), size)]


def _trigrams(literal: str) -> list[str]:
    return [
        literal[start : start + _KEY_CHARS]
        for start in range(len(literal) - _KEY_CHARS + 1)
    ]


class _RuleIndex:
    """Trigram index that prefilters rules with SQL predicates over the struct ``t`` returned by ``probe``."""

    def __init__(self, rules: Sequence[Rule]):
        required = (
            {rule: required_literals(rule.regex) for rule in rules}
            if len(rules) >= MIN_INDEXED_RULES
            else {}
        )
        self._literals = {
            rule: sorted(rule_literals)
            for rule, rule_literals in required.items()
            if all(map(_trigrams, rule_literals))
        }
        literals = {
            literal
            for rule_literals in self._literals.values()
            for literal in rule_literals
        }
        trigram_counts = Counter(
            trigram for literal in literals for trigram in _trigrams(literal)
        )
        self._keys = {
            literal: min(_trigrams(literal), key=trigram_counts.get)
            for literal in literals
        }

    def _is_key(self, literals: Iterable[str]) -> str:
        return f"key -> key IN ({', '.join(map(_sql_string_literal, sorted({self._keys[literal] for literal in literals})))})"

    def probe(self, text: Column) -> Column:
        def build_probe(folded: Column) -> Column:
            trigrams = regexp_extract_all(
                folded, lit(f"(?s)(?=(.{{{_KEY_CHARS}}}))"), 1
            )
            keys = array_distinct(
                call_function("filter", trigrams, expr(self._is_key(self._keys)))
            )
            return struct(
                text.alias("text"), folded.alias("folded"), keys.alias("keys")
            )

        return (
            evaluate_once(fold_case(text), build_probe)
            if self._keys
            else struct(text.alias("text"))
        )

    def has_key_of(self, rules: Sequence[Rule]) -> str:
        if any(rule not in self._literals for rule in rules):
            return "true"
        return f"exists(t.keys, {self._is_key(literal for rule in rules for literal in self._literals[rule])})"

    def has_literal_of(self, rule: Rule) -> str:
        predicates = [
            f"contains(t.folded, {_sql_string_literal(literal)})"
            for literal in self._literals.get(rule, ())
        ]
        return (
            f"({' OR '.join(predicates)})"
            if 0 < len(predicates) <= _RULES_PER_GROUP
            else self.has_key_of([rule])
        )


def _evaluate_rules(
    text: Column,
    rules: Sequence[Rule],
    outcome: str,
    *,
    first_only: bool,
    test: str = _MATCH_CONDITION,
) -> Column:
    """Evaluate ``outcome`` for the rules that pass both the index prefilter and the ``test`` predicate.

    Returns the first result if ``first_only`` is set, otherwise an array of all results that may contain nulls.

    ``outcome`` and ``test`` are SQL templates that may use ``t.text``, ``{rule_id}`` and ``{regex}``. One SQL string is
    much faster to build than a Column per rule, and inside a lambda it can't exceed the codegen size limit.
    """
    index = _RuleIndex(rules)
    rule_combiner, chunk_combiner, default = (
        ("coalesce", "coalesce", "NULL")
        if first_only
        else ("array", "concat", "array()")
    )

    def render_rule(rule: Rule) -> str:
        values = {
            "rule_id": f"{rule.rule_id}L",
            "regex": _sql_string_literal(rule.regex),
        }
        return f"CASE WHEN {index.has_literal_of(rule)} AND {test.format(**values)} THEN {outcome.format(**values)} END"

    def render_with_prefilter(
        chunk: Sequence[Rule], combiner: str, expressions: Iterable[str]
    ) -> str:
        return f"CASE WHEN {index.has_key_of(chunk)} THEN {combiner}({', '.join(expressions)}) ELSE {default} END"

    def render_block(block: Sequence[Rule]) -> str:
        groups = (
            render_with_prefilter(group, rule_combiner, map(render_rule, group))
            for group in _chunk_rules(block, _RULES_PER_GROUP)
        )
        return render_with_prefilter(block, chunk_combiner, groups)

    matcher = expr(
        f"t -> {chunk_combiner}({', '.join([*map(render_block, _chunk_rules(rules, _RULES_PER_BLOCK)), default])})"
    )
    return get(call_function("transform", array(index.probe(text)), matcher), 0)


def first_matching_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the id of the first rule that matches anywhere in the text, or null if none does."""
    return _evaluate_rules(text, rules, "{rule_id}", first_only=True).cast("bigint")


def matching_rules(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the ids of all matching rules, in rule order."""
    return array_compact(
        _evaluate_rules(text, rules, "{rule_id}", first_only=False).cast(
            "array<bigint>"
        )
    )


def candidate_rules(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the ids of the rules that the index can't prune for the text. These dominate a large rule set's cost."""
    return array_compact(
        _evaluate_rules(text, rules, "{rule_id}", first_only=False, test="true").cast(
            "array<bigint>"
        )
    )


def first_match(
    df: DataFrame,
    column: str,
    rules: Sequence[Rule],
    *,
    counts: Observation | None = None,
) -> DataFrame:
    """Add ``rule_id``, the first rule that matches the column, and ``tag``, the text of its leftmost match.

    Precedence follows rule order, not position in the text, and a zero-length match counts as a match. After the first
    action, ``counts`` holds the total and unmatched row counts as ``rows`` and ``unmatched``.
    """
    text = to_text(named(column), df.schema[column].dataType)
    rule_match = _evaluate_rules(
        text, rules, "({rule_id}, regexp_extract(t.text, {regex}, 0))", first_only=True
    )
    tagged = df.withColumn("_hit", rule_match.cast("struct<rule_id:bigint,tag:string>"))
    tagged = tagged.select(*map(named, df.columns), "_hit.*")
    if counts is None:
        return tagged
    return tagged.observe(
        counts,
        count("*").alias("rows"),
        count_if(col("rule_id").isNull()).alias("unmatched"),
    )


def text_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per distinct non-null value as ``n_rows``, so that patterns run only once per value."""
    return (
        df.filter(named(column).isNotNull())
        .groupBy(named(column))
        .agg(count("*").alias("n_rows"))
    )


def rule_coverage(df: DataFrame, column: str, rules: Sequence[Rule]) -> DataFrame:
    """Return coverage statistics for each rule that matches at least one row.

    ``n_matched`` counts the rows it matches, ``n_won`` counts those where it is the first match, and ``shadowed_by``
    is the rule that most often takes precedence over it.
    """
    matched = text_counts(df, column).select(
        "n_rows", matching_rules(named(column), rules).alias("hits")
    )
    rule_pair_counts = (
        matched.select(
            "n_rows",
            get("hits", 0).alias("winner"),
            explode_outer("hits").alias("rule_id"),
        )
        .filter(col("rule_id").isNotNull())
        .groupBy("rule_id", "winner")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    is_first_match = col("winner") == col("rule_id")
    return rule_pair_counts.groupBy("rule_id").agg(
        F.sum("n_rows").alias("n_matched"),
        F.sum(when(is_first_match, col("n_rows")).otherwise(0)).alias("n_won"),
        min_by("winner", when(~is_first_match, struct(-col("n_rows"), "winner"))).alias(
            "shadowed_by"
        ),
    )
