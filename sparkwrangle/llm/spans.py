"""Column expressions that locate regex matches in a text. Offsets are in code points, and ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sparkwrangle.functions.columns import evaluate_once


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array by recursive doubling. Appending one at a time would be quadratic."""

    def add_shifted(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    return evaluate_once(
        values,
        lambda items: aggregate(_doubling_steps(F.size(items)), items, add_shifted),
    )


def _doubling_steps(size: Column) -> Column:
    return sequence(lit(0), log2(size).cast("int"))


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping, non-empty matches as ``array<struct<start, end, value, before, after>>``.

    ``before`` and ``after`` hold the text on either side of a match, up to the adjacent match or the text boundary.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        end_deltas = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(
            _prefix_sums(end_deltas),
            lambda end, i: struct(
                (end - length(get(values, i))).alias("start"),
                end.alias("end"),
                get(values, i).alias("value"),
                get(gaps, i).alias("before"),
                get(gaps, i + 1).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = evaluate_once(
            split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return when(F.size(values) > 0, matches).otherwise(array())

    return evaluate_once(
        regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty
    )


def span(kind: str, start: Column, end: Column) -> Column:
    return struct(lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


@dataclass(frozen=True)
class Rule:
    """A Java regex and a check that validates its matches.

    ``clue`` is a literal prefilter: a text that doesn't contain it can't match and is skipped.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] = isnotnull
    clue: str = ""

    def spans(self, text: Column) -> Column:
        valid_matches = F.filter(
            find_matches(text, self.pattern), lambda match: self.check(match["value"])
        )
        match_spans = transform(
            valid_matches, lambda match: span(self.kind, match["start"], match["end"])
        )
        return when(text.contains(self.clue), match_spans).otherwise(array())

    def longest_match(self, text: Column) -> Column:
        """Return the length of the longest match that passes the check, or null if there is none."""
        values = regexp_extract_all(text, lit(self.pattern), 0)
        return array_max(
            transform(values, lambda value: when(self.check(value), length(value)))
        )


def find_rule_spans(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the spans of all rules as ``array<struct<kind, start, end>>``, sorted by start and then by rule order."""
    return sort_by_start(concat(*(rule.spans(text) for rule in rules)))


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    keyed_spans = transform(
        spans, lambda item, i: struct(item["start"], i, item.alias("span"))
    )
    return sort_array(keyed_spans)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda item: concat_ws(":", item["kind"], item["start"], item["end"])
    )
    return array_join(formatted, ",")


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda item: item["kind"] == kind)).cast("long")
