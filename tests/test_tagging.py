"""Tests for tagging text with priority-ordered regex rules."""

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col

from sparkwrangle import operators as ops
from sparkwrangle.functions.required_literals import required_literals
from sparkwrangle.operators import tagging
from sparkwrangle.sources.tables import SCHEMAS
from tests.support import assert_rows, frame


@pytest.mark.parametrize("fillers", [0, 500])
def test_first_match_respects_rule_order_and_accepts_empty_matches(spark, fillers):
    rules = ops.rules_from_patterns(
        ["[0-9]+", "brand", "(?=x)", *(f"never{n}" for n in range(fillers))]
    )
    texts_df = frame(
        spark, "text string", [("cpc_brand_42",), ("x",), ("organic",), (None,)]
    )
    observation = Observation()
    assert_rows(
        ops.first_match(texts_df, "text", rules, counts=observation),
        [
            ("cpc_brand_42", 1, "42"),
            ("x", 3, ""),
            ("organic", None, None),
            (None, None, None),
        ],
    )
    assert observation.get == {"rows": 4, "unmatched": 2}
    assert_rows(
        ops.rule_coverage(texts_df, "text", rules),
        [(1, 1, 1, None), (2, 1, 0, 1), (3, 1, 1, None)],
    )


def test_first_match_applies_last_rule_in_large_rule_set(spark):
    rules_df = frame(
        spark,
        SCHEMAS["tag_rules"],
        [(n, "a", n // 2, f"<{n}>") for n in range(1, 10_002)],
    )
    texts_df = frame(
        spark, "text string", [("<10001>",), ("<10001> <9000>",), ("<0>",)]
    ).repartition(1)
    tagged_df = ops.first_match(texts_df, "text", ops.load_rules(rules_df, "a"))
    assert_rows(
        tagged_df.drop("text"), [(10_001, "<10001>"), (9000, "<9000>"), (None, None)]
    )


def test_non_string_columns_are_matched_as_strings(spark):
    numbers_df = frame(spark, "n double", [(100000.0,)])
    assert_rows(
        ops.first_match(numbers_df, "n", ops.rules_from_patterns(["0+$"])),
        [(100000.0, 1, "00000")],
    )


def test_load_rules_validates_java_regex_syntax(spark, caplog):
    rows = [
        (1, "a", 2, r"\p{IsCyrillic}++"),
        (2, "a", 1, "(?P<python>x)"),
        (3, "a", 1, ""),
        (4, "b", 0, "x"),
    ]
    assert [
        rule.rule_id
        for rule in ops.load_rules(frame(spark, SCHEMAS["tag_rules"], rows), "a")
    ] == [3, 1]
    assert "invalid patterns: [2]" in caplog.text


@pytest.mark.parametrize(
    "pattern, literals",
    [
        (r"(?iu)\bипотек\w*", {"ИПОТЕК"}),
        (r"colou?r|(?:gr[ae]y )+scale", {"COLO", "SCALE"}),
        (r"\d+ (?:rooms?|beds)", {"ROOM", "BEDS"}),
        (r"(?!cheap)(?:luxury )?flat{0,2}\.", {"FLA"}),
        (r"[]|long]\p{IsCyrillic}\x41ab+c", {"AB"}),
        (r"word|\d", {"WORD", ""}),
        (r"(?x) two words", {""}),
        (r"[a[|]long]", {""}),
    ],
)
def test_required_literals_extracts_only_mandatory_substrings(pattern, literals):
    assert required_literals(pattern) == literals


def test_indexed_and_unindexed_matching_return_same_results(spark, monkeypatch):
    rng = random.Random(1)
    words = [
        "дом",
        "ДОМА",
        "flat",
        "İLİK",
        "ilik",
        "straße",
        "οδος",
        "a.b",
        "12",
        "Kim",
        " ",
    ]
    templates = [
        "{}",
        "{}{}",
        "{}?{}",
        "(?:{})?{}",
        "({}|{})+",
        "{}|{}",
        "(?!{}){}",
        "{}.*{}",
        "[{}]{}",
        r"{}\s{{0,2}}{}",
    ]
    flags = ["", "(?i)", "(?iu)"]
    patterns = [
        rng.choice(flags) + rng.choice(templates).format(*rng.choices(words, k=2))
        for _ in range(600)
    ]
    rules = ops.rules_from_patterns(
        sorted(patterns, key=lambda pattern: -min(map(len, required_literals(pattern))))
    )
    case_variants = [
        convert_case(word)
        for word in words
        for convert_case in (str, str.upper, str.title)
    ]
    texts_df = frame(
        spark,
        "text string",
        [
            (None,),
            *(("".join(rng.choices(case_variants, k=n % 4)),) for n in range(500)),
        ],
    )
    indexed_df = ops.first_match(texts_df, "text", rules).withColumn(
        "all", tagging.matching_rules(col("text"), rules)
    )
    monkeypatch.setattr(tagging, "MIN_INDEXED_RULES", len(rules) + 1)
    unindexed_df = ops.first_match(texts_df, "text", rules).withColumn(
        "all", tagging.matching_rules(col("text"), rules)
    )
    assert_rows(indexed_df, list(map(tuple, unindexed_df.collect())))


def test_candidate_rules_prunes_large_rule_set_for_unmatched_text(spark):
    rules = ops.rules_from_patterns(
        [*(rf"(?iu)\bжк[ -]?парк{n}\b" for n in range(1, 2_000)), r"\d{9}"]
    )
    texts_df = frame(spark, "text string", [("квартира у парка",), ("дом Парк77",)])
    assert_rows(
        texts_df.select(tagging.candidate_rules(col("text"), rules).alias("ids")),
        [([2_000],), ([7, 77, 2_000],)],
    )
