"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import bisect
import datetime as dt
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from sparkwrangle import models
from sparkwrangle import operators as ops
from sparkwrangle.plans import common_sql, learning, phrases_sql, quality, searches
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_rows,
    day,
    frame,
    moment,
    run_sql,
    sample_data_dir,
    to_tuples,
    write_tables,
)


def test_approx_column_profile_is_within_tolerance(spark, data_dir):
    stats = pq.read_table(f"{data_dir}/ad_stats.parquet")
    profile = quality.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 9
    for row in profile:
        values = stats[row.column_name].drop_null().to_pylist()
        lengths = sorted(len(value.encode()) for value in values)
        assert (row.n_values, row.max_bytes) == (len(values), lengths[-1])
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05)
        for quantile, length in [(0.5, row.median_bytes), (0.99, row.p99_bytes)]:
            lower_rank = bisect.bisect_left(lengths, length)
            upper_rank = bisect.bisect_right(lengths, length)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) - 0.005
                <= quantile
                <= upper_rank / len(values) + 0.005
            )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicted_day_shares_outperform_uniform_baseline(spark, scale):
    march_shares_sql = f"""
        WITH {common_sql.STATS}, spent AS (SELECT * FROM current_stats WHERE spend > 0)
        SELECT source_medium, stat_day, sum(spend) / sum(sum(spend)) OVER (PARTITION BY source_medium)
        FROM spent
        WHERE last_day(stat_day) = '2023-03-31' AND source_medium IN (
            SELECT source_medium FROM spent WHERE stat_day < '2023-03-01' GROUP BY 1 HAVING count(*) >= 1000
        )
        GROUP BY 1, 2"""
    actual = {
        row[:2]: row[2]
        for row in to_tuples(run_sql(march_shares_sql, sample_data_dir(scale)))
    }
    predicted = {
        row[:2]: row[2]
        for row in learning.learn_daily_spend_shares(
            spark, sample_data_dir(scale)
        ).collect()
    }
    model_error = sum(abs(predicted[key] - share) for key, share in actual.items())
    assert model_error < 0.8 * sum(abs(1 / 31 - share) for share in actual.values())


def test_day_shares_sum_to_one(spark, data_dir):
    shares_df = learning.learn_daily_spend_shares(spark, data_dir)
    channel_stats_df = shares_df.groupBy("source_medium").agg(
        count_distinct("plan_day"), F.sum("day_share"), F.min("day_share") >= 0
    )
    assert_rows(
        channel_stats_df.drop("source_medium"),
        [(31, 1.0, True)] * channel_stats_df.count(),
    )


def test_day_shares_capture_weekly_seasonality_unless_history_is_sparse(spark):
    days = [day("2022-01-03") + dt.timedelta(n) for n in range(364)]
    rows = [("weekend", d, 3 if d.weekday() >= 5 else 1) for d in days] * 10
    rows += [("thin", days[0], 9), ("thin", days[1], 1)]
    history_df = frame(spark, "channel string, at date, amount int", rows)
    shares = {
        r[:2]: r[2]
        for r in models.predict_day_shares(
            history_df, ["channel"], "at", "amount", day("2023-02-10")
        ).collect()
    }
    assert shares["weekend", day("2023-02-04")] / shares[
        "weekend", day("2023-02-06")
    ] == pytest.approx(3, rel=0.02)
    assert shares["thin", day("2023-02-06")] == pytest.approx(1 / 28)


def area_under_curve(positives, negatives):
    negatives = sorted(negatives)
    u_stat = (
        sum(
            bisect.bisect_left(negatives, score) + bisect.bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_stat / (len(positives) * len(negatives))


def test_call_scores_rank_holdout_calls_without_label_leakage(spark, tmp_path):
    calls = pq.read_table(f"{sample_data_dir('sf0.01')}/call_log.parquet").to_pylist()
    labels = {call["call_id"]: call["is_target"] for call in calls}
    scored = learning.learn_target_calls(spark, sample_data_dir("sf0.01")).collect()
    positives, negatives = (
        [row.score for row in scored if labels[row.call_id] is label]
        for label in (True, False)
    )
    assert len(positives + negatives) == sum(row.is_holdout for row in scored)
    assert area_under_curve(positives, negatives) >= 0.8
    assert sum(positives + negatives) == pytest.approx(len(positives), rel=0.15)

    for call in calls:
        if call["started_at"] >= moment("2023-03-01") and call["is_target"] is not None:
            call["is_target"] = not call["is_target"]
    rescored = learning.learn_target_calls(
        spark, write_tables(tmp_path, call_log=calls)
    ).collect()
    assert {row.call_id: row.score for row in rescored} == pytest.approx(
        {row.call_id: row.score for row in scored}
    )


@pytest.mark.parametrize("labels", [(True, False, None), (True, None), (None,)])
def test_scores_all_unlabeled_and_holdout_edge_case_calls(spark, tmp_path, labels):
    calls = [
        call
        for call in make_edge_case_tables()["call_log"]
        if call["is_target"] in labels
    ]
    scored = learning.learn_target_calls(
        spark, write_tables(tmp_path, call_log=calls)
    ).collect()
    expected = {
        c["call_id"]
        for c in calls
        if c["is_target"] is None or c["started_at"] >= moment("2023-03-01")
    }
    assert sorted(row.call_id for row in scored) == sorted(expected)
    assert all(0 < row.score < 1 for row in scored)


def test_suggests_correct_rules_for_holdout_phrases_with_typos(spark, tmp_path):
    source_dir = sample_data_dir("sf0.1")
    rng = random.Random(8)
    rules = pq.read_table(f"{source_dir}/tag_rules.parquet").to_pylist()
    rules_pattern = re.compile(
        "|".join(rule["regex"] for rule in rules if rule["rule_set"] == "phrase")
    )
    query = f"""
        SELECT DISTINCT search_phrase, rule_id FROM ({phrases_sql.TAGGED_PHRASES})
        WHERE search_phrase <> '' ORDER BY 1"""
    phrases = to_tuples(run_sql(query, source_dir))
    rng.shuffle(phrases)

    # Generate synthetic typos by transposing two adjacent characters.
    holdout = {}
    for phrase, rule_id in phrases[:2000]:
        pos = rng.randrange(len(phrase) - 1)
        misspelled = phrase[:pos] + phrase[pos + 1] + phrase[pos] + phrase[pos + 2 :]
        if rule_id is not None and not rules_pattern.search(misspelled):
            holdout[misspelled] = rule_id
    visits = [{"search_phrase": phrase} for phrase in [*dict(phrases[2000:]), *holdout]]
    suggestions_df = learning.learn_missed_phrase_tags(
        spark, write_tables(tmp_path, site_visits=visits, tag_rules=rules)
    )
    suggested_rules = {
        row.search_phrase: row.rule_id for row in suggestions_df.collect()
    }

    n_correct = sum(
        suggested_rules.get(phrase) == rule_id for phrase, rule_id in holdout.items()
    )
    assert n_correct >= 0.8 * len(holdout) >= 100
    assert n_correct >= 0.95 * len(holdout.keys() & suggested_rules.keys())
    assert not any(rules_pattern.search(phrase) for phrase in suggested_rules)
    unrelated_pattern = re.compile(
        "([а-я]+ )?(дом|паркинг|кладовку)( недорого| с отделкой| от застройщика)?"
    )
    unrelated = {
        phrase
        for phrase, rule_id in phrases
        if rule_id is None and unrelated_pattern.fullmatch(phrase)
    }
    assert len(unrelated) > 50 and not unrelated & suggested_rules.keys()


def test_suggestions_include_evidence_and_skip_unrelated_text(spark):
    texts = [
        f"{verb} {noun}"
        for verb in ("buy", "rent", "see", "rate", "find")
        for noun in ("studio", "garage")
    ]
    texts += [f"estate {'very ' * n}sunnyside" for n in range(9)] + [
        "buy stuido",
        "STUDIO",
        "sunnyside",
        "",
        None,
    ]
    rules = ops.rules_from_patterns(["studio", "estate [a-z]+"])
    suggestions_df = models.suggest_rules(
        frame(spark, "text string", [(text,) for text in texts]), "text", rules
    )
    assert_rows(
        suggestions_df.select("text", "rule_id", "evidence", "read_as"),
        [
            ("buy stuido", 1, "spelling", "buy studio"),
            ("STUDIO", 1, "spelling", "studio"),
            ("sunnyside", 2, "context", "sunnyside"),
        ],
    )


def test_spelling_suggestions_mostly_agree_with_retyped_searches(spark):
    rows = {
        row.evidence: row
        for row in searches.suggested_rule_accuracy(
            spark, sample_data_dir("sf0.1")
        ).collect()
    }
    assert rows["spelling"].n_agreeing > 0.75 * rows["spelling"].n_searches > 1000


def test_search_rewrites_select_majority_replacement_for_changed_tokens(
    spark, tmp_path
):
    # The searches are synthetic.
    pairs = [
        ("buy a LOFT now", "buy a big\xa0flat now"),
        ("loft", "big flat"),
        ("loft", "house"),
        ("loft", "loft"),
    ]
    pairs += [
        ("x x", "x"),
        ("x", "x x"),
        ("y", None),
        (None, "y"),
        ("", "y"),
        ("tie", "a"),
        ("tie", "b"),
    ] * 2
    rows = [
        {"typed_phrase": typed, "retyped_phrase": retyped} for typed, retyped in pairs
    ]
    rewrites_df = searches.search_rewrites(
        spark, write_tables(tmp_path, site_searches=rows), min_searches=2
    )
    assert_rows(rewrites_df, [("loft", "big flat", 2, 2 / 3)])
