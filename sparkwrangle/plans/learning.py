"""Machine learning jobs for cases that fixed rules handle poorly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkwrangle import models
from sparkwrangle import operators as ops
from sparkwrangle.functions.dates import start_of_day
from sparkwrangle.plans.ad_stats import current_stats
from sparkwrangle.sources.tables import read_table


def learn_daily_spend_shares(
    spark: SparkSession, data_dir: str, month: dt.date = dt.date(2023, 3, 1)
) -> DataFrame:
    """Predict each day's share of monthly spend per channel, training on data from before ``month``."""
    stats = current_stats(read_table(spark, data_dir, "ad_stats"), "source_medium")
    history = stats.filter(
        (col("stat_day") < month.replace(day=1)) & col("source_medium").isNotNull()
    )
    shares = models.predict_day_shares(
        history, ["source_medium"], "stat_day", "spend", month
    )
    return shares.withColumnRenamed("day", "plan_day")


def learn_target_calls(
    spark: SparkSession, data_dir: str, train_until: dt.date = dt.date(2023, 3, 1)
) -> DataFrame:
    """Predict the probability that each call outside the training set is a buyer's enquiry.

    The model trains on labelled calls before ``train_until``. Later ones are flagged ``is_holdout`` for evaluation.
    """
    calls = read_table(spark, data_dir, "call_log")
    is_labelled = col("is_target").isNotNull()
    is_training = is_labelled & (col("started_at") < start_of_day(train_until))
    scored = models.score_calls(
        calls.filter(is_training).dropDuplicates(["call_id"]),
        calls.filter(~is_training),
    )
    return scored.select(
        "call_id", is_labelled.alias("is_holdout"), "score"
    ).dropDuplicates(["call_id"])


def learn_missed_phrase_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules, with supporting evidence, for untagged search phrases that are misspelt or reworded."""
    rules = ops.load_rules(read_table(spark, data_dir, "tag_rules"), "phrase")
    return models.suggest_rules(
        read_table(spark, data_dir, "site_visits"), "search_phrase", rules
    )
