"""Small statistical models, fitted with Spark aggregates and MLlib."""

from sparkwrangle.models.call_scores import score_calls
from sparkwrangle.models.day_shares import predict_day_shares
from sparkwrangle.models.rule_suggestions import suggest_rules

__all__ = [
    "predict_day_shares",
    "score_calls",
    "suggest_rules",
]
