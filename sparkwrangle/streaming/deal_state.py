"""Maintain the current state of each deal from partial CRM updates that arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from sparkwrangle.operators.changes import value_with_order_key
from sparkwrangle.plans.deals import CHANGE_ORDER
from sparkwrangle.sinks.versioned import AccumulatingTable
from sparkwrangle.streaming.batches import start_foreach_batch

DEAL_VALUE_COLUMNS = ("project_id", "stage", "priority", "amount")


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("deal_id").agg(
        *(F.max(name).alias(name) for name in DEAL_VALUE_COLUMNS),
        F.sum("n_changes").alias("n_changes"),
        F.max("last_changed_at").alias("last_changed_at"),
    )


def _get_deals_table(spark: SparkSession, out_dir: str) -> AccumulatingTable:
    return AccumulatingTable(spark, f"{out_dir}/deals", _merge_states)


def follow_deal_state(
    changes: DataFrame, out_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of changes into ``deals``.

    Each value is stored with the order key of the change that set it, so a late-arriving change updates
    only the fields that no newer change has set.
    """
    table = _get_deals_table(changes.sparkSession, out_dir)
    states = changes.select(
        "deal_id",
        *(
            value_with_order_key(name, CHANGE_ORDER).alias(name)
            for name in DEAL_VALUE_COLUMNS
        ),
        lit(1).cast("long").alias("n_changes"),
        col("changed_at").alias("last_changed_at"),
    )
    return start_foreach_batch(
        states,
        lambda batch_df, batch_id: table.add(batch_df, batch_id=batch_id),
        out_dir,
        every,
        cache=False,
    )


def read_deal_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each deal's latest non-null values, change count and last change timestamp."""
    return (
        _get_deals_table(spark, out_dir)
        .read()
        .withColumns({name: col(name)["value"] for name in DEAL_VALUE_COLUMNS})
    )
