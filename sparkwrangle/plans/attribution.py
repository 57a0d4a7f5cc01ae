"""First-touch attribution of won deals to advertising channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, get, lit, struct, try_divide, when

from sparkwrangle import functions as fn
from sparkwrangle import operators as ops
from sparkwrangle.functions.columns import evaluate_once
from sparkwrangle.functions.numbers import total
from sparkwrangle.operators.changes import value_with_order_key
from sparkwrangle.plans.ad_stats import current_stats
from sparkwrangle.plans.budgets import CHANNEL
from sparkwrangle.plans.contacts import CONTACT, identified, is_identified, lead_phones
from sparkwrangle.plans.deals import CHANGE_ORDER
from sparkwrangle.sources.tables import read_table
from sparkwrangle.storage import materialize

WON = "won"


def _format_channel(source: Column, medium: Column) -> Column:
    return concat(source, lit(" / "), medium)


def _lead_channel() -> Column:
    """Extract a lead's channel from the ``source`` and ``medium`` string fields of the payload's ``utm`` object."""

    def get_field(fields: Column, key: str, json_type: str) -> Column:
        return get(
            F.filter(
                fields,
                lambda field: (field["key"] == key) & (field["kind"] == json_type),
            ),
            0,
        )["text"]

    utm = evaluate_once(
        get_field(fn.record_fields("payload"), "utm", "object"), fn.record_fields
    )
    return evaluate_once(
        utm,
        lambda fields: _format_channel(
            get_field(fields, "source", "string"), get_field(fields, "medium", "string")
        ),
    )


def first_touches(calls: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the earliest ``touch`` with a channel per project and phone. Ties prefer calls, then the lowest id."""
    columns = (*CONTACT, "at", "kind", "id", "source_medium")
    call_channel = _format_channel(col("utm.utm_source"), col("utm.utm_medium"))
    call_touches = identified(calls).select(
        *CONTACT, "started_at", lit("call"), "call_id", call_channel
    )
    parsed_leads = materialize(lead_phones(leads, _lead_channel().alias("channel")))
    lead_touches = parsed_leads.filter(is_identified()).select(
        *CONTACT, "received_at", lit("lead"), "lead_id", "channel"
    )
    touches = (
        call_touches.union(lead_touches)
        .toDF(*columns)
        .filter(col("source_medium").isNotNull())
    )
    return touches.groupBy(*CONTACT).agg(
        F.min(struct(*columns[len(CONTACT) :])).alias("touch")
    )


def won_deals(changes: DataFrame, touches: DataFrame) -> DataFrame:
    """Return ``deal_id, project_id, amount, source_medium`` for deals whose latest non-null stage is won.

    The channel comes from the earliest ``first_touches`` row across the deal's phones, provided it is no later than
    when the deal was first won. Phones are unique per deal on one side of the join and per project on the other, so
    shared numbers don't cause join fan-out.
    """
    deal_states = changes.groupBy("deal_id").agg(
        *(
            F.max(value_with_order_key(name, CHANGE_ORDER))["value"].alias(name)
            for name in ("project_id", "stage", "amount")
        ),
        F.min(when(col("stage") == WON, col("changed_at"))).alias("won_at"),
    )
    won = materialize(
        deal_states.filter((col("stage") == WON) & col("project_id").isNotNull())
    )
    phones = changes.select(
        "deal_id", fn.phone_key("phone").alias("phone_key")
    ).distinct()
    deal_touches = ops.join_lookup(
        ops.join_lookup(phones, won, ["deal_id"], "inner"),
        materialize(touches),
        CONTACT,
    )
    first_touch = F.min(when(col("touch.at") <= col("won_at"), col("touch")))
    return deal_touches.groupBy("deal_id", "project_id", "amount").agg(
        first_touch["source_medium"].alias("source_medium")
    )


def won_deal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad spend, won deal count, revenue and cost per deal by project and first-touch channel."""
    touches = first_touches(
        read_table(spark, data_dir, "call_log"),
        read_table(spark, data_dir, "lead_records"),
    )
    deals = won_deals(read_table(spark, data_dir, "crm_deals"), touches)
    stats = current_stats(
        read_table(spark, data_dir, "ad_stats"), "source_medium"
    ).select(*CHANNEL, "spend")
    return (
        stats.unionByName(deals, allowMissingColumns=True)
        .groupBy(*CHANNEL)
        .agg(
            total("spend").alias("spend"),
            count("deal_id").alias("n_deals"),
            total("amount").alias("revenue"),
        )
        .withColumn("cost_per_deal", try_divide("spend", "n_deals"))
    )
