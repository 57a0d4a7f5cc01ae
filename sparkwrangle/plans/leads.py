"""Jobs for lead forms, which APIs deliver as JSON records with inconsistent schemas and occasional duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    explode,
    inline,
    lit,
    map_keys,
    size,
    some,
    sort_array,
    when,
)

from sparkwrangle import functions as fn
from sparkwrangle import operators as ops
from sparkwrangle.operators.records import NOT_A_RECORD, key_types, record_cells
from sparkwrangle.plans.outputs import resolve_output_folder, write_findings
from sparkwrangle.session import run_concurrently
from sparkwrangle.sinks.tables import append_new_rows, by_month, publish
from sparkwrangle.sources.tables import read_table
from sparkwrangle.storage import materialize

SITE_KEYS = ("id", "created", "name", "phone", "email", "consent", "utm")
# Each social network's JSON keys for creation time, name, phone and email address, in that order.
NETWORK_KEYS = {
    "social": ("created", "name", "phone", "email"),
    "photo": ("created_time", "full_name", "phone_number", "email"),
}
VALUE_COLUMNS = {
    "boolean": "bool_value",
    "bigint": "long_value",
    "double": "double_value",
    "string": "text_value",
}


def deduplicate_leads(leads: DataFrame) -> DataFrame:
    """Deduplicate by ``lead_id``. Redeliveries are exact copies, so it is safe to keep any row."""
    return leads.dropDuplicates(["lead_id"])


def _parse_and_materialise(
    leads: DataFrame, parse: Callable[[str], Column] = fn.parse_record
) -> DataFrame:
    """Parse deduplicated leads into ``record`` and materialise for reuse. Keep only payloads that fail to parse."""
    parsed = deduplicate_leads(leads).withColumn("record", parse("payload"))
    return materialize(
        parsed.withColumn("payload", when(col("record").isNull(), col("payload")))
    )


def _write_quarantine(parsed: DataFrame, output_path: str) -> None:
    invalid_records = parsed.filter(col("record").isNull()).drop("record")
    write_findings(
        invalid_records.withColumn("reason", lit(NOT_A_RECORD)),
        f"{output_path}/quarantine",
    )


def lead_records_to_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``leads`` with one string column per distinct JSON key and return its non-null values in long format."""
    output_path = resolve_output_folder(spark, out_dir, "lead_records_to_table")
    parsed = _parse_and_materialise(
        read_table(spark, data_dir, "lead_records").select("lead_id", "payload")
    )
    flattened, _ = run_concurrently(
        spark,
        lambda: publish(
            ops.flatten_records(parsed.drop("payload"), "record", on_invalid="skip"),
            f"{output_path}/leads",
        ),
        lambda: _write_quarantine(parsed, output_path),
    )
    return record_cells(flattened)


def flatten_records_typed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``leads`` with a schema inferred from all records and return its values in one column per type."""
    output_path = resolve_output_folder(spark, out_dir, "flatten_records_typed")
    parsed = _parse_and_materialise(
        read_table(spark, data_dir, "lead_records").select("lead_id", "payload"),
        fn.record_fields,
    )
    records = parsed.drop("payload")
    types, _ = run_concurrently(
        spark,
        lambda: materialize(key_types(records, "record")),
        lambda: _write_quarantine(parsed, output_path),
    )
    publish(
        ops.flatten_records_typed(records, "record", types=types, on_invalid="skip"),
        f"{output_path}/leads",
    )

    fields = records.select("lead_id", inline("record")).filter(col("kind").isNotNull())
    values = (
        when(col("column_type") == type_name, col("text").try_cast(type_name)).alias(
            column
        )
        for type_name, column in VALUE_COLUMNS.items()
    )
    return ops.join_lookup(fields, types, ["key"]).select(
        "lead_id", col("key").alias("field"), "column_type", *values
    )


def flatten_records_strict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_uneven: str = "skip",
) -> DataFrame:
    """Flatten site leads to strings. Quarantine records with mismatched keys; also fail if ``on_uneven="error"``."""
    output_path = resolve_output_folder(spark, out_dir, "flatten_records_strict")
    site_leads = (
        read_table(spark, data_dir, "lead_records")
        .filter(col("feed") == "site")
        .select("lead_id", "payload")
    )
    write_findings(
        deduplicate_leads(ops.uneven_records(site_leads, "payload", SITE_KEYS)),
        f"{output_path}/quarantine",
    )
    flattened = deduplicate_leads(
        ops.flatten_records_strict(
            site_leads, "payload", SITE_KEYS, on_uneven=on_uneven
        )
    )
    return flattened.withColumnsRenamed({"id": "record_id", "name": "lead_name"})


def _select_network_leads(records: DataFrame, feed: str) -> DataFrame:
    keys = NETWORK_KEYS[feed]
    created, name, phone, email = (fn.first_stated("record", key) for key in keys)
    return records.filter(col("feed") == feed).select(
        "lead_id",
        "project_id",
        "feed",
        fn.parse_date(created).alias("created_on"),
        name.alias("lead_name"),
        email.alias("email"),
        fn.normalize_phone(phone).alias("phone_key"),
        sort_array(array_except(map_keys("record"), lit(list(keys)))).alias(
            "extra_keys"
        ),
        "received_at",
    )


def lead_feeds_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new leads from both social networks to ``leads`` using a common schema.

    ``feed_columns`` lists the keys each network sends, and ``dropped_values`` stores the unmapped fields.
    """
    output_path = resolve_output_folder(spark, out_dir, "lead_feeds_append")
    feed = col("feed")
    partitioning = by_month("received_at")
    parsed = _parse_and_materialise(
        read_table(spark, data_dir, "lead_records").filter(feed.isin(*NETWORK_KEYS))
    )
    records = parsed.filter(size("record") > 0)
    network_dfs = [_select_network_leads(records, name) for name in NETWORK_KEYS]

    fields = records.select("lead_id", "feed", "received_at", explode("record"))
    is_mapped = coalesce(
        *(
            when(feed == name, col("key").isin(*keys))
            for name, keys in NETWORK_KEYS.items()
        )
    )
    feed_columns = fields.groupBy("key").agg(
        *(some(feed == name).alias(f"in_{name}") for name in NETWORK_KEYS)
    )

    def append_network_leads() -> None:
        for leads in network_dfs:
            append_new_rows(leads, f"{output_path}/leads", ["lead_id"], partitioning)

    run_concurrently(
        spark,
        append_network_leads,
        lambda: publish(feed_columns, f"{output_path}/feed_columns"),
        lambda: append_new_rows(
            fields.filter(~is_mapped),
            f"{output_path}/dropped_values",
            ["lead_id", "key"],
            partitioning,
        ),
        lambda: _write_quarantine(parsed, output_path),
    )
    return (
        spark.read.schema(network_dfs[0].schema)
        .parquet(f"{output_path}/leads")
        .drop("received_at", partitioning.name)
    )


def record_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each API's keys and value types by month to detect schema drift before it breaks a load."""
    leads = deduplicate_leads(read_table(spark, data_dir, "lead_records"))
    return ops.key_drift(
        leads.withColumn("lead_month", fn.month_start("received_at")),
        "payload",
        "feed",
        "lead_month",
    )
