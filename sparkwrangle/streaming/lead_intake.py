"""Flatten lead forms as they arrive and append each lead exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnotnull, map_keys, when
from pyspark.sql.streaming import StreamingQuery

from sparkwrangle import functions as fn
from sparkwrangle import operators as ops
from sparkwrangle.operators.records import NOT_A_RECORD
from sparkwrangle.session import run_concurrently
from sparkwrangle.sinks.tables import append_new_rows, by_month
from sparkwrangle.streaming.batches import start_foreach_batch

LEAD_COLUMNS = {
    "lead_id": "bigint",
    "feed": "string",
    "received_at": "timestamp_ntz",
    "client": "string",
    "lead_name": "string",
    "phone_key": "string",
    "n_fields": "int",
}
_PARTITIONING = by_month("received_at")


def follow_lead_intake(
    leads: DataFrame, projects: DataFrame, out_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Append a stream of lead records to ``leads``, routing payloads that aren't JSON objects to ``quarantine``.

    Leads are deduplicated against the target table, so redeliveries are detected however late they arrive,
    without a watermark or streaming state.
    """
    clients_df = projects.select("project_id", "client")
    clients_size = ops.measure(clients_df)
    record = col("record")
    flattened_df = leads.withColumn("record", fn.parse_record("payload")).select(
        "lead_id",
        "project_id",
        "feed",
        "received_at",
        fn.first_stated(record, "name", "full_name").alias("lead_name"),
        fn.normalize_phone(fn.first_stated(record, "phone", "phone_number")).alias(
            "phone_key"
        ),
        array_size(map_keys(record)).alias("n_fields"),
        when(record.isNull(), col("payload")).alias("payload"),
        when(record.isNull(), NOT_A_RECORD).alias("reason"),
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        valid_df = ops.join_lookup(
            batch_df.filter(col("n_fields") > 0),
            clients_df,
            ["project_id"],
            lookup_size=clients_size,
        )
        malformed_df = batch_df.filter(isnotnull("reason")).drop(
            "lead_name", "phone_key", "n_fields"
        )
        run_concurrently(
            leads.sparkSession,
            lambda: append_new_rows(
                valid_df.select(*LEAD_COLUMNS),
                f"{out_dir}/leads",
                ["lead_id"],
                _PARTITIONING,
            ),
            lambda: append_new_rows(
                malformed_df, f"{out_dir}/quarantine", ["lead_id"], _PARTITIONING
            ),
        )

    return start_foreach_batch(flattened_df, write_batch, out_dir, every)


def read_leads(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each lead with its client, name, phone key and field count."""
    schema = ", ".join(
        f"{name} {type_name}" for name, type_name in LEAD_COLUMNS.items()
    )
    return spark.read.schema(schema).parquet(f"{out_dir}/leads").select(*LEAD_COLUMNS)
