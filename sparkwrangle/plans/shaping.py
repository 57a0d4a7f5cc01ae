"""Jobs that prepare tables for loading: schema alignment, casting, categorical encoding, ordering and chunking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sparkwrangle import operators as ops
from sparkwrangle.sources.tables import read_table, read_table_as_stored

REPORTING_COLUMNS = (
    "row_id",
    "region",
    "stat_date",
    "campaign_id",
    "project_id",
    "spend",
    "ad_clicks",
    "impressions",
    "source_medium",
    "ad_group",
    "loaded_at",
)
STAT_TYPES = {
    "text": ["loaded_at"],
    "date": ["stat_date"],
    "number": ["avg_position"],
    "double": ["spend"],
    "integer": ["ad_clicks"],
    "boolean": ["is_active"],
}
DEAL_LEVELS = {
    "priority": ("low", "mid", "high"),
    "stage": ("new", "qualified", "viewing", "booked", "won", "lost"),
}
PRIORITY_LABELS = ("cold", "warm", "hot")
CALL_TYPES = {
    "factor": ["outcome", "talk_seconds", "started_at"],
    "text": ["is_target"],
    "date": ["started_at"],
}
CALL_LEVELS = {"outcome": ("missed", "busy", "voicemail", "answered")}


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform ad stats to the reporting columns, preserving the values of dropped columns as JSON."""
    stats = read_table_as_stored(spark, data_dir, "ad_stats")
    return ops.conform_columns(stats, REPORTING_COLUMNS, dropped_into="dropped_json")


def compare_columns(
    spark: SparkSession, data_dir: str, left: str = "call_log", right: str = "crm_deals"
) -> DataFrame:
    """Compare two table schemas, reporting each column's presence and non-null count on both sides."""
    return ops.compare_columns(
        *(read_table_as_stored(spark, data_dir, name) for name in (left, right))
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ad stats columns without locale normalization. Invalid values become null."""
    typed = ops.cast_columns(
        read_table_as_stored(spark, data_dir, "ad_stats"), STAT_TYPES
    )
    return typed.select(
        "row_id",
        *(
            name
            for names in STAT_TYPES.values()
            for name in names
            if name in typed.columns
        ),
    )


def cast_with_factor_group(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Cast and encode the call log, using fixed levels for outcomes and observed levels for dates and durations."""
    calls = read_table_as_stored(spark, data_dir, "call_log")
    typed = ops.cast_columns(calls, CALL_TYPES, levels=CALL_LEVELS, ordered=ordered)
    factor_cols = (
        column
        for name in ("started_at", "outcome", "talk_seconds")
        for column in (name, f"{name}_code")
    )
    return typed.select(
        *(
            name
            for name in ("call_id", "is_target", *factor_cols)
            if name in typed.columns
        )
    )


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the call log's nested columns to JSON strings for sinks that require a flat schema."""
    calls = read_table(spark, data_dir, "call_log")
    return ops.nested_to_json(
        calls.select(
            "call_id", "started_at", "phone", "talk_seconds", "utm", "tags", "legs"
        )
    )


def union_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union calls and visits by column position into a single contact history."""
    calls = read_table(spark, data_dir, "call_log").select(
        col("call_id").alias("touch_id"),
        "project_id",
        col("started_at").alias("touched_at"),
        col("phone").alias("contact"),
        col("is_target").alias("weight"),
        lit("call").alias("origin"),
    )
    visits = read_table(spark, data_dir, "site_visits").select(
        "visit_id", "project_id", "visited_at", "visitor_id", "page_views", lit("visit")
    )
    return ops.union_strict([calls, visits])


def union_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union media plans, ad stats and calls by column name, tagging each row with its source table."""
    columns_by_table = {
        "media_plans": [
            "project_id",
            "source_medium",
            "budget",
            col("planned_clicks").alias("ad_clicks"),
        ],
        "ad_stats": ["ad_clicks", "device", "source_medium", "project_id"],
        "call_log": ["talk_seconds", "project_id"],
    }
    return ops.union_fill(
        [
            read_table(spark, data_dir, name).select(lit(name).alias("origin"), *cols)
            for name, cols in columns_by_table.items()
        ]
    )


def encode_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode campaigns and devices as category codes, treating a null device as its own category."""
    stats = read_table(spark, data_dir, "ad_stats").select(
        "row_id", "campaign", "device"
    )
    encoded = ops.encode_factor(stats, ["campaign", "device"], null_level=["device"])
    return encoded.select(
        "row_id", "campaign", "campaign_code", "device", "device_code"
    )


def apply_factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode deal priorities and stages as ordered categories and map priorities to the sales team's labels."""
    deals = ops.apply_factor_levels(
        read_table(spark, data_dir, "crm_deals"), DEAL_LEVELS, ordered=True
    )
    labelled = ops.relabel_factor(
        deals, "priority", PRIORITY_LABELS, into="priority_label"
    )
    return labelled.select(
        "change_id",
        "priority",
        "priority_code",
        "priority_label",
        "stage",
        "stage_code",
    )


def tag_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each call with its client, object name, and month start and end dates."""
    calls = read_table(spark, data_dir, "call_log")
    projects = read_table(spark, data_dir, "projects")
    tagged = ops.tag_project(calls, projects, "started_at")
    return tagged.select(
        "call_id", "client", "object_name", "period_start", "period_end"
    )


def fill_gaps_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing campaigns and devices and backward-fill channels in ad stats, ordered by ``row_id``."""
    stats = read_table(spark, data_dir, "ad_stats").select(
        "row_id", "campaign_id", "device", "source_medium"
    )
    return ops.fill_gaps(
        stats, ["row_id"], forward=["campaign_id", "device"], backward=["source_medium"]
    )


def assign_chunks(
    spark: SparkSession, data_dir: str, small_chunk_bytes: int = 100_000
) -> DataFrame:
    """Assign each ad stats row to an upload chunk under both the default size limit and ``small_chunk_bytes``."""
    budgets = {
        "chunk_no": ops.ChunkBudget(),
        "small_chunk_no": ops.ChunkBudget(small_chunk_bytes),
    }
    return ops.assign_chunks(
        read_table(spark, data_dir, "ad_stats"), ["row_id"], budgets
    ).select("row_id", *budgets)
