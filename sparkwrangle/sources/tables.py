"""Schemas and readers for the reporting jobs' input tables, each stored as ``<name>.parquet`` in a data folder.

Jobs rely only on the constraints documented below. Any other column may contain nulls, duplicates or invalid values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Registry of advertised objects and their reporting schedules. project_id is unique.
    "projects": """
        project_id bigint, client string, object_name string, control_day string, control_lag int,
        start_date date, end_date date""",
    # Ad platform exports with metrics as raw strings. row_id is unique; project_id and loaded_at are never null.
    "ad_stats": """
        row_id bigint, project_id bigint, campaign_id bigint, campaign string, source_medium string, device string,
        stat_date string, impressions string, ad_clicks string, spend string, avg_position string, is_active string,
        loaded_at timestamp_ntz""",
    # Monthly plan line items; plan_month may be any day of the month. plan_id is unique; project_id is never null.
    "media_plans": """
        plan_id bigint, project_id bigint, plan_month date, source_medium string, budget double, planned_clicks int,
        note string""",
    # Web analytics feed. A visit may be redelivered with different values. visit_id and the timestamps are never null.
    "site_visits": """
        visit_id bigint, project_id bigint, visitor_id bigint, landing_url string, search_phrase string,
        visited_at timestamp_ntz, received_at timestamp_ntz, page_views int""",
    # Lead forms as JSON. Rows with the same lead_id are duplicates; lead_id, feed and received_at are never null.
    "lead_records": """
        lead_id bigint, project_id bigint, feed string, received_at timestamp_ntz, payload string""",
    # Call tracking feed. Rows with the same call_id are duplicates; call_id and the timestamps are never null.
    "call_log": """
        call_id bigint, project_id bigint, started_at timestamp_ntz, received_at timestamp_ntz, phone string,
        outcome string, talk_seconds int, utm struct<utm_source: string, utm_medium: string, utm_campaign: string>,
        tags array<string>, legs array<struct<desk: string, talk_seconds: int>>, note string, is_target boolean""",
    # One row per change, with nulls for fields it doesn't set. change_id is unique; deal_id and dates are never null.
    "crm_deals": """
        change_id bigint, deal_id bigint, project_id bigint, changed_at timestamp_ntz, extracted_on date,
        phone string, email string, stage string, priority string, amount decimal(14,2)""",
    # Shared drive listing with each text file's body. file_id is unique; file_name, mime_type and modified_at are
    # never null.
    "drive_files": """
        file_id bigint, project_id bigint, file_name string, mime_type string, modified_at timestamp_ntz,
        meta struct<created_at: timestamp_ntz, size_bytes: bigint, owners: array<struct<display_name: string>>>,
        body string""",
    # Published exports with each URL's response body, null if unavailable. export_id is unique; only body is nullable.
    "server_files": """
        export_id bigint, project_id bigint, url string, published_at timestamp_ntz, body string""",
    # Spreadsheets, one row per sheet, tab and row number; row 1 is the header. Only project_id is nullable.
    "sheet_rows": """
        sheet_id bigint, tab_name string, row_no int, project_id bigint, cells array<string>""",
    # Run log of scheduled scripts. run_id is unique; script and started_at are never null.
    "job_runs": """
        run_id bigint, project_id bigint, script string, started_at timestamp_ntz, args array<string>,
        chunks array<struct<n_rows: int, success: boolean, error_text: string>>""",
    # Site search queries with the visitor's follow-up query, if any. search_id is unique.
    "site_searches": """
        search_id bigint, project_id bigint, searched_at timestamp_ntz, typed_phrase string, retyped_phrase string""",
    # Small sets of Java regex rules, applied in ascending priority order. rule_id is unique; no column is nullable.
    "tag_rules": """
        rule_id bigint, rule_set string, priority int, regex string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema stored in its files, for jobs that validate or propagate the schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
