"""DuckDB reference queries for the jobs in ``shaping``."""

from sparkwrangle.plans import common_sql as sql

CONFORMED_STATS = """
SELECT row_id, project_id, campaign_id, source_medium, stat_date, impressions, ad_clicks, spend, loaded_at,
       CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS ad_group,
       CAST(to_json(struct_pack(campaign, device, avg_position, is_active)) AS VARCHAR) AS dropped_json
FROM ad_stats
"""


def _describe_columns(table: str) -> str:
    return f"""
    SELECT column_name, non_null,
           CASE WHEN column_type LIKE '%[]' THEN 'array' WHEN column_type = 'VARCHAR' THEN 'string'
                WHEN column_type = 'INTEGER' THEN 'int' WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(split_part(column_type, '(', 1)) END AS type_name
    FROM (DESCRIBE {table})
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
    USING (column_name)"""


COLUMN_COMPARISON = f"""
SELECT column_name, l.type_name IS NOT NULL AS in_left, r.type_name IS NOT NULL AS in_right,
       l.type_name AS left_type, r.type_name AS right_type, l.non_null AS left_non_null, r.non_null AS right_non_null
FROM ({_describe_columns("call_log")}) l FULL JOIN ({_describe_columns("crm_deals")}) r USING (column_name)
"""

PLAIN_CAST_STATS = f"""
SELECT row_id, strftime(loaded_at, '%Y-%m-%d %H:%M:%S') AS loaded_at, {sql.parse_leading_date("stat_date")} AS stat_date,
       {sql.number(sql.trim_whitespace("avg_position"))} AS avg_position, {sql.number(sql.trim_whitespace("spend"))} AS spend,
       {sql.truncate_to_int(sql.number(sql.trim_whitespace("ad_clicks")))} AS ad_clicks, {sql.flag("is_active")} AS is_active
FROM ad_stats
"""

CODED_CALLS = """
WITH typed AS (
    SELECT *, CAST(started_at AS DATE) AS day,
           list_position(['missed', 'busy', 'voicemail', 'answered'], outcome) AS code
    FROM call_log
)
SELECT call_id, upper(CAST(is_target AS VARCHAR)) AS is_target, day AS started_at,
       if(day IS NULL, NULL, CAST(dense_rank() OVER (ORDER BY day) AS INTEGER)) AS started_at_code,
       if(code IS NULL, NULL, outcome) AS outcome, code AS outcome_code, talk_seconds,
       if(talk_seconds IS NULL, NULL, CAST(dense_rank() OVER (ORDER BY talk_seconds) AS INTEGER)) AS talk_seconds_code
FROM typed
"""

FLAT_CALLS = """
SELECT call_id, started_at, phone, talk_seconds, CAST(to_json(utm) AS VARCHAR) AS utm,
       CAST(to_json(tags) AS VARCHAR) AS tags, CAST(to_json(legs) AS VARCHAR) AS legs
FROM call_log
"""

CONTACT_HISTORY = """
SELECT call_id AS touch_id, project_id, started_at AS touched_at, phone AS contact,
       CAST(is_target AS INTEGER) AS weight, 'call' AS origin
FROM call_log
UNION ALL
SELECT visit_id, project_id, visited_at, CAST(visitor_id AS VARCHAR), page_views, 'visit' FROM site_visits
"""

UNIONED_ROWS = """
SELECT 'media_plans' AS origin, project_id, source_medium, budget, CAST(planned_clicks AS VARCHAR) AS ad_clicks
FROM media_plans
UNION ALL BY NAME SELECT 'ad_stats' AS origin, ad_clicks, device, source_medium, project_id FROM ad_stats
UNION ALL BY NAME SELECT 'call_log' AS origin, talk_seconds, project_id FROM call_log
"""

CATEGORY_CODES = """
SELECT row_id, campaign,
       CASE WHEN campaign IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY campaign) AS INTEGER) END AS campaign_code,
       device, CAST(dense_rank() OVER (ORDER BY device NULLS LAST) AS INTEGER) AS device_code
FROM ad_stats
"""

DEAL_CATEGORIES = """
SELECT change_id, p.priority, priority_code, priority_label, s.stage, stage_code
FROM crm_deals d
LEFT JOIN (VALUES ('low', 1, 'cold'), ('mid', 2, 'warm'), ('high', 3, 'hot')) p(priority, priority_code, priority_label)
       ON d.priority = p.priority
LEFT JOIN (VALUES ('new', 1), ('qualified', 2), ('viewing', 3), ('booked', 4), ('won', 5), ('lost', 6))
       s(stage, stage_code) ON d.stage = s.stage
"""

TAGGED_CALLS = f"""
SELECT call_id, client, object_name, {sql.month("started_at")} AS period_start, last_day(started_at) AS period_end
FROM call_log LEFT JOIN projects USING (project_id)
"""

FILLED_STATS = """
SELECT row_id,
       last_value(campaign_id IGNORE NULLS) OVER (ORDER BY row_id) AS campaign_id,
       last_value(device IGNORE NULLS) OVER (ORDER BY row_id) AS device,
       last_value(source_medium IGNORE NULLS) OVER (ORDER BY row_id DESC) AS source_medium
FROM ad_stats
"""


def _chunk(chunk_bytes: int) -> str:
    rows_per_chunk = f"CAST(ceil(n_rows / ceil(n_bytes / {chunk_bytes})) AS BIGINT)"
    return f"CASE WHEN n_bytes * 10 <= {chunk_bytes} * 11 THEN 1 ELSE (place - 1) // {rows_per_chunk} + 1 END"


UPLOAD_CHUNKS = f"""
SELECT row_id, {_chunk(9_000_000)} AS chunk_no, {_chunk(100_000)} AS small_chunk_no
FROM (
    SELECT row_id, row_number() OVER (ORDER BY row_id) AS place, count(*) OVER () AS n_rows,
           sum(32 + strlen(concat(campaign, source_medium, device, stat_date, impressions, ad_clicks, spend,
                                  avg_position, is_active))) OVER () AS n_bytes
    FROM ad_stats
)
"""
