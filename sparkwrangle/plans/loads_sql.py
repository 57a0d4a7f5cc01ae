"""DuckDB SQL equivalents of the jobs in ``loads``."""

from sparkwrangle.plans import common_sql as sql

CALLS_BY_CLIENT = f"""
SELECT client, {sql.month("started_at")} AS call_month, count(*) AS n_calls,
       count(*) FILTER (outcome = 'answered') AS n_answered, CAST(sum(talk_seconds) AS BIGINT) AS talk_seconds
FROM (SELECT DISTINCT ON (call_id) * FROM call_log) LEFT JOIN projects USING (project_id)
GROUP BY ALL
"""

WAREHOUSE_AUDIT = """
WITH recent AS (SELECT * FROM ad_stats WHERE loaded_at >= '2023-05-01'), stored AS (
    SELECT 1 AS load_no, * FROM ad_stats WHERE loaded_at < '2023-01-01'
    UNION ALL SELECT 2, * FROM ad_stats
    UNION ALL SELECT 3, * FROM recent
    UNION ALL SELECT 3, * FROM ad_stats WHERE NOT EXISTS (FROM recent)
)
SELECT load_no, project_id, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       CAST(coalesce(sum(strlen(campaign)), 0) AS BIGINT) AS campaign_bytes
FROM stored
GROUP BY ALL
"""

DAY_PARTITIONS = """
SELECT CAST(started_at AS DATE) AS partition_day, count(*) AS n_rows, count(DISTINCT call_id) AS n_calls,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM call_log
GROUP BY ALL
"""

DATABASE_AUDIT = """
WITH stored AS (
    SELECT unnest([1, 2, 2]) AS load_no, 7 AS n_columns, * FROM media_plans
    UNION ALL SELECT 3, 4, * FROM media_plans WHERE budget IS NOT NULL
)
SELECT load_no, project_id, n_columns, count(*) AS n_rows, count(note) AS n_notes,
       CAST(coalesce(sum(strlen(note)), 0) AS BIGINT) AS note_bytes, max(budget) AS max_budget
FROM stored
GROUP BY ALL
"""

CONTACTS_IN_RANGE = """
SELECT table_name, project_id, count(*) AS n_rows, min(moment) AS first_at, max(moment) AS last_at
FROM (
    SELECT 'call_log' AS table_name, project_id, started_at AS moment FROM call_log
    UNION ALL SELECT 'site_visits', project_id, visited_at FROM site_visits
)
WHERE moment >= '2023-01-09 09:00:00' AND moment < '2023-04-01'
GROUP BY ALL
"""
