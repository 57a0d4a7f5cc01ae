"""DuckDB reference queries for the jobs in ``ad_stats``."""

from sparkwrangle.plans import common_sql as sql

REPAIRED_STATS = f"""
WITH {sql.STATS}
SELECT row_id, project_id, campaign_id, source_medium, device, stat_day,
       {sql.parse_count("impressions")} AS impressions, {sql.parse_count("ad_clicks")} AS ad_clicks,
       spend, {sql.flag("is_active")} AS is_active
FROM dated_stats
"""

CURRENT_STATS = f"""
WITH {sql.STATS}
SELECT project_id, campaign_id, device, stat_day, row_id, loaded_at, spend FROM current_stats
"""

RELOADED_STATS = f"""
WITH {sql.STATS}
SELECT row_id, project_id, campaign_id, device, stat_day, spend
FROM (
    SELECT * FROM dated_stats WHERE loaded_at < '2023-03-01' AND stat_day NOT BETWEEN '2023-02-01' AND '2023-03-15'
    UNION ALL
    SELECT * FROM current_stats WHERE stat_day BETWEEN '2023-02-01' AND '2023-03-15'
)
"""

MISSING_DAYS = f"""
WITH {sql.STATS}, days AS (SELECT DISTINCT campaign_id, stat_day FROM dated_stats)
SELECT a.campaign_id, a.stat_day + 1 AS gap_start, b.stat_day - 1 AS gap_end,
       CAST(b.stat_day - a.stat_day - 1 AS INTEGER) AS n_days
FROM days a ASOF JOIN days b ON a.campaign_id = b.campaign_id AND a.stat_day < b.stat_day
WHERE n_days > 0
"""

RESTATEMENT_DELAYS = f"""
WITH {sql.STATS}, originals AS (
    SELECT row_id, first_value(spend) OVER (
        PARTITION BY project_id, campaign_id, device, stat_day ORDER BY loaded_at, row_id
    ) AS original
    FROM dated_stats
)
SELECT CAST(CAST(loaded_at AS DATE) - stat_day AS INTEGER) AS delay_days, count(*) AS n_figures,
       count(*) FILTER (spend IS DISTINCT FROM original) AS n_restated,
       CAST(sum(abs(CAST(coalesce(spend, 0) AS BIGINT) - coalesce(original, 0))) AS BIGINT) AS spend_moved
FROM current_stats JOIN originals USING (row_id)
GROUP BY ALL
"""
