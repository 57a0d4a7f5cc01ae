"""DuckDB reference queries for the jobs in ``spend``."""

from sparkwrangle.plans import common_sql as sql
from sparkwrangle.plans.cleaning_sql import VISIT_PARAMETERS
from sparkwrangle.plans.runs_sql import RUN_PERIODS

WEEKLY_PLAN_AND_ACTUAL = f"""
WITH {sql.STATS}, {sql.PLAN_DAYS}, days AS (
    SELECT plan_day AS day, project_id, source_medium, budget_day FROM plan_days
    UNION ALL BY NAME SELECT stat_day AS day, project_id, source_medium, spend FROM current_stats
)
SELECT {sql.report_week("day")} AS report_week, project_id, source_medium, coalesce(sum(budget_day), 0) AS planned,
       CAST(coalesce(sum(spend), 0) AS BIGINT) AS actual,
       CASE WHEN planned > 0.005 THEN actual / planned END AS spent_share
FROM days
WHERE {sql.in_season("day")}
GROUP BY 1, 2, 3
"""

DAILY_PACING = f"""
WITH {sql.STATS}, {sql.PLAN_DAYS}, planned AS (
    SELECT project_id, plan_day, sum(budget_day) * day(plan_day) AS planned_to_date
    FROM plan_days WHERE plan_day <= '2023-06-01' GROUP BY 1, 2
)
SELECT p.project_id, plan_day AS pace_day,
       CAST(coalesce(sum(spend) FILTER (stat_day = plan_day), 0) AS BIGINT) AS actual,
       CAST(coalesce(sum(spend), 0) AS BIGINT) AS actual_to_date, any_value(planned_to_date) AS planned_to_date
FROM planned p
LEFT JOIN current_stats s
       ON p.project_id = s.project_id AND last_day(stat_day) = last_day(plan_day) AND stat_day <= plan_day
GROUP BY 1, 2
"""

PERIOD_SPEND = f"""
WITH {sql.STATS}
SELECT run_id, period_no, period_start, period_end, CAST(coalesce(sum(spend), 0) AS BIGINT) AS spend,
       count(DISTINCT campaign_id) AS n_campaigns
FROM ({RUN_PERIODS})
JOIN job_runs r USING (run_id)
LEFT JOIN current_stats s ON r.project_id = s.project_id AND stat_day BETWEEN period_start AND period_end
WHERE script = 'weekly_report'
GROUP BY ALL
"""

CAMPAIGN_GROUP_SPEND = f"""
WITH {sql.STATS}, tagged AS (
    SELECT *, (SELECT first(rule_id ORDER BY priority, rule_id) FROM tag_rules
               WHERE rule_set = 'campaign' AND try(regexp_matches(campaign, regex))) AS rule_id
    FROM current_stats
)
SELECT project_id, {sql.month("stat_day")} AS spend_month, rule_id, count(DISTINCT campaign_id) AS n_campaigns,
       CAST(coalesce(sum(spend), 0) AS BIGINT) AS spend
FROM tagged
GROUP BY ALL
"""

CHANNEL_FUNNEL = f"""
WITH {sql.STATS}, {VISIT_PARAMETERS}, touches AS (
    SELECT project_id, source_medium, stat_day AS moment, spend AS amount FROM current_stats
    UNION ALL BY NAME
    SELECT project_id, utm_source || ' / ' || utm_medium AS source_medium, visited_at AS moment, visit_id
    FROM visit_parameters
    UNION ALL BY NAME
    SELECT project_id, utm.utm_source || ' / ' || utm.utm_medium AS source_medium, started_at AS moment, call_id
    FROM call_log
)
SELECT project_id, source_medium, {sql.month("moment")} AS funnel_month,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS spend, count(DISTINCT visit_id) AS n_visits,
       count(DISTINCT call_id) AS n_calls, spend / nullif(n_calls, 0) AS cost_per_call
FROM touches
GROUP BY 1, 2, 3
"""
