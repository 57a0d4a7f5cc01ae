"""DuckDB reference queries for the jobs in ``budgets``."""

from sparkwrangle.plans import common_sql as sql

DAILY_PLAN = f"""
SELECT {sql.explode_days("first_day", "last_day(first_day)")} AS plan_day, project_id, source_medium,
       budget / month_length AS budget_day, planned_clicks / month_length AS planned_clicks_day, month_length
FROM (
    SELECT DISTINCT project_id, source_medium, {sql.month("plan_month")} AS first_day, budget, planned_clicks,
           CAST(day(last_day(plan_month)) AS INTEGER) AS month_length
    FROM media_plans
)
"""

DAILY_PLAN_WITH_LINES = f"""
SELECT d.*, plan_id, plan_month, budget, planned_clicks, note
FROM ({DAILY_PLAN}) d
JOIN media_plans p ON d.project_id = p.project_id AND d.source_medium IS NOT DISTINCT FROM p.source_medium
                  AND last_day(plan_day) = last_day(plan_month)
"""

WEEKLY_PLAN = f"""
WITH {sql.PLAN_DAYS}
SELECT {sql.report_week("plan_day")} AS report_week, project_id, source_medium, sum(budget_day) AS planned_budget,
       CAST(count(DISTINCT plan_day) AS INTEGER) AS n_days
FROM plan_days
WHERE {sql.in_season("plan_day")}
GROUP BY ALL
"""

PROJECT_CALENDARS = f"""
WITH days AS (
    SELECT project_id, control_day, coalesce(control_lag, 2) AS lag,
           {sql.explode_days("coalesce(start_date, '2022-09-01')", "coalesce(end_date, '2023-06-01')")} AS calendar_date
    FROM projects
    WHERE lower(control_day) IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')
), marked AS (
    SELECT *, CASE WHEN lower(dayname(calendar_date + lag)) = lower(control_day) THEN calendar_date END AS mark
    FROM days
)
SELECT project_id, calendar_date,
       coalesce(min(mark) OVER (PARTITION BY project_id ORDER BY calendar_date DESC),
                max(mark) OVER (PARTITION BY project_id)) AS cutoff_date,
       cutoff_date + lag AS report_week
FROM marked
"""
