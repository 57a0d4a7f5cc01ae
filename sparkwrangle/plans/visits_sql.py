"""DuckDB reference queries for the jobs in ``visits``."""

from sparkwrangle.plans.budgets_sql import PROJECT_CALENDARS

WEEKLY_TRAFFIC = f"""
WITH visits AS (
    SELECT *, CAST(visited_at AS DATE) AS calendar_date
    FROM site_visits
    QUALIFY row_number() OVER (PARTITION BY visit_id, project_id, calendar_date ORDER BY page_views DESC) = 1
)
SELECT project_id, report_week, count(*) AS n_visits, CAST(coalesce(sum(page_views), 0) AS BIGINT) AS page_views,
       count(*) FILTER (page_views = 1) AS n_bounces
FROM visits LEFT JOIN ({PROJECT_CALENDARS}) USING (project_id, calendar_date)
GROUP BY ALL
"""
