"""DuckDB SQL equivalents of the jobs in ``quality``."""

from sparkwrangle.plans import common_sql as sql

CAST_LOSSES = f"""
WITH classified AS (
    SELECT source_medium, column_name, text, count(*) OVER (PARTITION BY source_medium, column_name, text) AS frequency,
           CASE WHEN coalesce({sql.trim_whitespace("text")}, '') = '' THEN 'blank'
                WHEN {sql.is_number(sql.trim_whitespace("text"))} THEN 'plain'
                WHEN {sql.is_number(sql.normalise_number_text("text"))} THEN 'rescued' ELSE 'lost' END AS class
    FROM ad_stats UNPIVOT INCLUDE NULLS (text FOR column_name IN (impressions, ad_clicks, spend, avg_position))
)
SELECT source_medium, column_name, count(*) AS n_rows,
       count(*) FILTER (class = 'blank') AS n_blank, count(*) FILTER (class = 'plain') AS n_plain,
       count(*) FILTER (class = 'rescued') AS n_rescued, count(*) FILTER (class = 'lost') AS n_lost,
       first(text ORDER BY frequency DESC, text) FILTER (class = 'lost') AS commonest_lost
FROM classified
GROUP BY ALL
"""
