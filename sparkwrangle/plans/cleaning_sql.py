"""DuckDB reference queries for the jobs in ``cleaning``."""

from sparkwrangle.plans import common_sql as sql

PHONE_KEYS = f"""
SELECT call_id, {sql.phone_tail("phone")} AS phone_key, {sql.phone_tail("phone", 4)} AS phone_tail FROM call_log
"""

PARSED_COUNTS = f"""
SELECT row_id, {sql.parse_count("impressions")} AS impressions, {sql.parse_count("ad_clicks")} AS ad_clicks
FROM ad_stats
"""

ROUNDED_AMOUNTS = f"""
SELECT row_id, {sql.parse_rounded_int("spend")} AS amount,
       CASE WHEN strlen(spend) = length(spend) THEN amount END AS amount_ascii
FROM ad_stats
"""

PATTERN_COUNTS = """
SELECT row_id,
       CAST(len(regexp_extract_all(label, '_')) AS INTEGER) AS n_underscores,
       CAST(len(regexp_extract_all(label, '[0-9]+')) AS INTEGER) AS n_numbers,
       CAST(len(regexp_extract_all(label, '[А-Яа-яЁё]+')) AS INTEGER) AS n_russian_words,
       CAST(length(label) AS INTEGER) AS n_any
FROM (SELECT row_id, coalesce(campaign, '') AS label FROM ad_stats)
"""

LOAD_DAY_KEYS = """
SELECT row_id, CAST(CAST(loaded_at AS DATE) - DATE '1970-01-01' AS VARCHAR) AS day_key FROM ad_stats
"""


def _url_parameter(key: str) -> str:
    token = f"list_filter(tokens, lambda t: split_part(t, '=', 1) = '{key}')[-1]"
    return f"substr(nullif({token}, '{key}'), {len(key) + 2})"


# CTE that returns every visit with the query parameters of its landing URL.
VISIT_PARAMETERS = rf"""
visit_parameters AS (
    SELECT *, {_url_parameter("utm_source")} AS utm_source, {_url_parameter("utm_medium")} AS utm_medium,
           {_url_parameter("utm_campaign")} AS utm_campaign, {_url_parameter("utm_content")} AS utm_content,
           {_url_parameter("rooms")} AS rooms
    FROM (SELECT *, string_split(regexp_extract(landing_url, '^[^#?]*\?([^#]*)', 1), '&') AS tokens FROM site_visits)
)"""

URL_PARAMETERS = f"""
WITH {VISIT_PARAMETERS}
SELECT visit_id, utm_source, utm_medium, utm_campaign, utm_content, {sql.number("rooms")} AS rooms
FROM visit_parameters
"""

CLICK_RATES = """
WITH checked AS (
    SELECT row_id, ad_clicks, impressions,
           replace(ad_clicks, chr(160), '') AS clicks, replace(impressions, chr(160), '') AS views,
           CASE WHEN regexp_full_match(clicks || '/' || views, '[0-9]{1,9}/[0-9]{1,9}') IS NOT TRUE
                THEN 'Error: bad number'
                WHEN CAST(views AS INTEGER) = 0 THEN 'Error: no impressions' END AS error_text
    FROM ad_stats
)
SELECT row_id, ad_clicks, impressions, error_text IS NULL AS success,
       CASE WHEN success THEN CAST(clicks AS DOUBLE) / CAST(views AS DOUBLE) END AS click_rate, error_text
FROM checked
"""
