"""DuckDB reference query for the job in ``attribution``."""

from sparkwrangle.plans import common_sql as sql
from sparkwrangle.plans.contacts_sql import CALLS_AND_LEADS


def _utm_string(key: str) -> str:
    return f"CASE WHEN json_type(utm, '$.{key}') = 'VARCHAR' THEN utm ->> '$.{key}' END"


CHANNEL_REVENUE = f"""
WITH {sql.STATS}, {CALLS_AND_LEADS}, touches AS (
    SELECT project_id, phone_key, started_at AS moment, 'call' AS kind, call_id AS id, channel
    FROM calls JOIN (SELECT call_id, utm.utm_source || ' / ' || utm.utm_medium AS channel FROM call_log) USING (call_id)
    UNION ALL
    SELECT project_id, phone_key, received_at, 'lead', lead_id, {_utm_string("source")} || ' / ' || {_utm_string("medium")}
    FROM lead_phones
    JOIN (SELECT lead_id, if(kinds['utm'] = 'OBJECT', record['utm'], NULL) AS utm FROM leads) USING (lead_id)
), deals AS (
    SELECT deal_id, {sql.last_stated("project_id")} AS project_id, {sql.last_stated("stage")} AS last_stage,
           {sql.last_stated("amount")} AS amount, min(changed_at) FILTER (stage = 'won') AS won_at,
           list({sql.phone_key("phone")}) AS phone_keys
    FROM crm_deals
    GROUP BY deal_id
), entries AS (
    SELECT project_id, deal_id, amount, (
        SELECT first(channel ORDER BY moment, kind, id) FROM touches t
        WHERE t.project_id = d.project_id AND list_contains(phone_keys, phone_key) AND moment <= won_at
          AND channel IS NOT NULL
    ) AS source_medium
    FROM deals d WHERE last_stage = 'won' AND project_id IS NOT NULL
    UNION ALL BY NAME SELECT project_id, source_medium, spend AS spent FROM current_stats
)
SELECT project_id, source_medium, CAST(coalesce(sum(spent), 0) AS BIGINT) AS spend, count(deal_id) AS n_deals,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24, 2)) AS revenue, spend / nullif(n_deals, 0) AS cost_per_deal
FROM entries
GROUP BY 1, 2
"""
