"""DuckDB SQL equivalents of the jobs in ``contacts``."""

from sparkwrangle.plans import common_sql as sql

CALLS_AND_LEADS = f"""
{sql.LEADS}, lead_phones AS (
    SELECT lead_id, project_id, received_at, if(record['phone'] IS NULL, 'phone_number', 'phone') AS source_key,
           CASE WHEN kinds[source_key] IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN {sql.phone_key("record[source_key]")} END AS phone_key
    FROM leads
), calls AS (
    SELECT DISTINCT call_id, project_id, started_at, {sql.phone_key("phone")} AS phone_key FROM call_log
)"""

UNIQUE_CONTACTS = f"""
WITH {CALLS_AND_LEADS}, touches AS (
    SELECT project_id, phone_key, 'call' AS kind, call_id AS id, started_at AS moment FROM calls
    UNION ALL SELECT project_id, phone_key, 'lead', lead_id, received_at FROM lead_phones
)
SELECT project_id, phone_key, first(kind ORDER BY moment, kind, id) AS first_kind,
       first(id ORDER BY moment, kind, id) AS first_id, min(moment) AS first_at, max(moment) AS last_at,
       count(*) FILTER (kind = 'call') AS n_calls, count(*) FILTER (kind = 'lead') AS n_leads
FROM touches
WHERE project_id IS NOT NULL AND phone_key IS NOT NULL
GROUP BY ALL
"""

MATCHED_LEADS = f"""
WITH {CALLS_AND_LEADS}, changes AS (SELECT *, {sql.phone_key("phone")} AS phone_key FROM crm_deals)
SELECT lead_id, phone_key,
       (SELECT first(call_id ORDER BY started_at, call_id) FROM calls c
        WHERE c.project_id = l.project_id AND c.phone_key = l.phone_key AND started_at >= received_at) AS next_call_id,
       (SELECT count(*) FROM calls c WHERE c.project_id = l.project_id AND c.phone_key = l.phone_key) AS n_calls,
       (SELECT first(deal_id ORDER BY changed_at, change_id) FROM changes d
        WHERE d.project_id = l.project_id AND d.phone_key = l.phone_key) AS deal_id
FROM lead_phones l
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT deal_id, {sql.phone_key("phone")} AS contact FROM crm_deals
    UNION
    SELECT deal_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM crm_deals WHERE contains(email, '@')
), reached(deal_id, other) AS (
    SELECT deal_id, deal_id FROM contacts
    UNION
    SELECT r.deal_id, b.deal_id FROM reached r JOIN contacts a ON a.deal_id = r.other JOIN contacts b USING (contact)
)
SELECT deal_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY deal_id
"""

EXACT_DISTINCT_CALLERS = f"""
SELECT project_id, call_month, count(DISTINCT phone_key) AS n_callers
FROM (SELECT project_id, {sql.month("started_at")} AS call_month, {sql.phone_key("phone")} AS phone_key FROM call_log)
WHERE project_id IS NOT NULL AND phone_key IS NOT NULL
GROUP BY CUBE (project_id, call_month)
HAVING count(*) > 0
"""
