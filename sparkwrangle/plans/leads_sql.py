"""DuckDB SQL equivalents of the jobs in ``leads``."""

from sparkwrangle.plans import common_sql as sql

LEAD_CELLS = f"""
WITH {sql.LEADS}
SELECT lead_id, field, text AS field_value FROM lead_fields WHERE text IS NOT NULL
"""

TYPED_LEAD_CELLS = f"""
WITH {sql.LEADS}, typed AS (
    SELECT *, CASE WHEN bool_and(kind = 'BOOLEAN') OVER same_key THEN 'boolean'
                   WHEN bool_and(kind LIKE '%BIGINT' AND TRY_CAST(text AS BIGINT) IS NOT NULL) OVER same_key
                   THEN 'bigint'
                   WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) OVER same_key THEN 'double'
                   ELSE 'string' END AS column_type
    FROM lead_fields
    WHERE text IS NOT NULL
    WINDOW same_key AS (PARTITION BY field)
)
SELECT lead_id, field, column_type,
       CASE column_type WHEN 'boolean' THEN CAST(text AS BOOLEAN) END AS bool_value,
       CASE column_type WHEN 'bigint' THEN CAST(text AS BIGINT) END AS long_value,
       CASE column_type WHEN 'double' THEN CAST(text AS DOUBLE) END AS double_value,
       CASE column_type WHEN 'string' THEN text END AS text_value
FROM typed
"""

SITE_LEADS = f"""
WITH {sql.LEADS}
SELECT lead_id, record['id'] AS record_id, record['created'] AS created, record['name'] AS lead_name,
       record['phone'] AS phone, record['email'] AS email, record['consent'] AS consent, record['utm'] AS utm
FROM leads
WHERE feed = 'site' AND list_sort(map_keys(record)) = ['consent', 'created', 'email', 'id', 'name', 'phone', 'utm']
"""

NETWORK_LEADS = f"""
WITH {sql.LEADS}
SELECT lead_id, project_id, feed, {sql.parse_leading_date("record[own[1]]")} AS created_on, record[own[2]] AS lead_name,
       record[own[4]] AS email, {sql.phone_tail("record[own[3]]")} AS phone_key,
       list_sort(list_filter(map_keys(record), lambda k: NOT list_contains(own, k))) AS extra_keys
FROM leads
JOIN (VALUES ('social', ['created', 'name', 'phone', 'email']),
             ('photo', ['created_time', 'full_name', 'phone_number', 'email'])) networks(feed, own) USING (feed)
"""

KEY_DRIFT = f"""
WITH {sql.LEADS}, months AS (
    SELECT feed, {sql.month("received_at")} AS lead_month, count(*) AS n_records FROM leads GROUP BY ALL
), sent AS (
    SELECT feed, {sql.month("received_at")} AS lead_month, field, kind,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE nullif(lower(kind), 'null') END AS value_kind
    FROM lead_fields
)
SELECT feed, lead_month, field, n_records, count(kind) AS n_present, count(*) FILTER (kind = 'NULL') AS n_null,
       coalesce(string_agg(DISTINCT value_kind, ',' ORDER BY value_kind), '') AS value_kinds
FROM months
JOIN (SELECT DISTINCT feed, field FROM sent) USING (feed)
LEFT JOIN sent USING (feed, lead_month, field)
GROUP BY ALL
"""
