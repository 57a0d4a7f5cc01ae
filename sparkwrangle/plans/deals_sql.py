"""DuckDB SQL equivalents of the jobs in ``deals``."""

from sparkwrangle.plans import common_sql as sql

FILLED_CHANGES = """
SELECT change_id, deal_id, last_value(stage IGNORE NULLS) OVER earlier AS stage,
       last_value(phone IGNORE NULLS) OVER earlier AS phone, last_value(d.amount IGNORE NULLS) OVER earlier AS amount,
       last_value(d.amount IGNORE NULLS) OVER later AS next_amount
FROM crm_deals d
WINDOW earlier AS (PARTITION BY deal_id ORDER BY changed_at, change_id),
       later AS (PARTITION BY deal_id ORDER BY changed_at DESC, change_id DESC)
"""

WEEKLY_STAGES = f"""
WITH states AS (
    SELECT CAST(cutoff AS DATE) + 2 AS report_week, deal_id, {sql.last_stated("project_id")} AS project_id,
           {sql.last_stated("stage")} AS stage, {sql.last_stated("amount")} AS amount
    FROM generate_series(DATE '2022-09-06', DATE '2023-05-30', INTERVAL 7 DAY) cutoffs(cutoff)
    JOIN crm_deals ON CAST(changed_at AS DATE) <= cutoff
    GROUP BY 1, 2
)
SELECT report_week, project_id, stage, count(*) AS n_deals, CAST(sum(amount) AS DECIMAL(24, 2)) AS amount
FROM states
GROUP BY ALL
"""

SAVED_SNAPSHOTS = """
SELECT snapshot_date, deal_id, change_id, stage, amount
FROM (VALUES (DATE '2022-12-31'), (DATE '2023-03-31'), (DATE '2023-05-31')) days(snapshot_date)
JOIN crm_deals ON extracted_on <= snapshot_date
QUALIFY row_number() OVER (PARTITION BY snapshot_date, deal_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND (snapshot_date <> '2023-03-31' OR amount IS NOT NULL)
"""

RESTORED_SNAPSHOTS = """
WITH quarters AS (
    SELECT last_day(date_trunc('quarter', extracted_on) + INTERVAL 2 MONTH) AS quarter_end FROM crm_deals
), chosen AS (
    SELECT 'max' AS restore_mode, max(quarter_end) AS snapshot_date FROM quarters
    UNION ALL SELECT 'min', min(quarter_end) FROM quarters
)
SELECT restore_mode, deal_id, snapshot_date, count(*) AS n_changes, max(changed_at) AS last_changed_at
FROM chosen JOIN crm_deals ON extracted_on <= snapshot_date
GROUP BY ALL
"""


def _state_as_of(day: str) -> str:
    aggregates = ", ".join(
        f"{sql.last_stated(name)} AS {name}" for name in ("stage", "priority", "amount")
    )
    return f"SELECT deal_id, {aggregates} FROM crm_deals WHERE extracted_on <= '{day}' GROUP BY deal_id"


DEAL_DIFFERENCES = f"""
SELECT n.deal_id, if(o.deal_id IS NULL, 'added', 'changed') AS change_kind, o.stage AS old_stage, n.stage AS new_stage,
       o.priority AS old_priority, n.priority AS new_priority, o.amount AS old_amount, n.amount AS new_amount
FROM ({_state_as_of("2023-03-31")}) n LEFT JOIN ({_state_as_of("2023-02-28")}) o ON n.deal_id = o.deal_id
WHERE (o.deal_id, o.stage, o.priority, o.amount) IS DISTINCT FROM (n.deal_id, n.stage, n.priority, n.amount)
"""
