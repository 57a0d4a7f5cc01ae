"""DuckDB reference queries for the jobs in ``runs``."""

from sparkwrangle.plans import common_sql as sql

RUN_PERIODS = f"""
WITH runs AS (SELECT run_id, CAST(started_at AS DATE) - 1 AS as_of, {sql.month("as_of")} AS first_day FROM job_runs)
SELECT run_id, 1 AS period_no, as_of, {sql.month("first_day - 1")} AS period_start, first_day - 1 AS period_end
FROM runs
UNION ALL
SELECT run_id, 2, as_of, first_day, as_of FROM runs
"""

TYPED_ARGUMENTS = f"""
WITH arguments AS (
    SELECT run_id, split_part(token, '=', 1) AS arg_name,
           CASE WHEN contains(token, '=') THEN substr(token, length(arg_name) + 2) END AS text
    FROM (SELECT run_id, unnest(args) AS token, generate_subscripts(args, 1) AS place FROM job_runs)
    WHERE arg_name <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, arg_name ORDER BY place DESC) = 1
)
SELECT run_id, arg_name, CASE text WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS bool_value,
       {sql.number(sql.trim_whitespace("text"))} AS number_value,
       CASE WHEN bool_value IS NULL AND number_value IS NULL THEN text END AS text_value
FROM arguments
"""

CHUNK_OUTCOMES = """
WITH outcomes AS (
    SELECT run_id, CAST(chunk_no AS INTEGER) AS chunk_no, chunk.n_rows, coalesce(chunk.success, false) AS success
    FROM (SELECT run_id, unnest(chunks) AS chunk, generate_subscripts(chunks, 1) AS chunk_no FROM job_runs)
)
SELECT *, TRY_CAST(round_even(100e0 * n_rows / nullif(sum(n_rows) OVER run, 0), 0) AS INTEGER) AS share_pct,
       CAST(count(*) OVER run AS INTEGER) AS n_chunks,
       CAST(count(*) FILTER (success) OVER run AS INTEGER) AS n_succeeded,
       CAST(round_even(1000e0 * n_succeeded / n_chunks, 0) / 10 AS DECIMAL(4, 1)) AS success_pct
FROM outcomes
WINDOW run AS (PARTITION BY run_id)
"""
