"""DuckDB reference queries for the jobs in ``sheets``."""

from sparkwrangle.plans import common_sql as sql

_CLEAN_ROWS = f"""
clean_rows AS (SELECT * REPLACE (list_transform(cells, lambda c: {sql.cell("c")}) AS cells) FROM sheet_rows)"""

FACT_ROWS = f"""
WITH {_CLEAN_ROWS}
SELECT sheet_id, row_no, project_id, {sql.parse_leading_date("cells[1]")} AS fact_date, cells[2] AS placement,
       {sql.truncate_to_int(sql.number("cells[3]"))} AS airings, {sql.number("cells[4]")} AS rate, {sql.flag("cells[5]")} AS paid
FROM clean_rows
WHERE tab_name = 'fact' AND row_no > 1 AND sheet_id IN (
    SELECT sheet_id FROM clean_rows
    WHERE tab_name = 'fact' AND row_no = 1
      AND cells[1:5] IS NOT DISTINCT FROM ['Дата', 'Площадка', 'Выходы', 'Ставка', 'Оплачено']
)
"""

DAILY_SHEET_PLAN = f"""
WITH {_CLEAN_ROWS}, filled AS (
    SELECT sheet_id, cells[2] AS source_medium, {sql.parse_rounded_int("cells[3]")} AS budget,
           last_value(cells[1] IGNORE NULLS) OVER (PARTITION BY sheet_id ORDER BY row_no) AS month_cell
    FROM clean_rows
    WHERE tab_name = 'plan' AND row_no > 1
), months AS (
    SELECT sheet_id, source_medium, {sql.month(sql.parse_leading_date("month_cell"))} AS first_day, sum(budget) AS total
    FROM filled WHERE budget IS NOT NULL GROUP BY ALL
)
SELECT sheet_id, source_medium, {sql.explode_days("first_day", "last_day(first_day)")} AS plan_day,
       total / day(last_day(first_day)) AS budget_day
FROM months
"""

HEADER_DRIFT = """
WITH headers AS (
    SELECT sheet_id, list_filter(cells, lambda c: c <> '') AS names,
           ['Дата', 'Площадка', 'Выходы', 'Ставка', 'Оплачено', 'Заметка'] AS expected
    FROM sheet_rows
    WHERE tab_name = 'fact' AND row_no = 1
)
SELECT sheet_id, list_filter(expected, lambda n: n NOT IN names) AS missing_names,
       list_filter(firsts, lambda n: n NOT IN expected) AS extra_names,
       list_filter(firsts, lambda n: len(list_filter(names, lambda other: other = n)) > 1) AS repeated_names,
       list_filter(firsts, lambda n: n IN expected) = list_filter(expected, lambda n: n IN names) AS in_order
FROM (SELECT *, list_filter(names, lambda n, i: list_position(names, n) = i) AS firsts FROM headers)
"""

NAMED_CELLS = f"""
WITH cells AS (
    SELECT sheet_id, tab_name, row_no, CAST(column_no AS INTEGER) AS column_no, {sql.cell("raw")} AS cell_value,
           row_no = min(row_no) OVER (PARTITION BY sheet_id, tab_name) AS in_header
    FROM (SELECT *, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS raw FROM sheet_rows)
    WHERE cell_value IS NOT NULL
), headers AS (
    SELECT sheet_id, tab_name, column_no, cell_value AS title,
           count(*) OVER (PARTITION BY sheet_id, tab_name, cell_value) AS uses
    FROM cells WHERE in_header
)
SELECT sheet_id, tab_name, row_no, column_no, if(uses = 1, title, concat(title, '...', column_no)) AS column_name,
       cell_value
FROM cells LEFT JOIN headers USING (sheet_id, tab_name, column_no)
WHERE NOT in_header
"""
