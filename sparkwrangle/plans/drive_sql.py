"""DuckDB SQL equivalents of the jobs in ``drive``."""

from sparkwrangle.plans import common_sql as sql

SPEND_FILES = rf"""
SELECT file_id, project_id, file_name, lower(regexp_extract(file_name, '\.([A-Za-z0-9]+)$', 1)) AS extension,
       meta.created_at, modified_at, meta.size_bytes, meta.owners[1].display_name AS owner_name,
       mime_type IN {sql.TEXT_TYPES} AS is_readable
FROM drive_files
WHERE regexp_matches(file_name, 'spend_.*\.(csv|tsv|txt|xlsx)', 'i')
"""

SELECTED_FILES = """
WITH candidates AS (
    SELECT project_id, unnest(['newest', 'oldest', 'first']) AS selection, file_id, file_name, modified_at
    FROM drive_files
    WHERE file_name ILIKE '%.csv' OR file_name ILIKE '%.txt'
)
SELECT *, count(*) OVER (PARTITION BY project_id, selection) AS n_candidates
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY project_id, selection
    ORDER BY CASE selection WHEN 'newest' THEN -1 WHEN 'oldest' THEN 1 ELSE 0 END * epoch_us(modified_at), file_id
) = 1
"""

NEWEST_EXPORT_LINES = f"""
WITH picks AS (
    SELECT project_id, file_id, list_filter({sql.split_lines("body")}, lambda line: line <> '') AS kept,
           if(file_name ILIKE '%.csv', ';', {sql.detect_delimiter("body")}) AS separator
    FROM drive_files
    WHERE contains(lower(file_name), 'spend_')
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY modified_at DESC, file_id) = 1
        AND mime_type IN {sql.TEXT_TYPES}
), split AS (
    SELECT project_id, file_id, generate_subscripts(kept, 1) AS line_no, string_split(unnest(kept), separator) AS fields
    FROM picks
)
SELECT project_id, file_id, CAST(line_no AS INTEGER) AS line_no,
       list_transform(generate_series(1, width), lambda i: {sql.cell("fields[i]")}) AS cells
FROM (SELECT *, max(len(fields)) OVER (PARTITION BY file_id) AS width FROM split)
"""

EXPORTED_SPEND = f"""
WITH split AS (
    SELECT file_id, project_id, CAST(generate_subscripts(all_lines, 1) AS INTEGER) AS line_no,
           list_transform(string_split(unnest(all_lines), ';'), lambda field: {sql.cell("field")}) AS cells
    FROM (SELECT *, {sql.split_lines("body")} AS all_lines FROM drive_files)
    WHERE mime_type = 'text/csv' AND contains(lower(file_name), 'spend_')
), headers AS (
    SELECT file_id, min(line_no) AS header_no, arg_min(cells, line_no) AS header
    FROM split WHERE list_contains(cells, 'Дата') GROUP BY file_id
)
SELECT file_id, line_no, project_id, {sql.parse_leading_date("cells[list_position(header, 'Дата')]")} AS spend_date,
       cells[list_position(header, 'Площадка')] AS placement,
       {sql.parse_rounded_int("cells[list_position(header, 'Показы')]")} AS impressions,
       {sql.parse_rounded_int("cells[list_position(header, 'Расход')]")} AS spend
FROM split JOIN headers USING (file_id)
WHERE line_no > header_no AND len(cells) <= len(header) AND spend_date IS NOT NULL
"""
