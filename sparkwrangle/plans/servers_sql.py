"""DuckDB reference queries for the jobs in ``servers``. Input files must have balanced quotes."""

from sparkwrangle.plans import common_sql as sql

# After splitting on quotes, every second segment is quoted text. In the unquoted segments, delimiters and line
# endings are replaced with control characters 31 and 30, which are then used to split fields and records.
PARSED_FILES = rf"""
texts AS (
    SELECT export_id, project_id, {sql.strip_bom("body")} AS text, split_part(text, chr(10), 1) AS first_line
    FROM server_files WHERE text <> ''
), marked AS (
    SELECT export_id, project_id, separator, string_split(regexp_replace(array_to_string(list_transform(
        string_split(text, '"'),
        lambda piece, i: if(i % 2 = 0, piece, regexp_replace(replace(piece, separator, chr(31)), '\r?\n', chr(30), 'g'))
    ), '"'), '\x1E$', ''), chr(30)) AS pieces
    FROM (SELECT *, {sql.detect_delimiter("first_line")} AS separator FROM texts)
), split AS (
    SELECT export_id, project_id, separator, generate_subscripts(pieces, 1) AS record_no, list_transform(
        string_split(unnest(pieces), chr(31)),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), trim(f, ' '))
    ) AS fields
    FROM marked
), heads AS (
    SELECT export_id, separator, fields AS head,
           NOT list_bool_or(list_transform(fields, lambda f: {sql.is_number("f")})) AS has_header
    FROM split WHERE record_no = 1
), records AS (
    SELECT export_id, project_id, head, has_header,
           list_transform(fields, lambda f: nullif(nullif(f, ''), 'NA')) AS fields
    FROM split JOIN heads USING (export_id)
    WHERE (record_no > 1 OR NOT has_header) AND len(fields) = len(head)
)"""


def _parse_date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


def _parse_integer(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS INTEGER) END"


def _field_by_name(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


TRAFFIC = f"""
WITH {PARSED_FILES}
SELECT export_id, project_id, {_parse_date(_field_by_name("report_day"))} AS report_day, {_field_by_name("channel")} AS channel,
       {_parse_integer(_field_by_name("sessions"))} AS sessions, {sql.number(_field_by_name("revenue"))} AS revenue,
       CASE {_field_by_name("paid")} WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS paid, {_field_by_name("remark")} AS remark
FROM (
    SELECT *, if(has_header, head, ['report_day', 'channel', 'sessions', 'revenue', 'paid', 'remark']) AS names
    FROM records
)
"""

FILE_LAYOUTS = f"""
WITH {PARSED_FILES}, types AS (
    SELECT export_id, column_no,
           CASE WHEN bool_and(v IN ('TRUE', 'FALSE')) THEN 'boolean'
                WHEN bool_and({_parse_integer("v")} IS NOT NULL) THEN 'int'
                WHEN bool_and({sql.is_number("v")}) THEN 'double'
                WHEN bool_and({_parse_date("v")} IS NOT NULL) THEN 'date' ELSE 'string' END AS column_type
    FROM (SELECT export_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS v FROM records)
    WHERE v IS NOT NULL
    GROUP BY ALL
)
SELECT export_id, CAST(column_no AS INTEGER) AS column_no, separator, has_header,
       if(has_header, head[column_no], 'V' || column_no) AS column_name, coalesce(column_type, 'boolean') AS column_type
FROM (SELECT *, generate_subscripts(head, 1) AS column_no FROM heads) LEFT JOIN types USING (export_id, column_no)
"""

DOWNLOAD_OUTCOMES = """
SELECT export_id, string_split(url, '/')[-1] AS file_name, body IS NOT NULL AND file_name <> '' AS success,
       CASE WHEN success THEN strlen(body) END AS n_bytes, CASE WHEN success THEN sha256(body) END AS sha256,
       CASE WHEN file_name = '' THEN 'the file has no name'
            WHEN body IS NULL THEN 'FileNotFoundError: the file is gone' END AS error_text
FROM server_files
"""
