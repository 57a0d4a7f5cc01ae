"""Shared DuckDB SQL fragments for the ``*_sql`` modules. Each function takes and returns an SQL expression."""

SPACE = r"[ \t\n\v\f\r]"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TEXT_TYPES = "('text/csv', 'text/plain', 'text/tab-separated-values')"


def is_number(text: str) -> str:
    return f"regexp_full_match({text}, '{NUMBER}')"


def number(text: str) -> str:
    return f"CASE WHEN {is_number(text)} AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def strip_non_ascii(text: str) -> str:
    return rf"regexp_replace(replace({text}, '−', '-'), '[^\x00-\x7F]', '', 'g')"


def normalise_number_text(text: str) -> str:
    return f"replace(regexp_replace({strip_non_ascii(text)}, '{SPACE}', '', 'g'), ',', '.')"


def truncate_to_int(value: str) -> str:
    return f"nullif(TRY_CAST(trunc({value}) AS INTEGER), -2147483648)"


def parse_count(text: str) -> str:
    return truncate_to_int(number(trim_whitespace(strip_non_ascii(text))))


def parse_rounded_int(text: str) -> str:
    return truncate_to_int(f"round_even({number(normalise_number_text(text))}, 0)")


def flag(text: str) -> str:
    return (
        f"CASE WHEN {text} IN ('TRUE', 'true', 'True', 'T') THEN true "
        f"WHEN {text} IN ('FALSE', 'false', 'False', 'F') THEN false END"
    )


def parse_leading_date(text: str) -> str:
    date_prefix = rf"regexp_extract({text}, '^\d{{4}}(-\d\d?-\d\d?|/\d\d?/\d\d?)')"
    return f"CAST(try_strptime(replace({date_prefix}, '/', '-'), '%Y-%m-%d') AS DATE)"


def month(timestamp: str) -> str:
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def explode_days(start_date: str, end_date: str) -> str:
    return f"CAST(unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY)) AS DATE)"


def in_season(day: str) -> str:
    return f"{day} BETWEEN DATE '2022-09-01' AND DATE '2023-06-01'"


def report_week(day: str) -> str:
    return f"least({day} + CAST((9 - isodow({day})) % 7 + 2 AS INTEGER), DATE '2023-06-01')"


def phone_tail(text: str, length: int = 10) -> str:
    return f"right(regexp_replace({text}, '[-+()]|{SPACE}', '', 'g'), {length})"


def phone_key(text: str) -> str:
    return f"nullif(regexp_extract({phone_tail(text)}, '^[0-9]{{10}}$'), '')"


def cell(text: str) -> str:
    return f"nullif(trim({text}, ' '), '')"


def strip_bom(text: str) -> str:
    return rf"regexp_replace({text}, '^\x{{FEFF}}', '')"


def split_lines(text: str) -> str:
    return rf"regexp_split_to_array({strip_bom(text)}, '\r?\n')"


def detect_delimiter(text: str) -> str:
    candidates = "[',', chr(9), '|', ';']"
    counts = f"list_transform({candidates}, lambda s: length({text}) - length(replace({text}, s, '')))"
    return f"{candidates}[list_position({counts}, list_max({counts}))]"


def last_stated(column: str) -> str:
    return (
        f"last({column} ORDER BY changed_at, change_id) FILTER ({column} IS NOT NULL)"
    )


# CTEs: ad stats rows with a campaign and a valid date, and the same rows deduplicated to the latest restatement.
STATS = f"""
dated_stats AS (
    SELECT * REPLACE ({parse_rounded_int("spend")} AS spend), {parse_leading_date("stat_date")} AS stat_day
    FROM ad_stats
    WHERE campaign_id IS NOT NULL AND stat_day IS NOT NULL
), current_stats AS (
    SELECT * FROM dated_stats
    QUALIFY row_number() OVER (
        PARTITION BY project_id, campaign_id, device, stat_day ORDER BY loaded_at DESC, row_id DESC
    ) = 1
)"""

# CTE: each media plan row's budget, allocated evenly across the days of its month.
PLAN_DAYS = f"""
plan_days AS (
    SELECT project_id, source_medium, budget / day(last_day(plan_month)) AS budget_day,
           {explode_days(month("plan_month"), "last_day(plan_month)")} AS plan_day
    FROM media_plans
    WHERE plan_month IS NOT NULL AND budget IS NOT NULL
)"""

# CTEs: the top-level fields of all lead records, and the non-empty records as maps.
LEADS = """
lead_fields AS (
    SELECT lead_id, project_id, feed, received_at, e.key AS field, e.value ->> '$' AS text, e.type AS kind
    FROM (SELECT DISTINCT * FROM lead_records),
         json_each(CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END) AS e
    QUALIFY row_number() OVER (PARTITION BY lead_id, e.key ORDER BY e.id DESC) = 1
), leads AS (
    SELECT lead_id, project_id, feed, received_at,
           map_from_entries(list((field, text))) AS record, map_from_entries(list((field, kind))) AS kinds
    FROM lead_fields
    GROUP BY ALL
)"""
