"""Column expressions. All use Spark's built-in functions and run in the JVM."""

from sparkwrangle.functions.casts import (
    parse_boolean,
    to_boolean,
    to_date,
    to_double,
    to_integer,
    to_text,
)
from sparkwrangle.functions.dates import (
    epoch_day_key,
    month_length,
    month_start,
    parse_date,
)
from sparkwrangle.functions.json_records import (
    first_stated,
    parse_record,
    record_fields,
    to_json_text,
)
from sparkwrangle.functions.key_values import query_value, token_entries, url_query
from sparkwrangle.functions.numbers import (
    is_number,
    parse_int,
    parse_number,
    parse_rounded_int,
)
from sparkwrangle.functions.text import count_matches

__all__ = [
    "first_stated",
    "is_number",
    "month_length",
    "month_start",
    "parse_boolean",
    "parse_date",
    "parse_number",
    "parse_record",
    "query_value",
    "record_fields",
    "to_boolean",
    "to_date",
    "to_double",
    "to_integer",
    "to_json_text",
    "to_text",
    "token_entries",
    "url_query",
]
