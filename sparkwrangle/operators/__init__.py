"""Table-agnostic DataFrame transformations that can be chained with ``DataFrame.transform``."""

from sparkwrangle.operators.apply import safe_apply
from sparkwrangle.operators.changes import diff_history, diff_tables, last_stated
from sparkwrangle.operators.chunks import (
    assign_chunks,
    load_report,
    load_report_from_arrays,
)
from sparkwrangle.operators.factors import (
    apply_factor_levels,
    encode_factor,
    factor_levels,
    relabel_factor,
)
from sparkwrangle.operators.joins import (
    join_all_pairs,
    join_lookup,
    with_column_per_distinct,
)
from sparkwrangle.operators.key_values import explode_key_values, parse_key_values
from sparkwrangle.operators.linking import connected_components, link_groups
from sparkwrangle.operators.ordering import fill_gaps, number_rows
from sparkwrangle.operators.periods import (
    ReportSchedule,
    missing_day_ranges,
    rejected_schedules,
    report_calendar,
    report_periods,
    tag_project,
    with_report_week,
)
from sparkwrangle.operators.profiling import cast_losses, profile_text_columns
from sparkwrangle.operators.rows import latest_rows
from sparkwrangle.operators.schema import (
    cast_columns,
    cast_to_detected_types,
    clean_column_names,
    column_drift,
    compare_columns,
    conform_columns,
    nested_to_json,
)
from sparkwrangle.operators.sizing import ChunkBudget, measure
from sparkwrangle.operators.tagging import (
    Rule,
    first_match,
    load_rules,
    rule_coverage,
    rules_from_patterns,
)

__all__ = [
    "ChunkBudget",
    "ReportSchedule",
    "Rule",
    "apply_factor_levels",
    "assign_chunks",
    "cast_columns",
    "cast_losses",
    "cast_to_detected_types",
    "column_drift",
    "compare_columns",
    "conform_columns",
    "connected_components",
    "diff_history",
    "diff_tables",
    "encode_factor",
    "explode_key_values",
    "factor_levels",
    "fill_gaps",
    "first_match",
    "join_all_pairs",
    "join_lookup",
    "last_stated",
    "latest_rows",
    "link_groups",
    "load_report",
    "load_report_from_arrays",
    "load_rules",
    "measure",
    "missing_day_ranges",
    "nested_to_json",
    "number_rows",
    "parse_key_values",
    "profile_text_columns",
    "rejected_schedules",
    "relabel_factor",
    "report_periods",
    "rule_coverage",
    "rules_from_patterns",
    "tag_project",
    "with_column_per_distinct",
    "with_report_week",
]
