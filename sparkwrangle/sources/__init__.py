"""Readers for tables, files, spreadsheets, URLs and databases."""

from sparkwrangle.sources.downloads import (
    fetch_files,
    list_saved_files,
    read_saved_files,
    save_files,
)
from sparkwrangle.sources.encodings import (
    convert_to_utf8,
    detect_encodings,
    read_saved_table,
)
from sparkwrangle.sources.mirror import ExportMirror
from sparkwrangle.sources.sql import read_sql_query
from sparkwrangle.sources.stacking import StackedFiles, stack_by_name, stack_folder
from sparkwrangle.sources.tables import read_table

__all__ = [
    "ExportMirror",
    "StackedFiles",
    "convert_to_utf8",
    "detect_encodings",
    "fetch_files",
    "list_saved_files",
    "read_saved_files",
    "read_saved_table",
    "read_sql_query",
    "read_table",
    "save_files",
    "stack_by_name",
    "stack_folder",
]
