"""Writers for warehouse tables, databases, datasets and snapshots."""

from sparkwrangle.sinks.datasets import read_dataset, write_on_conflict
from sparkwrangle.sinks.history import snapshot_history, state_on
from sparkwrangle.sinks.reconcile import reconcile_table
from sparkwrangle.sinks.replacing import replaced_folders
from sparkwrangle.sinks.resumable import ResumableLoad
from sparkwrangle.sinks.tables import (
    CatalogTable,
    TimePartitioning,
    append_new_rows,
    publish,
)
from sparkwrangle.sinks.time_ranges import read_time_range
from sparkwrangle.sinks.upkeep import upkeep_table

__all__ = [
    "CatalogTable",
    "ResumableLoad",
    "TimePartitioning",
    "append_new_rows",
    "publish",
    "read_dataset",
    "read_time_range",
    "reconcile_table",
    "replaced_folders",
    "state_on",
    "upkeep_table",
]
