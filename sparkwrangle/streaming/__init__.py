"""Structured Streaming jobs that incrementally update tables as files arrive.

Late, duplicate and out-of-order rows are handled without data loss. Every job checkpoints to
``<out_dir>/progress`` and writes idempotently, so replaying a batch after a restart has no effect. The checkpoint
and tables must stay in sync: to start over, use a new ``out_dir``.
"""

from sparkwrangle.streaming.batches import read_landing_folder
from sparkwrangle.streaming.budget_burn import follow_budget_burn, read_budget_burn
from sparkwrangle.streaming.deal_state import follow_deal_state, read_deal_state
from sparkwrangle.streaming.lead_intake import follow_lead_intake, read_leads
from sparkwrangle.streaming.newest_files import follow_newest_files, read_newest_files
from sparkwrangle.streaming.weekly_calls import follow_weekly_calls, read_weekly_calls

__all__ = [
    "follow_budget_burn",
    "follow_deal_state",
    "follow_lead_intake",
    "follow_newest_files",
    "follow_weekly_calls",
    "read_budget_burn",
    "read_deal_state",
    "read_landing_folder",
    "read_leads",
    "read_newest_files",
    "read_weekly_calls",
]
