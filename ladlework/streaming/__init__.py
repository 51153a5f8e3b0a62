"""Streaming jobs that update tables incrementally and resume safely after a restart.

Each job takes `(spark, data_dir, output_dir)` and uses a merge function to turn each batch into
changes to a store. Rerunning a job with the same `output_dir` processes only new data.

The jobs accept arbitrarily late data, so they use no watermarks. Event state is stored in tables
organized by date partition and hash bucket, and a batch reads only those it affects.
New rows must arrive in new files; a file that has already been processed is not read again.
"""

from ladlework.streaming.customers import (
    stream_preference_slots,
    stream_supplier_assignment,
)
from ladlework.streaming.daily_report import daily_report_incremental
from ladlework.streaming.ingest import load_activity_files
from ladlework.streaming.order_summary import urgent_order_summary_merge
from ladlework.streaming.searches import stream_search_outcomes
from ladlework.streaming.traffic import (
    approx_site_reach,
    stream_clean_events,
    stream_daily_sessions,
    stream_top_recipes,
)
from ladlework.streaming.visits import stream_user_visits

__all__ = [
    "approx_site_reach",
    "daily_report_incremental",
    "load_activity_files",
    "stream_clean_events",
    "stream_daily_sessions",
    "stream_preference_slots",
    "stream_search_outcomes",
    "stream_supplier_assignment",
    "stream_top_recipes",
    "stream_user_visits",
    "urgent_order_summary_merge",
]
