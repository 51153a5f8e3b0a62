"""Site activity: events, sessions, engagement, journeys, audiences and feed data quality."""

from ladlework.plans.activity.audience import (
    rolling_active_users,
    traffic_cube,
    weekly_retention,
)
from ladlework.plans.activity.engagement import (
    daily_session_report,
    daily_top_item,
    overall_top_item,
    site_kpi_summary,
)
from ladlework.plans.activity.estimates import (
    approx_frequent_searches,
    approx_session_length_quantiles,
)
from ladlework.plans.activity.events import parse_dedupe_events
from ladlework.plans.activity.feed import event_feed_quality, payload_key_profile
from ladlework.plans.activity.journeys import (
    event_transitions,
    search_term_attribution,
    search_to_order_funnel,
)
from ladlework.plans.activity.load import peak_concurrent_sessions, robot_sessions
from ladlework.plans.activity.popularity import (
    recipe_coviews,
    recipe_navigation_rank,
    trending_recipes,
)
from ladlework.plans.activity.sessions import (
    converting_session_searches,
    daily_session_stats,
    searches_before_first_view,
    session_day_durations,
    session_day_facts,
    session_summary,
    weighted_search_counts,
)
from ladlework.plans.activity.stitching import guest_event_stitching

__all__ = [
    "approx_frequent_searches",
    "approx_session_length_quantiles",
    "converting_session_searches",
    "daily_session_report",
    "daily_session_stats",
    "daily_top_item",
    "event_feed_quality",
    "event_transitions",
    "guest_event_stitching",
    "overall_top_item",
    "parse_dedupe_events",
    "payload_key_profile",
    "peak_concurrent_sessions",
    "recipe_coviews",
    "recipe_navigation_rank",
    "robot_sessions",
    "rolling_active_users",
    "search_term_attribution",
    "search_to_order_funnel",
    "searches_before_first_view",
    "session_day_durations",
    "session_day_facts",
    "session_summary",
    "site_kpi_summary",
    "traffic_cube",
    "trending_recipes",
    "weekly_retention",
    "weighted_search_counts",
]
