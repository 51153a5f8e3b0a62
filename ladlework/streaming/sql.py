"""DuckDB reference queries for tests: the expected streaming tables after all input is processed."""

from ladlework.plans.activity.sql import (
    DAILY_SESSION_REPORT,
    DAILY_SESSION_STATS,
    PARSED_ROWS,
    TIMESTAMPED_SESSION_EVENTS,
)
from ladlework.plans.delivery.sql import SUPPLIERS_BY_DISTANCE
from ladlework.plans.menu.sql import ACTIVE_PREFERENCE_COUNT, FIRST_PREFERENCES
from ladlework.plans.orders.sql import COHORT_SUMMARY

DAILY_REPORT_INCREMENTAL = DAILY_SESSION_REPORT

STREAM_DAILY_SESSIONS = DAILY_SESSION_STATS

URGENT_ORDER_SUMMARY_MERGE = f"""
SELECT customer_key, order_count, last_order_date, top_keys[1] AS order_1_key,
       top_keys[2] AS order_2_key, top_keys[3] AS order_3_key, total_spent
FROM ({COHORT_SUMMARY})
"""

STREAM_CLEAN_EVENTS = f"""
SELECT event_id, session_id, event_timestamp, event_name, recipe_id,
       min(loaded_at) AS first_loaded_at
FROM ({PARSED_ROWS})
GROUP BY ALL
"""

STREAM_TOP_RECIPES = f"""
WITH counts AS (
    SELECT date_trunc('hour', event_timestamp) - to_hours(hours_back) AS window_start, recipe_id,
           count(DISTINCT event_id) AS view_count
    FROM (SELECT *, unnest(range(6)) AS hours_back FROM ({PARSED_ROWS}))
    WHERE recipe_id IS NOT NULL AND loaded_at <= event_timestamp + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, recipe_id)
           AS recipe_rank,
       recipe_id, view_count
FROM counts
QUALIFY recipe_rank <= 3
"""

STREAM_USER_VISITS = """
WITH instants AS (
    SELECT user_id, event_timestamp, count(DISTINCT event_id) AS events,
           lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS previous
    FROM website_activity
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY user_id, event_timestamp
), starts AS (
    SELECT user_id, event_timestamp AS visit_start
    FROM instants
    WHERE previous IS NULL OR event_timestamp > previous + INTERVAL 30 MINUTE
)
SELECT starts.user_id, visit_start, max(event_timestamp) AS visit_end,
       sum(events)::BIGINT AS event_count
FROM instants
ASOF JOIN starts ON instants.user_id = starts.user_id AND event_timestamp >= visit_start
GROUP BY ALL
"""

STREAM_SEARCH_OUTCOMES = f"""
WITH searches AS (
    SELECT DISTINCT event_id, session_id, event_timestamp AS searched_at,
           event_timestamp + INTERVAL 10 MINUTE AS deadline
    FROM ({TIMESTAMPED_SESSION_EVENTS})
    WHERE event_name = 'search'
), views AS (
    SELECT session_id, event_timestamp AS shown_at, min(recipe_id) AS shown
    FROM ({TIMESTAMPED_SESSION_EVENTS})
    WHERE recipe_id IS NOT NULL
    GROUP BY ALL
)
SELECT event_id, searches.session_id, searched_at,
       if(shown_at <= deadline, shown_at, NULL) AS viewed_at,
       if(shown_at <= deadline, shown, NULL) AS recipe_id
FROM searches
ASOF LEFT JOIN views ON searches.session_id = views.session_id AND searched_at < shown_at
"""

STREAM_SUPPLIER_ASSIGNMENT = f"""
SELECT customer_id, suppliers[1] AS supplier_id, round(distances[1])::BIGINT AS miles_from_customer
FROM ({SUPPLIERS_BY_DISTANCE})
"""

STREAM_PREFERENCE_SLOTS = f"""
SELECT customer_id, food_pref_count, firsts[1] AS food_preference1, firsts[2] AS food_preference2,
       firsts[3] AS food_preference3
FROM ({ACTIVE_PREFERENCE_COUNT}) LEFT JOIN ({FIRST_PREFERENCES}) USING (customer_id)
"""
