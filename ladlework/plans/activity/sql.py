"""DuckDB reference queries that produce the expected results for the activity job tests."""

PARSED_ROWS = """
SELECT *, event_timestamp::DATE AS event_day, payload ->> '$.event' AS event_name,
       payload ->> '$.recipe_id' AS recipe_id, payload ->> '$.device' AS device,
       nullif(lower(trim(payload ->> '$.query', ' ')), '') AS term
FROM (
    SELECT *, if(json_valid(event_details) AND regexp_matches(event_details, '^\\s*\\{'),
                 event_details, NULL) AS payload
    FROM website_activity
)
"""

TIMESTAMPED_SESSION_EVENTS = f"""
SELECT * FROM ({PARSED_ROWS}) WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
"""

_SESSION_LENGTH = "date_diff('second', min(event_timestamp), max(event_timestamp))"
_SEARCH_COUNT = "count(*) FILTER (event_name = 'search')"

PARSE_DEDUPE_EVENTS = f"""
SELECT DISTINCT event_id, session_id, event_timestamp, event_name, recipe_id FROM ({PARSED_ROWS})
"""

_USER_EVENTS = f"""
SELECT DISTINCT event_id, session_id, user_id, event_timestamp, event_name, recipe_id
FROM ({PARSED_ROWS})
"""

SESSION_SUMMARY = f"""
SELECT session_id, count(*) AS event_count, min(event_timestamp) AS session_start,
       max(event_timestamp) AS session_end, {_SESSION_LENGTH} AS session_length
FROM ({_USER_EVENTS})
GROUP BY session_id
"""

SESSION_DAY_FACTS = f"""
SELECT event_timestamp::DATE AS event_day, session_id, {_SESSION_LENGTH} AS session_length,
       if(session_id IS NULL, NULL, nullif(max(weight), 0) * {_SEARCH_COUNT}) AS num_search_events
FROM (
    SELECT *, count(recipe_id) OVER (PARTITION BY session_id) AS weight
    FROM ({PARSE_DEDUPE_EVENTS})
)
WHERE event_timestamp IS NOT NULL
GROUP BY event_day, session_id
"""

SESSION_DAY_DURATIONS = (
    f"SELECT event_day, session_id, session_length FROM ({SESSION_DAY_FACTS})"
)

WEIGHTED_SEARCH_COUNTS = f"""
SELECT event_day, session_id, num_search_events::DECIMAL(38, 0) AS num_search_events
FROM ({SESSION_DAY_FACTS})
WHERE num_search_events IS NOT NULL
"""

DAILY_SESSION_STATS = f"""
SELECT event_day, count(DISTINCT session_id) AS unique_sessions,
       sum(session_length) / count(*) AS avg_session_length
FROM ({SESSION_DAY_FACTS})
GROUP BY ALL
"""

DAILY_TOP_ITEM = f"""
SELECT DISTINCT ON (event_day) event_timestamp::DATE AS event_day, recipe_id,
       count(*) AS recipe_count
FROM ({PARSE_DEDUPE_EVENTS})
WHERE event_timestamp IS NOT NULL AND recipe_id IS NOT NULL
GROUP BY ALL
ORDER BY event_day, recipe_count DESC, recipe_id
"""

OVERALL_TOP_ITEM = f"""
SELECT first(recipe_id ORDER BY events DESC, recipe_id) AS recipe_id, max(events) AS recipe_count
FROM (SELECT recipe_id, count(recipe_id) AS events FROM ({_USER_EVENTS}) GROUP BY ALL)
HAVING max(events) > 0
"""

DAILY_SESSION_REPORT = f"""
SELECT stats.*, recipe_id AS most_popular_recipe_id, avg_num_search_events
FROM ({DAILY_SESSION_STATS}) AS stats
JOIN ({DAILY_TOP_ITEM}) USING (event_day)
JOIN (
    SELECT event_day, avg(num_search_events) AS avg_num_search_events
    FROM ({WEIGHTED_SEARCH_COUNTS})
    GROUP BY ALL
) USING (event_day)
"""

_VIEWING_SESSIONS = f"""
SELECT session_id, {_SEARCH_COUNT} AS searches, count(recipe_id) AS views
FROM ({_USER_EVENTS})
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING views > 0
"""

_MEAN_AS_TEXT = """
(((sum(x) * 2000000 + count(x)) // (2 * count(x)))::DECIMAL(30, 0) * 0.000001)::VARCHAR
"""

SITE_KPI_SUMMARY = f"""
SELECT * FROM (VALUES
    ('unique_sessions', (SELECT count(DISTINCT session_id)::VARCHAR FROM website_activity)),
    ('avg_session_length_in_seconds',
     (SELECT {_MEAN_AS_TEXT} FROM (SELECT session_length AS x FROM ({SESSION_SUMMARY})))),
    ('avg_number_of_search_events',
     (SELECT {_MEAN_AS_TEXT} FROM (SELECT searches * views AS x FROM ({_VIEWING_SESSIONS})))),
    ('most_viewed_recipe', (SELECT recipe_id FROM ({OVERALL_TOP_ITEM})))
) AS results(result_name, result_value)
"""

CONVERTING_SESSION_SEARCHES = f"""
SELECT session_id, searches AS num_search_events FROM ({_VIEWING_SESSIONS})
"""

SEARCHES_BEFORE_FIRST_VIEW = f"""
SELECT session_id, first_view_at,
       count(*) FILTER (event_name = 'search' AND event_timestamp < first_view_at)
           AS num_search_events
FROM ({PARSE_DEDUPE_EVENTS})
JOIN (
    SELECT session_id, min(event_timestamp) AS first_view_at
    FROM ({TIMESTAMPED_SESSION_EVENTS})
    WHERE recipe_id IS NOT NULL
    GROUP BY ALL
) USING (session_id)
GROUP BY ALL
"""

SEARCH_TO_ORDER_FUNNEL = f"""
WITH times AS (
    SELECT min(event_timestamp) FILTER (event_name = 'search') AS searched_at,
           list(event_timestamp) FILTER (event_name = 'view_recipe') AS views,
           list(event_timestamp) FILTER (event_name = 'add_to_box') AS adds,
           list(event_timestamp) FILTER (event_name = 'order_kit') AS kits
    FROM ({TIMESTAMPED_SESSION_EVENTS})
    GROUP BY session_id
), viewed AS (SELECT *, list_min([t FOR t IN views IF t > searched_at]) AS viewed_at FROM times),
added AS (SELECT *, list_min([t FOR t IN adds IF t > viewed_at]) AS added_at FROM viewed),
ordered AS (SELECT *, list_min([t FOR t IN kits IF t > added_at]) AS ordered_at FROM added)
SELECT searched_at::DATE AS event_day, count(*) AS searched, count(viewed_at) AS viewed,
       count(added_at) AS added, count(ordered_at) AS ordered
FROM ordered
WHERE searched_at IS NOT NULL
GROUP BY ALL
"""

EVENT_TRANSITIONS = f"""
WITH steps AS (
    SELECT DISTINCT session_id, event_timestamp, event_id, event_name
    FROM ({TIMESTAMPED_SESSION_EVENTS})
    WHERE event_name IS NOT NULL
), moves AS (
    SELECT event_name AS from_event, lead(event_name) OVER in_order AS to_event,
           epoch_us(lead(event_timestamp) OVER in_order) - epoch_us(event_timestamp) AS gap
    FROM steps
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_timestamp, event_id, event_name)
)
SELECT from_event, to_event, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share,
       avg(gap) / 1e6 AS avg_gap_seconds
FROM moves
WHERE to_event IS NOT NULL
GROUP BY from_event, to_event
"""

SEARCH_TERM_ATTRIBUTION = f"""
WITH searches AS (
    SELECT * FROM ({TIMESTAMPED_SESSION_EVENTS}) WHERE event_name = 'search' AND term IS NOT NULL
), winners AS (
    SELECT session_id, event_timestamp AS searched_at,
           first(term ORDER BY event_id DESC, term) AS term
    FROM searches
    GROUP BY ALL
), outcomes AS (
    SELECT DISTINCT event_id, session_id, event_timestamp, event_name
    FROM ({TIMESTAMPED_SESSION_EVENTS})
    WHERE event_name IN ('view_recipe', 'order_kit')
), credits AS (
    SELECT term, count(*) FILTER (event_name = 'view_recipe') AS views,
           count(*) FILTER (event_name = 'order_kit') AS kits
    FROM outcomes
    ASOF JOIN winners ON outcomes.session_id = winners.session_id AND event_timestamp > searched_at
    GROUP BY term
)
SELECT term, count(DISTINCT event_id) AS search_count, coalesce(views, 0) AS view_count,
       coalesce(kits, 0) AS order_count
FROM searches LEFT JOIN credits USING (term)
GROUP BY ALL
"""

RECIPE_COVIEWS = f"""
WITH seen AS (SELECT DISTINCT session_id, recipe_id FROM ({PARSED_ROWS}))
SELECT a.recipe_id,
       row_number() OVER (PARTITION BY a.recipe_id ORDER BY count(*) DESC, b.recipe_id)
           AS coview_rank,
       b.recipe_id AS other_recipe_id, count(*) AS session_count
FROM seen AS a JOIN seen AS b ON a.session_id = b.session_id AND a.recipe_id <> b.recipe_id
GROUP BY a.recipe_id, b.recipe_id
HAVING count(*) >= 2
QUALIFY coview_rank <= 5
"""

TRENDING_RECIPES = f"""
WITH audiences AS (
    SELECT event_day, recipe_id, count(DISTINCT session_id) AS sessions
    FROM ({TIMESTAMPED_SESSION_EVENTS})
    WHERE recipe_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.event_day, today.recipe_id, today.sessions AS session_count,
           coalesce(sum(past.sessions), 0)::BIGINT AS prior_count
    FROM audiences AS today
    LEFT JOIN audiences AS past
        ON past.recipe_id = today.recipe_id AND today.event_day - past.event_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY trend_score DESC, recipe_id)
           AS trend_rank,
       recipe_id, session_count, prior_count, trend_score
FROM (SELECT *, 7 * session_count / (prior_count + 7) AS trend_score FROM compared)
QUALIFY trend_rank <= 10
"""

ROLLING_ACTIVE_USERS = """
WITH visits AS (
    SELECT DISTINCT user_id, event_timestamp::DATE AS seen_on,
           min(event_timestamp::DATE) OVER (PARTITION BY user_id) AS first_on
    FROM website_activity
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT event_day, count(DISTINCT user_id) FILTER (first_on = event_day) AS new_users,
       count(DISTINCT user_id) FILTER (seen_on = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (event_day - seen_on < 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT seen_on AS event_day FROM visits)
JOIN visits ON seen_on BETWEEN event_day - 27 AND event_day
GROUP BY event_day
"""

WEEKLY_RETENTION = """
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_timestamp)::DATE AS active_week
    FROM website_activity
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), members AS (
    SELECT user_id, min(active_week) AS cohort_week,
           count(*) OVER (PARTITION BY min(active_week)) AS cohort_users
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, (active_week - cohort_week) // 7 AS weeks_since, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_users
"""

TRAFFIC_CUBE = f"""
SELECT week_start, device, event_name, count(DISTINCT event_id) AS event_count,
       count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count
FROM (
    SELECT date_trunc('week', event_day)::DATE AS week_start,
           coalesce(device, 'unknown') AS device, coalesce(event_name, 'unknown') AS event_name,
           event_id, session_id, user_id
    FROM ({PARSED_ROWS})
    WHERE event_timestamp IS NOT NULL
)
GROUP BY CUBE (week_start, device, event_name)
HAVING count(*) > 0
"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH spans AS (
    SELECT min(event_timestamp) AS opens, max(event_timestamp) AS closes
    FROM ({TIMESTAMPED_SESSION_EVENTS})
    GROUP BY session_id
), instants AS (
    SELECT opens AS peak_at FROM spans
    UNION SELECT event_day::TIMESTAMP FROM ({TIMESTAMPED_SESSION_EVENTS})
)
SELECT DISTINCT ON (event_day) peak_at::DATE AS event_day, count(*) AS peak_sessions, peak_at
FROM instants JOIN spans ON peak_at BETWEEN opens AND closes
GROUP BY peak_at
ORDER BY event_day, peak_sessions DESC, peak_at
"""

ROBOT_SESSIONS = f"""
SELECT session_id, count(*) AS event_count, max(recent) AS peak_per_minute,
       {_SESSION_LENGTH} AS session_length
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY session_id ORDER BY epoch_us(event_timestamp) RANGE 59999999 PRECEDING
    ) AS recent
    FROM (SELECT DISTINCT event_id, session_id, event_timestamp FROM ({TIMESTAMPED_SESSION_EVENTS}))
)
GROUP BY session_id
HAVING peak_per_minute >= 30 OR session_length > 86400
"""

EVENT_FEED_QUALITY = f"""
SELECT loaded_at::DATE AS load_day, count(*) AS row_count,
       count(*) FILTER (delivery > 1) AS repeat_rows,
       count(*) FILTER (loaded_at > event_timestamp + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (loaded_at < event_timestamp) AS early_rows,
       count(*) - count(event_timestamp) AS no_timestamp_rows,
       count(*) - count(session_id) AS no_session_rows,
       count(*) - count(payload) AS bad_payload_rows,
       count(log.recipe_id) - count(recipe.recipe_id) AS unknown_recipe_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS delivery
    FROM ({PARSED_ROWS})
) AS log
LEFT JOIN recipe ON recipe.recipe_id = log.recipe_id
GROUP BY ALL
"""

PAYLOAD_KEY_PROFILE = f"""
SELECT payload_key,
       CASE json_type(payload, '/' || replace(replace(payload_key, '~', '~0'), '/', '~1'))
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
       END AS value_type,
       count(*) AS row_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT *, unnest(list_distinct(json_keys(payload))) AS payload_key FROM ({PARSED_ROWS}))
GROUP BY ALL
"""

GUEST_EVENT_STITCHING = f"""
SELECT event_id, session_id, event_timestamp, coalesce(own, earlier, later) AS resolved_user_id,
       CASE WHEN own IS NOT NULL THEN 'signed_in' WHEN earlier IS NOT NULL THEN 'carried'
            WHEN later IS NOT NULL THEN 'backfilled' ELSE 'anonymous' END AS basis
FROM (
    SELECT *, lag(own IGNORE NULLS) OVER steps AS earlier,
           lead(own IGNORE NULLS) OVER steps AS later
    FROM (
        SELECT event_id, session_id, event_timestamp, min(user_id) AS own
        FROM ({TIMESTAMPED_SESSION_EVENTS}) GROUP BY ALL
    )
    WINDOW steps AS (PARTITION BY session_id ORDER BY event_timestamp, event_id)
)
"""
