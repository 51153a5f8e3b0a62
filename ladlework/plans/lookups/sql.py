"""DuckDB reference queries that produce the expected lookup results for tests."""

from ladlework.plans.activity.sql import (
    PARSED_ROWS,
    PARSE_DEDUPE_EVENTS,
    TIMESTAMPED_SESSION_EVENTS,
)
from ladlework.plans.delivery.sql import (
    ADDRESS_MATCHES,
    GEOCODE_FACILITIES,
    LOCATED_CUSTOMERS,
    distance_metres_sql,
)
from ladlework.plans.menu.sql import FIRST_PREFERENCES, TAG_INDEX

ACCOUNT_LIST = "SELECT * FROM customer_data"

ACCOUNTS_BY_NAME = (
    "SELECT * FROM customer_data ORDER BY last_name, first_name, customer_id"
)

ACCOUNT_FULL_NAMES = """
SELECT customer_id, first_name || ' ' || last_name AS full_name FROM customer_data
"""

ACCOUNT_SEARCH_KEYS = """
SELECT customer_id, upper(last_name) AS name_key, lower(email) AS email_key FROM customer_data
"""

EMAIL_CHANNEL_LIST = """
SELECT customer_id, 'email' AS channel, email FROM customer_data WHERE trim(email, ' ') <> ''
"""

ACCOUNT_ADDRESSES = """
SELECT customer_address.*, email FROM customer_address JOIN customer_data USING (customer_id)
"""

ADDRESS_OWNERS = """
SELECT customer_address.*, last_name
FROM customer_address LEFT JOIN customer_data USING (customer_id)
"""

DISTINCT_ADDRESSES = "SELECT DISTINCT * FROM customer_address"

ADDRESSES_WITH_MATCH_KEYS = """
SELECT *, trim(upper(customer_city), ' ') AS city_name,
       trim(upper(customer_state), ' ') AS state_abbr
FROM customer_address
"""

CITY_PADDING = """
SELECT customer_id, ltrim(customer_city, ' ') AS without_leading,
       rtrim(customer_city, ' ') AS without_trailing, trim(customer_city, ' ') AS trimmed
FROM customer_address
"""

ADDRESSES_PER_STATE = f"""
SELECT state_abbr, count(*) AS address_count FROM ({ADDRESSES_WITH_MATCH_KEYS}) GROUP BY ALL
"""

MOST_COMMON_PLACE = f"""
SELECT city_name, state_abbr, count(*) AS address_count
FROM ({ADDRESSES_WITH_MATCH_KEYS})
WHERE length(city_name) * length(state_abbr) > 0
GROUP BY ALL
ORDER BY address_count DESC, city_name, state_abbr
LIMIT 1
"""

CUSTOMER_TABLE_SIZES = """
SELECT 'customer_data' AS table_name, count(*) AS row_count FROM customer_data
UNION ALL SELECT 'customer_address', count(*) FROM customer_address
UNION ALL SELECT 'customer_survey', count(*) FROM customer_survey
"""

ADDRESS_CANDIDATES = (
    f"SELECT customer_id, city_name, state_abbr, lat, lon FROM ({ADDRESS_MATCHES})"
)

ADDRESS_MAP_POINTS = f"""
SELECT customer_id, lon, lat, lat + lon IS NOT NULL AS mappable FROM ({ADDRESS_MATCHES})
"""

METRES_TO_CHICAGO = f"""
SELECT customer_id, {distance_metres_sql("home", "geo_location")} AS metres
FROM ({LOCATED_CUSTOMERS}) AS home, (
    SELECT geo_location FROM us_cities
    WHERE city_name || '/' || state_abbr = 'CHICAGO/IL'
        AND geo_location.lat + geo_location.lon IS NOT NULL
    ORDER BY geo_location.lat, geo_location.lon LIMIT 1
)
"""

MILES_TO_CHICAGO = (
    f"SELECT customer_id, metres / 1609 AS miles FROM ({METRES_TO_CHICAGO})"
)

CUSTOMERS_BY_MILES_TO_CHICAGO = f"""
SELECT round(metres / 1609)::BIGINT AS miles, count(DISTINCT customer_id) AS customer_count
FROM ({METRES_TO_CHICAGO})
GROUP BY ALL
"""

SUPPLIER_REACH = f"""
SELECT supplier_id, count(DISTINCT customer_id) FILTER (miles <= 100) AS within_100_miles,
       count(DISTINCT customer_id) FILTER (miles <= 250) AS within_250_miles,
       count(DISTINCT customer_id) FILTER (miles <= 500) AS within_500_miles
FROM (
    SELECT supplier_id, customer_id, {distance_metres_sql("home", "depot")} / 1609 AS miles
    FROM ({LOCATED_CUSTOMERS}) AS home, ({GEOCODE_FACILITIES}) AS depot
)
GROUP BY ALL
"""

LONGEST_DELIVERY_ROUTES = f"""
SELECT supplier_id, max({distance_metres_sql("home", "depot")}) AS metres
FROM ({LOCATED_CUSTOMERS}) AS home, ({GEOCODE_FACILITIES}) AS depot
GROUP BY ALL
"""

NOODLE_RECIPES = """
SELECT recipe_id, recipe_name FROM recipe WHERE contains(lower(recipe_name), 'noodle')
"""

SHORT_RECIPES = "SELECT recipe_id, recipe_name FROM recipe WHERE len(ingredients) <= 7"

UNQUOTED_RECIPE_NAMES = """
SELECT recipe_id, replace(recipe_name, '"', '') AS recipe_name FROM recipe
"""

RAW_RECIPE_TAGS = "SELECT recipe_id, unnest(tag_list) AS raw_tag FROM recipe"

EXAMPLE_RECIPE_PER_TAG = f"""
SELECT tag, min(recipe_name) AS recipe_name FROM ({TAG_INDEX}) GROUP BY ALL
"""

RECIPES_EVER_SEEN = f"""
SELECT recipe_id, recipe_name FROM recipe WHERE recipe_id IN (SELECT recipe_id FROM ({PARSED_ROWS}))
"""

STANDING_ANSWERS = "SELECT customer_id, tag_id FROM customer_survey WHERE is_active"

DISTINCT_ANSWERS = (
    "SELECT customer_id, tag_id, is_active FROM customer_survey GROUP BY ALL"
)

ACTIVE_ANSWERS_PER_TAG = """
SELECT tag_id, count(*) FILTER (is_active) AS active_answers FROM customer_survey GROUP BY ALL
"""

PREFERENCES_BY_EMAIL = """
SELECT customer_id, tag_property, email
FROM customer_survey JOIN recipe_tags USING (tag_id) JOIN customer_data USING (customer_id)
WHERE is_active
"""

PREFERENCE_LISTS = f"""
SELECT customer_id, list_aggregate(firsts, 'string_agg', ',') AS preferences
FROM ({FIRST_PREFERENCES})
"""

ORDER_LEDGER = """
SELECT o_custkey AS customer_key, o_orderdate::DATE AS order_date, o_orderkey AS order_key,
       o_totalprice AS total_price, o_orderpriority AS order_priority
FROM orders
"""

AUTOMOBILE_CUSTOMERS = """
SELECT c_custkey AS customer_key FROM customer WHERE c_mktsegment = 'AUTOMOBILE'
"""

ORDERS_TO_DOUBLE_CHECK = f"""
SELECT * FROM ({ORDER_LEDGER})
WHERE customer_key IS NULL OR order_priority = '1-URGENT' AND coalesce(total_price > 400000, true)
"""

LATEST_ORDERS = f"{ORDER_LEDGER} ORDER BY order_date DESC, order_key LIMIT 100"

ROUNDED_ORDER_PRICES = (
    f"SELECT order_key, round(total_price) AS price FROM ({ORDER_LEDGER})"
)

ORDER_BOOK_TOTALS = f"""
SELECT count(*) AS order_count, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM ({ORDER_LEDGER})
"""

REVENUE_PER_PRIORITY = f"""
SELECT order_priority, sum(total_price::DECIMAL(18, 2))::DOUBLE AS revenue
FROM ({ORDER_LEDGER})
GROUP BY ALL
"""

ORDERS_ABOVE_THEIR_PRIORITY_MEAN = f"""
SELECT order_key, order_priority, total_price
FROM (SELECT *, total_price::DECIMAL(18, 2) AS price FROM ({ORDER_LEDGER}))
WHERE order_priority IS NOT NULL
QUALIFY price > avg(price) OVER (PARTITION BY order_priority)
"""

_ORDERS_PER_CUSTOMER = """
SELECT count(*) AS order_count FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
"""

ORDER_FREQUENCY_DISTRIBUTION = f"""
SELECT order_count, count(*) AS customer_count FROM ({_ORDERS_PER_CUSTOMER}) GROUP BY ALL
"""

ORDER_FREQUENCY_LABELS = f"""
SELECT count(*)::VARCHAR AS customers, printf('%.6f', avg(order_count)) AS orders_per_customer
FROM ({_ORDERS_PER_CUSTOMER})
"""

_ORDERS_BY_PRICE = f"""
SELECT customer_key, list(ledger ORDER BY total_price DESC, order_key) AS best
FROM ({ORDER_LEDGER}) AS ledger
WHERE customer_key IS NOT NULL
GROUP BY customer_key
"""

LARGEST_ORDER_PRICES = f"""
SELECT customer_key, best[1].total_price AS price_1, best[2].total_price AS price_2,
       best[3].total_price AS price_3
FROM ({_ORDERS_BY_PRICE})
"""

_ORDER_SLOTS = ", ".join(
    f"best[{rank}].{column} AS {column}_{rank}"
    for rank in (1, 2, 3)
    for column in ("order_key", "order_date", "total_price")
)

LARGEST_ORDER_DETAILS = f"SELECT customer_key, {_ORDER_SLOTS} FROM ({_ORDERS_BY_PRICE})"

MEAN_QUANTITY_PER_PART = """
SELECT l_partkey AS part_key, avg(l_quantity) AS mean_quantity FROM lineitem GROUP BY ALL
"""

DEAREST_LINES_PER_PART = """
SELECT l_partkey AS part_key, l_orderkey AS order_key, l_extendedprice AS price,
       row_number() OVER (PARTITION BY l_partkey ORDER BY price DESC, l_orderkey) AS line_rank
FROM lineitem
WHERE l_partkey IS NOT NULL
QUALIFY line_rank <= 3
"""

URGENTLY_ORDERED_PARTS = """
SELECT DISTINCT l_partkey AS part_key
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
WHERE o_orderpriority = '1-URGENT'
"""

SIGNED_IN_ROWS = """
SELECT event_id, session_id, user_id FROM website_activity WHERE user_id IS NOT NULL
"""

SIGNED_IN_ROWS_PER_DAY = """
SELECT event_timestamp::DATE AS event_day, count(user_id) AS signed_in_rows
FROM website_activity
GROUP BY ALL
"""

ROW_DAYS = """
SELECT event_id, event_timestamp::DATE AS event_day, loaded_at::DATE AS load_day
FROM website_activity
"""

LOAD_DELAYS = """
SELECT event_id, date_diff('second', event_timestamp, loaded_at) AS delay_seconds
FROM website_activity
"""

ROW_TIMELINESS = """
SELECT event_id,
       if(loaded_at - INTERVAL 1 HOUR <= event_timestamp, 'on_time', 'doubtful') AS timeliness
FROM website_activity
"""

ROW_DEVICES = (
    f"SELECT event_id, device, payload ->> '$.source' AS source FROM ({PARSED_ROWS})"
)

ROWS_PER_DAY_AND_EVENT = f"""
SELECT event_day, event_name, count(*) AS row_count FROM ({PARSED_ROWS}) GROUP BY ALL
"""

ROWS_PER_SESSION_BY_DAY = f"""
SELECT event_day, count(*) / count(DISTINCT session_id) AS rows_per_session
FROM ({TIMESTAMPED_SESSION_EVENTS})
GROUP BY ALL
"""

BUSIEST_SESSION_PER_DAY = f"""
SELECT DISTINCT ON (event_day) event_day, session_id, count(*) AS row_count
FROM ({TIMESTAMPED_SESSION_EVENTS})
GROUP BY ALL
ORDER BY event_day, row_count DESC, session_id
"""

SESSION_OPENING_ROWS = f"""
SELECT DISTINCT ON (session_id) session_id, event_timestamp, event_id, user_id
FROM ({TIMESTAMPED_SESSION_EVENTS})
ORDER BY ALL
"""

SESSION_EVENT_VIEW_PAIRINGS = f"""
SELECT session_id, sum(views)::DOUBLE AS pairings
FROM ({PARSE_DEDUPE_EVENTS})
JOIN (
    SELECT session_id, count(*) AS views
    FROM ({PARSE_DEDUPE_EVENTS})
    WHERE recipe_id IS NOT NULL
    GROUP BY ALL
) USING (session_id)
GROUP BY ALL
"""

USER_ACTIVITY_RANGES = """
SELECT user_id, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
FROM website_activity
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
"""

NUMBERED_USER_DAYS = """
SELECT DISTINCT user_id, event_timestamp::DATE AS event_day,
       dense_rank() OVER (PARTITION BY user_id ORDER BY event_timestamp::DATE) AS day_number
FROM website_activity
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
"""
