"""DuckDB reference queries that produce the expected results for the customer job tests."""

from ladlework.plans.activity.sql import PARSED_ROWS
from ladlework.plans.delivery.sql import (
    ADDRESS_MATCHES,
    SUPPLIERS_BY_DISTANCE,
    VALIDATE_ADDRESSES,
)
from ladlework.plans.menu.sql import (
    ACTIVE_PREFERENCE_COUNT,
    CUSTOMER_TAGS,
    FIRST_PREFERENCES,
    INGREDIENT_INDEX,
    RECIPE_TAGS,
    TAG_INDEX,
)

_VALID_PREFERENCES = f"""
SELECT * FROM ({FIRST_PREFERENCES}) SEMI JOIN ({ADDRESS_MATCHES}) USING (customer_id)
"""

TOP_PREFERENCES = f"""
SELECT customer_id, unnest(firsts) AS food_preference,
       generate_subscripts(firsts, 1) AS preference_rank
FROM ({_VALID_PREFERENCES})
"""

PREFERENCE_SLOTS = f"""
SELECT customer_id, firsts[1] AS food_preference1, firsts[2] AS food_preference2,
       firsts[3] AS food_preference3
FROM ({_VALID_PREFERENCES})
"""

MATCH_BY_TAG = f"""
SELECT *, (SELECT min(recipe_name) FROM ({TAG_INDEX}) WHERE tag = food_preference1) AS recipe_name
FROM ({PREFERENCE_SLOTS})
"""

RECIPE_RECOMMENDATIONS = f"""
SELECT * EXCLUDE (last_name) FROM customer_data JOIN ({MATCH_BY_TAG}) USING (customer_id)
"""

BEST_MATCHING_RECIPES = f"""
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, recipe_id)
           AS recipe_rank,
       recipe_id, count(*) AS matched_tags
FROM (SELECT DISTINCT customer_id, unnest(firsts) AS tag FROM ({FIRST_PREFERENCES}))
JOIN ({RECIPE_TAGS}) USING (tag)
GROUP BY customer_id, recipe_id
QUALIFY recipe_rank <= 3
"""

CUSTOMER_PROFILE = f"""
WITH favorites AS (
    SELECT DISTINCT ON (user_id) user_id AS customer_id, recipe_id AS favorite_recipe_id
    FROM ({PARSED_ROWS})
    WHERE recipe_id IS NOT NULL
    GROUP BY user_id, recipe_id
    ORDER BY user_id, count(DISTINCT event_id) DESC, recipe_id
)
SELECT customer_id, customer_id IN ({VALIDATE_ADDRESSES}) AS has_valid_address,
       coalesce(food_pref_count, 0) AS food_pref_count,
       count(DISTINCT session_id) AS session_count, max(event_timestamp) AS last_seen_at,
       count(DISTINCT event_id) FILTER (event_name = 'order_kit') AS order_count,
       favorite_recipe_id
FROM customer_data
LEFT JOIN ({ACTIVE_PREFERENCE_COUNT}) USING (customer_id)
LEFT JOIN favorites USING (customer_id)
LEFT JOIN ({PARSED_ROWS}) ON user_id = customer_id
GROUP BY customer_id, food_pref_count, favorite_recipe_id
"""

MISSING_INGREDIENT_RECALL = f"""
SELECT customer_id, email, count(DISTINCT event_id) AS order_count,
       count(DISTINCT recipe_id) AS recipe_count, max(event_timestamp) AS last_order_at
FROM customer_data JOIN ({PARSED_ROWS}) ON user_id = customer_id
WHERE event_name = 'order_kit' AND recipe_id IN (
    SELECT recipe_id FROM ({INGREDIENT_INDEX}) WHERE contains(lower(ingredient), 'fresh parsley')
)
GROUP BY ALL
"""

SUPPLIER_PREFERENCE_DEMAND = f"""
SELECT suppliers[1] AS supplier_id,
       row_number() OVER (PARTITION BY suppliers[1] ORDER BY count(*) DESC, tag) AS tag_rank,
       tag, count(*) AS customer_count
FROM ({SUPPLIERS_BY_DISTANCE}) JOIN ({CUSTOMER_TAGS}) USING (customer_id)
GROUP BY suppliers[1], tag
QUALIFY tag_rank <= 10
"""

STATE_TOP_RECIPES = f"""
SELECT state_abbr,
       row_number() OVER (PARTITION BY state_abbr ORDER BY count(*) DESC, recipe_id) AS recipe_rank,
       recipe_id, recipe_name, count(*) AS customer_count
FROM (SELECT DISTINCT customer_id, state_abbr FROM ({ADDRESS_MATCHES}))
JOIN (SELECT DISTINCT user_id, recipe_id FROM ({PARSED_ROWS})) ON user_id = customer_id
JOIN recipe USING (recipe_id)
GROUP BY state_abbr, recipe_id, recipe_name
QUALIFY recipe_rank <= 5
"""

PREFERENCE_VIEW_MATCH = f"""
SELECT tag, count(DISTINCT customer_id) AS customer_count, count(*) AS view_count,
       count(carried) AS matching_views, count(carried) / count(*) AS match_share
FROM ({CUSTOMER_TAGS})
JOIN (SELECT DISTINCT user_id, recipe_id FROM ({PARSED_ROWS})) ON user_id = customer_id
JOIN recipe USING (recipe_id)
LEFT JOIN (SELECT *, true AS carried FROM ({RECIPE_TAGS})) USING (recipe_id, tag)
GROUP BY tag
"""
