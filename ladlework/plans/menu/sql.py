"""DuckDB reference queries that produce the expected results for the menu job tests."""

from ladlework.plans.activity.sql import PARSED_ROWS


def clean_label_sql(label: str) -> str:
    """Build SQL that removes double quotes and surrounding spaces from a tag or ingredient."""
    return f"trim(replace({label}, '\"', ''), ' ')"


TAG_INDEX = f"SELECT recipe_id, recipe_name, {clean_label_sql('unnest(tag_list)')} AS tag FROM recipe"

INGREDIENT_INDEX = f"""
SELECT recipe_id, recipe_name, {clean_label_sql("unnest(ingredients)")} AS ingredient FROM recipe
"""

RECIPE_TAGS = f"SELECT DISTINCT recipe_id, tag FROM ({TAG_INDEX}) WHERE tag <> ''"

RECIPE_INGREDIENTS = f"""
SELECT DISTINCT recipe_id, ingredient FROM ({INGREDIENT_INDEX}) WHERE ingredient <> ''
"""

ACTIVE_PREFERENCE_COUNT = """
SELECT customer_id, sum(is_active::INT)::BIGINT AS food_pref_count
FROM customer_survey
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING bool_or(is_active)
"""

_ACTIVE_TAG_ANSWERS = f"""
SELECT customer_id, tag_property, {clean_label_sql("tag_property")} AS tag
FROM customer_survey JOIN recipe_tags USING (tag_id)
WHERE is_active AND customer_id IS NOT NULL
"""

CUSTOMER_TAGS = (
    f"SELECT DISTINCT customer_id, tag FROM ({_ACTIVE_TAG_ANSWERS}) WHERE tag <> ''"
)

FIRST_PREFERENCES = f"""
SELECT customer_id, list(tag ORDER BY tag_property)[:3] AS firsts
FROM ({_ACTIVE_TAG_ANSWERS})
GROUP BY customer_id
"""

TAG_SUPPLY_DEMAND = f"""
SELECT tag, coalesce(customers, 0) AS customer_count, coalesce(recipes, 0) AS recipe_count,
       coalesce(customers, 0) / recipes AS customers_per_recipe
FROM (SELECT DISTINCT {clean_label_sql("tag_property")} AS tag FROM recipe_tags)
FULL JOIN (SELECT tag, count(*) AS recipes FROM ({RECIPE_TAGS}) GROUP BY tag) USING (tag)
LEFT JOIN (SELECT tag, count(*) AS customers FROM ({CUSTOMER_TAGS}) GROUP BY tag) USING (tag)
WHERE tag <> ''
"""

PREFERENCE_AFFINITY = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS audience,
           count(DISTINCT customer_id) OVER () AS everyone
    FROM ({CUSTOMER_TAGS})
)
SELECT a.tag, b.tag AS other_tag, count(*) AS customer_count, count(*) / a.audience AS confidence,
       count(*) * a.everyone / (a.audience * b.audience) AS lift
FROM held AS a JOIN held AS b ON a.customer_id = b.customer_id AND a.tag <> b.tag
GROUP BY a.tag, b.tag, a.audience, b.audience, a.everyone
HAVING count(*) >= 2
"""

SIMILAR_RECIPES = f"""
WITH needs AS (
    SELECT *, count(*) OVER (PARTITION BY recipe_id) AS size FROM ({RECIPE_INGREDIENTS})
)
SELECT a.recipe_id, b.recipe_id AS other_recipe_id, count(*) AS shared_ingredients,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM needs AS a JOIN needs AS b ON a.ingredient = b.ingredient AND a.recipe_id < b.recipe_id
GROUP BY a.recipe_id, b.recipe_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

WEEKLY_INGREDIENT_DEMAND = f"""
WITH demand AS (
    SELECT date_trunc('week', event_day)::DATE AS week_start, ingredient,
           count(DISTINCT (event_id, event_timestamp, recipe_id)) AS order_count
    FROM ({PARSED_ROWS}) JOIN ({RECIPE_INGREDIENTS}) USING (recipe_id)
    WHERE event_name = 'order_kit' AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT demand.*, coalesce(earlier.order_count, 0) AS previous_week_count
FROM demand
LEFT JOIN demand AS earlier
    ON earlier.ingredient = demand.ingredient AND earlier.week_start = demand.week_start - 7
"""


def _tokenize_sql(text: str) -> str:
    return rf"list_distinct(regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+'))"


_RECIPE_TEXT = "array_to_string(list_concat([recipe_name], ingredients, tag_list), ' ')"

SEARCH_CATALOG_COVERAGE = f"""
SELECT term, search_count, count(recipe_id) AS recipe_count,
       first(recipe_id ORDER BY len(list_intersect(asked, named)) DESC, recipe_id) AS best_recipe_id
FROM (
    SELECT term, {_tokenize_sql("term")} AS asked, count(DISTINCT event_id) AS search_count
    FROM ({PARSED_ROWS}) WHERE event_name = 'search' AND term IS NOT NULL GROUP BY term
)
LEFT JOIN (
    SELECT recipe_id, {_tokenize_sql("coalesce(recipe_name, '')")} AS named, {_tokenize_sql(_RECIPE_TEXT)} AS held
    FROM recipe
) ON len(asked) > 0 AND list_has_all(held, asked)
GROUP BY ALL
"""
