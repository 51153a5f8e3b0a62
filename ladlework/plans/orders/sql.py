"""DuckDB reference queries that the tests use to verify the order jobs."""

from ladlework.plans.activity.sql import PARSED_ROWS
from ladlework.plans.delivery.sql import NEAREST_SUPPLIER

COHORT_ORDERS = """
SELECT o_custkey AS customer_key, o_orderdate::DATE AS order_date, o_orderkey AS order_key,
       o_totalprice AS total_price
FROM orders
WHERE o_orderpriority = '1-URGENT'
  AND o_custkey IN (SELECT c_custkey FROM customer WHERE c_mktsegment = 'AUTOMOBILE')
"""

_COHORT_LINES = (
    f"SELECT * FROM ({COHORT_ORDERS}) JOIN lineitem ON l_orderkey = order_key"
)

COHORT_SUMMARY = f"""
SELECT customer_key, count(*) AS order_count, max(order_date) AS last_order_date,
       list(order_key ORDER BY total_price DESC, order_key)[:3] AS top_keys,
       list_sum(list(total_price ORDER BY total_price DESC, order_key)[:3]) AS total_spent
FROM ({COHORT_ORDERS})
GROUP BY customer_key
"""

_PART_SLOTS = ", ".join(
    f"best[{i}].part AS part_{i}_key, best[{i}].quantity AS part_{i}_quantity,"
    f" best[{i}].spend::DOUBLE AS part_{i}_total_spent"
    for i in (1, 2, 3)
)

LAST_ORDER_DATE = f"SELECT customer_key, last_order_date FROM ({COHORT_SUMMARY})"

TOP_ORDERS_ROLLUP = f"""
SELECT customer_key, total_spent, array_to_string(top_keys, ',') AS order_numbers
FROM ({COHORT_SUMMARY})
"""

TOP_LINES_WIDE = f"""
SELECT customer_key, {_PART_SLOTS}
FROM (
    SELECT customer_key,
           list(struct_pack(part := l_partkey, quantity := l_quantity, spend := l_extendedprice)
                ORDER BY l_extendedprice DESC, l_orderkey, l_partkey, l_quantity) AS best
    FROM ({_COHORT_LINES})
    GROUP BY customer_key
)
"""

URGENT_ORDER_REPORT = f"""
SELECT customer_key, last_order_date, array_to_string(top_keys, ',') AS order_numbers,
       total_spent, slots.* EXCLUDE (customer_key)
FROM ({COHORT_SUMMARY}) JOIN ({TOP_LINES_WIDE}) AS slots USING (customer_key)
ORDER BY last_order_date DESC, customer_key
LIMIT 100
"""

TOP_PARTS_BY_SPEND = f"""
WITH parts AS (
    SELECT customer_key, l_partkey AS part, sum(l_quantity) AS quantity,
           sum(l_extendedprice::DECIMAL(18, 2)) AS spend
    FROM ({_COHORT_LINES})
    WHERE l_partkey IS NOT NULL
    GROUP BY ALL
)
SELECT customer_key, {_PART_SLOTS}
FROM (
    SELECT customer_key, list(struct_pack(part, quantity, spend) ORDER BY spend DESC, part) AS best
    FROM parts
    GROUP BY customer_key
)
"""

TOP_ORDERS_ALL_COHORTS = """
SELECT c_custkey AS customer_key, o_orderpriority AS order_priority,
       c_mktsegment AS market_segment, count(*) AS order_count,
       max(o_orderdate)::DATE AS last_order_date,
       array_to_string(list(o_orderkey ORDER BY o_totalprice DESC, o_orderkey)[:3], ',')
           AS order_numbers,
       list_sum(list(o_totalprice ORDER BY o_totalprice DESC, o_orderkey)[:3]) AS total_spent
FROM customer JOIN orders ON o_custkey = c_custkey
WHERE o_orderpriority IS NOT NULL
GROUP BY c_custkey, o_orderpriority, c_mktsegment
"""

URGENT_PART_SPEND_RANKING = f"""
WITH parts AS (
    SELECT l_partkey AS part_key, sum(l_extendedprice::DECIMAL(18, 2)) AS spend,
           count(DISTINCT customer_key) AS customer_count
    FROM ({_COHORT_LINES})
    WHERE l_partkey IS NOT NULL AND l_extendedprice IS NOT NULL
    GROUP BY ALL
)
SELECT part_key, spend::DOUBLE AS total_spent, customer_count,
       row_number() OVER by_spend AS spend_rank,
       (sum(spend) OVER by_spend)::DOUBLE / nullif(sum(spend) OVER (), 0)::DOUBLE AS running_share
FROM parts
WINDOW by_spend AS (ORDER BY spend DESC, part_key)
"""

ORDER_LINE_RECONCILIATION = """
SELECT coalesce(o_orderkey, l_orderkey) AS order_key, o_orderkey IS NOT NULL AS has_order,
       c_custkey IS NOT NULL AS has_customer, count(l_orderkey) AS line_count,
       count(l_linenumber) - count(DISTINCT l_linenumber) AS repeated_lines
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
FULL JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY ALL
HAVING NOT has_order OR NOT has_customer OR line_count = 0 OR repeated_lines > 0
"""

KIT_ORDER_DISPATCH = f"""
SELECT event_id, event_timestamp AS ordered_at, user_id AS customer_id, placed.recipe_id,
       CASE WHEN event_timestamp IS NULL THEN 'no_timestamp'
            WHEN account.customer_id IS NULL THEN 'unknown_customer'
            WHEN recipe.recipe_id IS NULL THEN 'unknown_recipe'
            WHEN route.miles_from_customer IS NULL THEN 'no_route'
            ELSE 'dispatched'
       END AS status,
       if(status = 'dispatched', route.supplier_id, NULL) AS supplier_id,
       if(status = 'dispatched', route.miles_from_customer, NULL) AS miles_from_customer
FROM (
    SELECT DISTINCT ON (event_id) * FROM ({PARSED_ROWS}) WHERE event_name = 'order_kit'
    ORDER BY loaded_at, event_timestamp, user_id, recipe_id
) AS placed
LEFT JOIN customer_data AS account ON account.customer_id = user_id
LEFT JOIN recipe ON recipe.recipe_id = placed.recipe_id
LEFT JOIN ({NEAREST_SUPPLIER}) AS route ON route.customer_id = user_id
"""
