"""DuckDB reference queries that the tests compare with the delivery jobs' results."""

from ladlework.plans.menu.sql import ACTIVE_PREFERENCE_COUNT


def distance_metres_sql(a: str, b: str) -> str:
    """Build SQL for the great-circle distance between tables or structs with `lat` and `lon`."""
    return f"""(2 * 6371008.8 * asin(sqrt(
        sin(radians({b}.lat - {a}.lat) / 2) ^ 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({b}.lon - {a}.lon) / 2) ^ 2
    )))"""


def _affected_area_sql(city_col: str, state_col: str) -> str:
    return f"""regexp_matches({city_col}, CASE {state_col}
        WHEN 'KY' THEN 'concord|georgetown|ashland'
        WHEN 'CA' THEN 'oakland|pleasant hill'
        WHEN 'TX' THEN 'arlington|brownsville'
    END, 'i')"""


_PLACES = """
SELECT * REPLACE (upper(trim(city_name, ' ')) AS city_name,
                  upper(trim(state_abbr, ' ')) AS state_abbr)
FROM us_cities
"""

_NORMALIZED_ADDRESSES = """
SELECT *, upper(trim(customer_city, ' ')) AS city_name,
       upper(trim(customer_state, ' ')) AS state_abbr
FROM customer_address
"""

ADDRESS_MATCHES = f"""
SELECT * FROM ({_NORMALIZED_ADDRESSES}) JOIN ({_PLACES}) USING (city_name, state_abbr)
"""

NORMALIZE_PLACES = f"SELECT city_name, state_abbr, lat, lon FROM ({_PLACES})"

GEOCODE_ADDRESSES = f"""
SELECT DISTINCT ON (customer_id) customer_id, city_name, state_abbr, lat, lon
FROM ({ADDRESS_MATCHES})
WHERE customer_id IS NOT NULL
ORDER BY customer_id, lat, lon, state_abbr, city_name
"""

VALIDATE_ADDRESSES = f"SELECT customer_id FROM ({GEOCODE_ADDRESSES})"

_GEOCODED_CUSTOMERS = (
    f"SELECT * FROM customer_data JOIN ({GEOCODE_ADDRESSES}) USING (customer_id)"
)

LOCATED_CUSTOMERS = f"""
SELECT customer_id, lat, lon FROM ({_GEOCODED_CUSTOMERS}) WHERE lat + lon IS NOT NULL
"""

GEOCODE_FACILITIES = """
SELECT supplier_info.*, lat, lon
FROM supplier_info, us_cities
WHERE city_name = upper(supplier_city) AND state_abbr = supplier_state
"""

DISTANCE_MATRIX = f"""
SELECT customer_id, supplier_id, depot.lat AS supplier_lat, depot.lon AS supplier_lon,
       {distance_metres_sql("home", "depot")} AS distance_metres
FROM ({_GEOCODED_CUSTOMERS}) AS home, ({GEOCODE_FACILITIES}) AS depot
"""

NEAREST_SUPPLIER = f"""
SELECT customer_data.*, supplier_id, supplier_name, miles_from_customer
FROM (
    SELECT customer_id, first(supplier_id ORDER BY distance_metres, supplier_id) AS supplier_id,
           round(min(distance_metres) / 1609)::BIGINT AS miles_from_customer
    FROM ({DISTANCE_MATRIX})
    GROUP BY customer_id
)
JOIN customer_data USING (customer_id)
JOIN supplier_info USING (supplier_id)
"""

SERVED_CUSTOMER_COUNT = f"SELECT count(*) AS customer_count FROM ({NEAREST_SUPPLIER})"

NEAREST_FACILITY = f"""
SELECT city_name, state_abbr,
       first(supplier_id ORDER BY {distance_metres_sql("place", "depot")}, supplier_id) AS supplier_id,
       round(min({distance_metres_sql("place", "depot")}) / 1609)::BIGINT AS miles
FROM (
    SELECT DISTINCT ON (city_name, state_abbr) * FROM ({NORMALIZE_PLACES}) ORDER BY ALL
) AS place
LEFT JOIN ({GEOCODE_FACILITIES}) AS depot
    ON place.lat + place.lon + depot.lat + depot.lon IS NOT NULL
WHERE length(city_name) * length(state_abbr) > 0
GROUP BY city_name, state_abbr
"""

SUPPLIERS_BY_DISTANCE = f"""
SELECT customer_id, list(supplier_id ORDER BY miles, supplier_id) AS suppliers,
       list(miles ORDER BY miles) AS distances
FROM (
    SELECT customer_id, supplier_id, min(distance_metres) / 1609 AS miles
    FROM ({DISTANCE_MATRIX})
    WHERE distance_metres IS NOT NULL
    GROUP BY ALL
)
GROUP BY customer_id
"""

SUPPLIER_OUTAGE_FALLBACK = f"""
SELECT customer_id, suppliers[1] AS supplier_id, suppliers[2] AS fallback_supplier_id,
       round(distances[2] - distances[1])::BIGINT AS extra_miles
FROM ({LOCATED_CUSTOMERS}) LEFT JOIN ({SUPPLIERS_BY_DISTANCE}) USING (customer_id)
"""

SUPPLIER_SERVICE_LOAD = f"""
SELECT supplier_id, count(customer_id) AS customer_count,
       count(*) FILTER (distances[1] > 500) AS far_customers, avg(distances[1]) AS avg_miles,
       list_sort(list(distances[1]))[(count(customer_id) + 1) // 2] AS median_miles,
       max(distances[1]) AS max_miles
FROM supplier_info LEFT JOIN ({SUPPLIERS_BY_DISTANCE}) ON suppliers[1] = supplier_id
GROUP BY supplier_id
"""

AREA_FILTER = f"""
SELECT * FROM customer_address WHERE {_affected_area_sql("customer_city", "customer_state")}
"""

_STORE_ROWS = """
SELECT * FROM us_cities WHERE city_name || '/' || state_abbr IN ('CHICAGO/IL', 'GARY/IN')
"""

ANCHOR_DISTANCES = f"""
SELECT customer_id, customer_city, customer_state,
       round({distance_metres_sql("home.geo_location", "a.geo_location")} / 1609)::BIGINT
           AS chicago_store_distance_miles,
       round({distance_metres_sql("home.geo_location", "b.geo_location")} / 1609)::BIGINT
           AS gary_store_distance_miles
FROM ({ADDRESS_MATCHES}) AS home, ({_STORE_ROWS}) AS a, ({_STORE_ROWS}) AS b
WHERE a.city_name < b.city_name
"""

AFFECTED_CUSTOMERS = f"""
SELECT first_name || ' ' || last_name AS customer_name, customer_city, customer_state,
       food_pref_count, chicago_store_distance_miles, gary_store_distance_miles
FROM (
    SELECT *, unnest(range(count(*) OVER (PARTITION BY customer_id))) AS repetition
    FROM ({ANCHOR_DISTANCES})
    WHERE {_affected_area_sql("customer_city", "customer_state")}
)
JOIN customer_data USING (customer_id)
JOIN ({ACTIVE_PREFERENCE_COUNT}) USING (customer_id)
"""

AFFECTED_CUSTOMER_CONTACTS = f"""
WITH homes AS (
    SELECT DISTINCT ON (customer_id) customer_id, lat, lon
    FROM ({ADDRESS_MATCHES})
    WHERE {_affected_area_sql("city_name", "state_abbr")}
    ORDER BY ALL
), stores AS (
    SELECT DISTINCT ON (city_name) city_name, lat, lon FROM ({_STORE_ROWS}) ORDER BY ALL
)
SELECT customer_id, email,
       first(city_name ORDER BY {distance_metres_sql("homes", "stores")}, city_name) AS nearest_store,
       round(min({distance_metres_sql("homes", "stores")}) / 1609)::BIGINT AS store_miles
FROM customer_data
JOIN homes USING (customer_id)
LEFT JOIN stores ON homes.lat + homes.lon + stores.lat + stores.lon IS NOT NULL
GROUP BY customer_id, email
"""

_PLACE_POINTS = (
    f"SELECT DISTINCT * FROM ({NORMALIZE_PLACES}) WHERE lat + lon IS NOT NULL"
)

ADDRESS_VALIDATION = f"""
WITH places AS (
    SELECT city_name, state_abbr, count(lat + lon) AS points
    FROM (SELECT DISTINCT * FROM ({NORMALIZE_PLACES}))
    GROUP BY ALL
)
SELECT customer_id, customer_city, customer_state,
       CASE WHEN coalesce(city_name, '') = '' OR coalesce(state_abbr, '') = '' THEN 'missing'
            WHEN state_abbr NOT IN (SELECT coalesce(state_abbr, '') FROM places)
                THEN 'unknown_state'
            WHEN points IS NULL THEN 'unknown_city'
            WHEN points > 1 THEN 'ambiguous'
            ELSE 'valid'
       END AS status,
       if(city_name <> '' AND state_abbr <> '', coalesce(points, 0), 0) AS point_count
FROM ({_NORMALIZED_ADDRESSES}) LEFT JOIN places USING (city_name, state_abbr)
"""

AMBIGUOUS_PLACE_IMPACT = f"""
SELECT city_name, state_abbr, point_count, spread_miles,
       count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT city_name, state_abbr, count(DISTINCT (a.lat, a.lon)) AS point_count,
           max({distance_metres_sql("a", "b")}) / 1609 AS spread_miles
    FROM ({_PLACE_POINTS}) AS a JOIN ({_PLACE_POINTS}) AS b USING (city_name, state_abbr)
    GROUP BY ALL
)
LEFT JOIN ({_NORMALIZED_ADDRESSES}) USING (city_name, state_abbr)
WHERE point_count > 1
GROUP BY ALL
"""

# The latitude prefilter is safe because 50 miles is less than 0.75 degrees of latitude.
PLACE_CATCHMENTS = f"""
SELECT lat, lon,
       coalesce(sum(customers) FILTER (miles <= 10), 0)::BIGINT AS customers_10,
       coalesce(sum(customers) FILTER (miles <= 25), 0)::BIGINT AS customers_25,
       coalesce(sum(customers) FILTER (miles <= 50), 0)::BIGINT AS customers_50
FROM (
    SELECT centre.*, customers, {distance_metres_sql("centre", "home")} / 1609 AS miles
    FROM (SELECT DISTINCT lat, lon FROM ({_PLACE_POINTS})) AS centre
    LEFT JOIN (
        SELECT lat, lon, count(*) AS customers FROM ({LOCATED_CUSTOMERS}) GROUP BY ALL
    ) AS home ON home.lat BETWEEN centre.lat - 0.75 AND centre.lat + 0.75
)
GROUP BY lat, lon
"""
