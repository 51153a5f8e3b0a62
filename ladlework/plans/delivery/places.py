"""Match raw addresses against the gazetteer and geocode each customer to a single point."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.geo import has_coordinates, point
from ladlework.functions.text import normalize_place
from ladlework.operators.joins import skew_safe_join, lookup_join
from ladlework.operators.ranking import ascending_nulls_last, first_per_group
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

PLACE_COLUMNS = ["city_name", "state_abbr"]
POINT_COLUMNS = ["lat", "lon"]


def place_join_keys(
    city_col: str = "city_name", state_col: str = "state_abbr"
) -> list[Column]:
    """Return the normalized `PLACE_COLUMNS` used to join addresses to the gazetteer."""
    return [
        normalize_place(city_col).alias("city_name"),
        normalize_place(state_col).alias("state_abbr"),
    ]


def normalize_gazetteer(cities: DataFrame) -> DataFrame:
    """Return each gazetteer row's join keys and coordinates. A place can have several rows."""
    return cities.select(*place_join_keys(), *POINT_COLUMNS)


def get_place_points(cities: DataFrame) -> DataFrame:
    """Deduplicate the gazetteer to one row per place, keeping the southernmost point."""
    return first_per_group(
        normalize_gazetteer(cities), PLACE_COLUMNS, ascending_nulls_last(*POINT_COLUMNS)
    )


def with_place_keys(addresses: DataFrame) -> DataFrame:
    """Add the normalized `PLACE_COLUMNS` to each address, whether or not the place exists."""
    return addresses.select("*", *place_join_keys("customer_city", "customer_state"))


def filter_valid_addresses(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep the addresses that have a `customer_id` and match a place in the gazetteer."""
    known_places = normalize_gazetteer(cities).select(*PLACE_COLUMNS)
    return lookup_join(
        _get_customer_places(addresses), known_places, PLACE_COLUMNS, "left_semi"
    )


def get_valid_customer_ids(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each distinct `customer_id` with at least one valid address."""
    return filter_valid_addresses(addresses, cities).select("customer_id").distinct()


def geocode(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """Join addresses to `places` and keep the southernmost match for each `customer_id`.

    `places` is the output of `get_place_points`; any extra columns are passed through. Add values
    that depend only on the point to `places`, so that they are computed once per place.
    """
    matches = skew_safe_join(
        _get_customer_places(addresses), materialize(places), PLACE_COLUMNS
    )
    return first_per_group(
        matches,
        ["customer_id"],
        ascending_nulls_last(*POINT_COLUMNS, "state_abbr", "city_name"),
    )


def locate_customers(
    customers: DataFrame, addresses: DataFrame, places: DataFrame
) -> DataFrame:
    """Geocode addresses, keeping only customers with an account and both coordinates."""
    geocoded = (
        geocode(addresses, places).filter(has_coordinates(point())).drop(*PLACE_COLUMNS)
    )
    # Use an inner join: Spark would push a semi join below the per-customer deduplication.
    return geocoded.join(customers.select("customer_id"), "customer_id")


def read_located_customers(tables: Tables) -> DataFrame:
    """Return the `customer_id`, `lat` and `lon` of the located customers in the input tables."""
    places = get_place_points(tables.us_cities)
    return locate_customers(tables.customer_data, tables.customer_address, places)


def count_customers_per_point(located_customers: DataFrame) -> DataFrame:
    """Return the customer count (`customers`) and minimum customer id (`lowest_id`) per point.

    The row count is bounded by the size of the gazetteer, so spatial operations use this aggregate.
    """
    return located_customers.groupBy(*POINT_COLUMNS).agg(
        F.count("*").alias("customers"), F.min("customer_id").alias("lowest_id")
    )


def as_sites(points: DataFrame) -> DataFrame:
    """Rename the coordinate columns to those that spatial operators expect in the second input."""
    return points.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})


def normalize_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gazetteer with names normalized for address matching."""
    return normalize_gazetteer(Tables(spark, data_dir).us_cities)


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers with at least one address that matches the gazetteer."""
    tables = Tables(spark, data_dir)
    return get_valid_customer_ids(tables.customer_address, tables.us_cities)


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve raw addresses to one place and point per customer."""
    tables = Tables(spark, data_dir)
    geocoded = geocode(tables.customer_address, get_place_points(tables.us_cities))
    return geocoded.select("customer_id", *PLACE_COLUMNS, *POINT_COLUMNS)


def _get_customer_places(addresses: DataFrame) -> DataFrame:
    customer_addresses = addresses.filter(F.col("customer_id").isNotNull())
    return with_place_keys(customer_addresses).select("customer_id", *PLACE_COLUMNS)
