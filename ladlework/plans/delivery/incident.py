"""Customers affected by a faulty shipment, and their distances to partner stores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.geo import distance_metres, to_rounded_miles
from ladlework.functions.text import full_name
from ladlework.operators.joins import expanding_join, lookup_join, cross_join_lookup
from ladlework.operators.ranking import ascending_nulls_last, first_per_group
from ladlework.operators.spatial import with_nearest_sites
from ladlework.plans.delivery.places import (
    PLACE_COLUMNS,
    POINT_COLUMNS,
    as_sites,
    geocode,
    place_join_keys,
    get_place_points,
    with_place_keys,
)
from ladlework.plans.menu.preferences import count_active_answers
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

_PAIRS_PER_TASK = 1000


@dataclass(frozen=True)
class Incident:
    """The areas affected by a faulty shipment and the partner stores that agreed to help.

    `areas` maps a state to case-insensitive substrings of affected city names. `stores` maps
    each partner store's city to its state, spelled as in the gazetteer, in order of preference.
    """

    areas: Mapping[str, Sequence[str]]
    stores: Mapping[str, str]

    def affects(self, city_col: str, state_col: str) -> Column:
        """Return a predicate for rows whose city and state are in an affected area."""
        is_affected = F.lit(False)
        for area_state, substrings in self.areas.items():
            for substring in substrings:
                is_affected |= (F.col(state_col) == area_state) & F.upper(
                    city_col
                ).contains(substring.upper())
        return is_affected

    def store_number(self) -> Column:
        """Return the index in `stores` of the store matching a gazetteer row, or null if none."""
        return F.coalesce(
            *[
                F.when(
                    (F.col("city_name") == city) & (F.col("state_abbr") == state), index
                )
                for index, (city, state) in enumerate(self.stores.items())
            ]
        )


# The areas that received kits without their fresh parsley, and the two stores that supply it.
MISSING_PARSLEY = Incident(
    areas={
        "KY": ("concord", "georgetown", "ashland"),
        "CA": ("oakland", "pleasant hill"),
        "TX": ("arlington", "brownsville"),
    },
    stores={"CHICAGO": "IL", "GARY": "IN"},
)


def with_store_miles(
    addresses: DataFrame, cities: DataFrame, incident: Incident = MISSING_PARSLEY
) -> DataFrame:
    """Add `<city>_store_distance_miles` for each store to addresses that match the gazetteer.

    Rows are not deduplicated: an address is joined with every gazetteer row for its place and with
    every combination of one gazetteer row per store. The result is empty if any store is missing.
    """
    df = lookup_join(
        with_place_keys(addresses),
        cities.select(*place_join_keys(), "geo_location"),
        PLACE_COLUMNS,
    )
    for index, city in enumerate(incident.stores):
        store = cities.filter(incident.store_number() == index).select(
            F.col("geo_location").alias("store")
        )
        distance = to_rounded_miles(
            distance_metres(F.col("geo_location"), F.col("store"))
        )
        column_name = f"{city.lower().replace(' ', '_')}_store_distance_miles"
        df = (
            cross_join_lookup(df, store).withColumn(column_name, distance).drop("store")
        )
    return df.drop(*PLACE_COLUMNS, "geo_location")


def build_affected_customer_report(
    customers: DataFrame,
    addresses: DataFrame,
    cities: DataFrame,
    survey: DataFrame,
    incident: Incident = MISSING_PARSLEY,
) -> DataFrame:
    """Return the affected customers who have an active preference, sorted by name.

    The state must match exactly. If a customer has n rows in `with_store_miles`, each is repeated
    n times; use `build_contact_list` for one row per customer.
    """
    affected_addresses = addresses.filter(
        incident.affects("customer_city", "customer_state")
    )
    store_distances = materialize(
        with_store_miles(affected_addresses, cities, incident)
    )
    customer_details = (
        store_distances.groupBy("customer_id")
        .agg(F.count("*").alias("pairings"))
        .join(customers, "customer_id")
        .join(count_active_answers(survey), "customer_id")
    )
    store_columns = [
        name for name in store_distances.columns if name not in addresses.columns
    ]
    return (
        expanding_join(
            store_distances,
            customer_details,
            ["customer_id"],
            rows_per_task=_PAIRS_PER_TASK,
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "pairings")))
        .withColumn("customer_name", full_name("first_name", "last_name"))
        .orderBy(*ascending_nulls_last("customer_name", "customer_id", "copy"))
        .select(
            "customer_name",
            "customer_city",
            "customer_state",
            "food_pref_count",
            *store_columns,
        )
    )


def build_contact_list(
    customers: DataFrame,
    addresses: DataFrame,
    cities: DataFrame,
    incident: Incident = MISSING_PARSLEY,
) -> DataFrame:
    """Return each affected customer once with the nearest store, matching normalized addresses."""
    store_points = cities.select(
        incident.store_number().alias("site_id"), *POINT_COLUMNS
    )
    stores = first_per_group(
        store_points.dropna(subset="site_id"),
        ["site_id"],
        ascending_nulls_last(*POINT_COLUMNS),
    )
    places = with_nearest_sites(
        get_place_points(cities).filter(incident.affects(*PLACE_COLUMNS)),
        as_sites(stores),
    )
    nearest = F.get("nearest", 0)
    return customers.join(geocode(addresses, places), "customer_id").select(
        "customer_id",
        "email",
        F.get(F.lit(list(incident.stores)), nearest["site_id"]).alias("nearest_store"),
        to_rounded_miles(nearest["metres"]).alias("store_miles"),
    )


def area_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses whose raw city and state match an area affected by the faulty shipment."""
    addresses = Tables(spark, data_dir).customer_address
    return addresses.filter(MISSING_PARSLEY.affects("customer_city", "customer_state"))


def anchor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in miles from every valid address to each of the two partner stores."""
    tables = Tables(spark, data_dir)
    return with_store_miles(tables.customer_address, tables.us_cities)


def affected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List affected customers with their preference count and miles to both partner stores."""
    tables = Tables(spark, data_dir)
    return build_affected_customer_report(
        tables.customer_data,
        tables.customer_address,
        tables.us_cities,
        tables.customer_survey,
    )


def affected_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer affected by the faulty shipment once, with the nearest partner store."""
    tables = Tables(spark, data_dir)
    return build_contact_list(
        tables.customer_data, tables.customer_address, tables.us_cities
    )
