"""Lookup queries for customer locations and their distances to stores and suppliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.geo import (
    distance_metres,
    has_coordinates,
    miles,
    point,
    to_rounded_miles,
)
from ladlework.operators.joins import lookup_join, cross_join_lookup
from ladlework.plans.delivery.places import (
    PLACE_COLUMNS,
    POINT_COLUMNS,
    as_sites,
    count_customers_per_point,
    normalize_gazetteer,
    read_located_customers,
    with_place_keys,
)
from ladlework.plans.delivery.suppliers import geocode_suppliers
from ladlework.sources.tables import Tables

REACH_MILES = (100, 250, 500)


def address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gazetteer points that match each address's city and state."""
    tables = Tables(spark, data_dir)
    matches = lookup_join(
        with_place_keys(tables.customer_address),
        normalize_gazetteer(tables.us_cities),
        PLACE_COLUMNS,
    )
    return matches.select("customer_id", *PLACE_COLUMNS, *POINT_COLUMNS)


def address_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's candidate points as (lon, lat), with a `mappable` flag."""
    candidates = address_candidates(spark, data_dir).withColumn("location", point())
    is_mappable = has_coordinates(F.col("location")).alias("mappable")
    return candidates.select("customer_id", "location.*", is_mappable)


def metres_to_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geocoded customer's distance in metres to the Chicago store.

    The store location is the southernmost gazetteer point for Chicago.
    """
    tables = Tables(spark, data_dir)
    is_chicago = (F.col("city_name") == "CHICAGO") & (F.col("state_abbr") == "IL")
    chicago_points = tables.us_cities.filter(
        is_chicago & has_coordinates(F.col("geo_location"))
    )
    store_location = (
        chicago_points.orderBy("geo_location.lat", "geo_location.lon")
        .limit(1)
        .select("geo_location")
    )
    return cross_join_lookup(read_located_customers(tables), store_location).select(
        "customer_id", distance_metres(point(), F.col("geo_location")).alias("metres")
    )


def miles_to_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geocoded customer's unrounded distance in miles to the Chicago store."""
    return metres_to_chicago(spark, data_dir).select(
        "customer_id", miles("metres").alias("miles")
    )


def customers_by_miles_to_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded customers by distance to the Chicago store, rounded to the nearest mile."""
    by_miles = metres_to_chicago(spark, data_dir).groupBy(
        to_rounded_miles("metres").alias("miles")
    )
    return by_miles.agg(F.count("*").alias("customer_count"))


def supplier_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded customers within 100, 250 and 500 miles of each supplier."""
    min_distances = (
        _compute_route_distances(Tables(spark, data_dir))
        .groupBy("supplier_id", *POINT_COLUMNS, "customers")
        .agg(miles(F.min("metres")).alias("miles"))
    )

    def count_customers_within(radius_miles: int) -> Column:
        customers_in_range = F.when(
            F.col("miles") <= radius_miles, F.col("customers")
        ).otherwise(0)
        return F.sum(customers_in_range).alias(f"within_{radius_miles}_miles")

    return min_distances.groupBy("supplier_id").agg(
        *map(count_customers_within, REACH_MILES)
    )


def longest_delivery_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's maximum distance in metres to any geocoded customer."""
    by_supplier = _compute_route_distances(Tables(spark, data_dir)).groupBy(
        "supplier_id"
    )
    return by_supplier.agg(F.max("metres").alias("metres"))


def _compute_route_distances(tables: Tables) -> DataFrame:
    """Cross join supplier and customer points, with distance in `metres` and a `customers` count."""
    customer_points = count_customers_per_point(read_located_customers(tables)).drop(
        "lowest_id"
    )
    supplier_points = geocode_suppliers(tables.supplier_info, tables.us_cities).select(
        "supplier_id", *POINT_COLUMNS
    )
    distance = distance_metres(point(), point("site_lon", "site_lat"))
    return cross_join_lookup(customer_points, as_sites(supplier_points)).withColumn(
        "metres", distance
    )
