"""Nearest-supplier assignment, supplier service load and outage fallbacks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.functions.geo import distance_metres, miles, point, to_rounded_miles
from ladlework.functions.numbers import safe_divide
from ladlework.operators.joins import lookup_join, cross_join_lookup
from ladlework.operators.ranking import ascending_nulls_last
from ladlework.operators.spatial import with_nearest_sites
from ladlework.plans.delivery.places import (
    POINT_COLUMNS,
    as_sites,
    geocode,
    locate_customers,
    get_place_points,
    get_valid_customer_ids,
)
from ladlework.sources.tables import Tables


def geocode_suppliers(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each supplier with the `lat` and `lon` of every gazetteer row for its place.

    The match is stricter than for customers: only the supplier's city is upper-cased and nothing
    is trimmed. A supplier with a padded city or a lower-case state does not match and is dropped.
    """
    join_condition = (F.col("city_name") == F.upper("supplier_city")) & (
        F.col("state_abbr") == F.col("supplier_state")
    )
    return cities.join(suppliers, join_condition).select(
        *suppliers.columns, *POINT_COLUMNS
    )


def with_nearest_suppliers(
    df: DataFrame, supplier_points: DataFrame, k: int = 1
) -> DataFrame:
    """Add `supplier_id` and `metres` for the nearest supplier point, or nulls if there is none.

    The array `nearest` holds (`metres`, `site_id`) for the `k` nearest distinct suppliers.
    """
    sites = as_sites(supplier_points).withColumnRenamed("supplier_id", "site_id")
    nearest = F.get("nearest", 0)
    return with_nearest_sites(df, sites, k).withColumns(
        {"supplier_id": nearest["site_id"], "metres": nearest["metres"]}
    )


def build_nearest_supplier_report(
    customers: DataFrame, addresses: DataFrame, cities: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return every customer with a valid address and their nearest supplier, sorted by name.

    If no distance can be computed, fall back to the geocoded supplier with the lowest id.
    """
    supplier_points = geocode_suppliers(suppliers, cities)
    default_supplier = supplier_points.agg(F.min("supplier_id")).scalar()
    places = with_nearest_suppliers(
        get_place_points(cities), supplier_points
    ).withColumns(
        {
            "supplier_id": F.coalesce("supplier_id", default_supplier),
            "miles_from_customer": to_rounded_miles("metres"),
        }
    )
    assignments = customers.join(geocode(addresses, places), "customer_id")
    return (
        lookup_join(
            assignments,
            suppliers.select("supplier_id", "supplier_name"),
            ["supplier_id"],
        )
        .select(
            *customers.columns, "supplier_id", "supplier_name", "miles_from_customer"
        )
        .orderBy(*ascending_nulls_last("last_name", "first_name", "customer_id"))
    )


def count_served_customers(
    customers: DataFrame, addresses: DataFrame, cities: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the row count of `build_nearest_supplier_report` without computing any distances."""
    has_suppliers = geocode_suppliers(suppliers, cities).agg(F.count("*") > 0).scalar()
    valid_customers = get_valid_customer_ids(addresses, cities).join(
        customers, "customer_id"
    )
    return valid_customers.agg(F.count("*").alias("valid")).select(
        F.when(has_suppliers, F.col("valid")).otherwise(0).alias("customer_count")
    )


def compute_supplier_distances(
    geocoded: DataFrame, supplier_points: DataFrame
) -> DataFrame:
    """Compute the unrounded metres from every geocoded customer to every supplier point."""
    sites = supplier_points.select(
        "supplier_id",
        F.col("lat").alias("supplier_lat"),
        F.col("lon").alias("supplier_lon"),
    )
    metres = distance_metres(point(), point("supplier_lon", "supplier_lat"))
    pairs = cross_join_lookup(geocoded.select("customer_id", *POINT_COLUMNS), sites)
    return pairs.select("customer_id", *sites.columns, metres.alias("distance_metres"))


def compute_service_load(
    assignments: DataFrame, suppliers: DataFrame, far_threshold_miles: float = 500
) -> DataFrame:
    """Compute customer counts and distance statistics per supplier from `supplier_id` and `metres`.

    Customers at the same point share a distance, so the exact median is computed from a small
    frequency table.
    """
    customer_count = F.col("customers")
    distance = F.col("miles")
    supplier_window = Window.partitionBy("supplier_id")
    running_total = F.sum(customer_count).over(supplier_window.orderBy(distance))
    loads = (
        assignments.groupBy("supplier_id", miles("metres").alias("miles"))
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "reaches_middle",
            2 * running_total >= F.sum(customer_count).over(supplier_window),
        )
        .groupBy("supplier_id")
        .agg(
            F.sum(customer_count).alias("customer_count"),
            F.sum(F.when(distance > far_threshold_miles, customer_count)).alias(
                "far_customers"
            ),
            safe_divide(F.sum(distance * customer_count), F.sum(customer_count)).alias(
                "avg_miles"
            ),
            F.min(F.when(F.col("reaches_middle"), distance)).alias("median_miles"),
            F.max(distance).alias("max_miles"),
        )
    )
    all_supplier_loads = suppliers.select("supplier_id").join(
        loads, "supplier_id", "left"
    )
    return all_supplier_loads.fillna({"customer_count": 0, "far_customers": 0})


def read_assigned_customers(tables: Tables, k: int = 1) -> DataFrame:
    """Return the located customers in `tables` with the columns from `with_nearest_suppliers`."""
    supplier_points = geocode_suppliers(tables.supplier_info, tables.us_cities)
    places = with_nearest_suppliers(
        get_place_points(tables.us_cities), supplier_points, k
    )
    return locate_customers(tables.customer_data, tables.customer_address, places)


def geocode_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each supplier with every gazetteer point that it may ship from."""
    tables = Tables(spark, data_dir)
    return geocode_suppliers(tables.supplier_info, tables.us_cities)


def nearest_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer with a valid address to the nearest supplier, with rounded miles."""
    tables = Tables(spark, data_dir)
    return build_nearest_supplier_report(
        tables.customer_data,
        tables.customer_address,
        tables.us_cities,
        tables.supplier_info,
    )


def nearest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest supplier for every place, for delivery quotes before sign-up."""
    tables = Tables(spark, data_dir)
    supplier_points = geocode_suppliers(tables.supplier_info, tables.us_cities)
    has_city_and_state = (F.col("city_name") != "") & (F.col("state_abbr") != "")
    return with_nearest_suppliers(
        get_place_points(tables.us_cities).filter(has_city_and_state), supplier_points
    ).select(
        "city_name",
        "state_abbr",
        "supplier_id",
        to_rounded_miles("metres").alias("miles"),
    )


def served_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who can be assigned a supplier."""
    tables = Tables(spark, data_dir)
    return count_served_customers(
        tables.customer_data,
        tables.customer_address,
        tables.us_cities,
        tables.supplier_info,
    )


def distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from every geocoded customer to every supplier point."""
    tables = Tables(spark, data_dir)
    geocoded = geocode(tables.customer_address, get_place_points(tables.us_cities))
    return compute_supplier_distances(
        geocoded.join(tables.customer_data.select("customer_id"), "customer_id"),
        geocode_suppliers(tables.supplier_info, tables.us_cities),
    )


def supplier_service_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's load and delivery distances under nearest-supplier assignment."""
    tables = Tables(spark, data_dir)
    return compute_service_load(read_assigned_customers(tables), tables.supplier_info)


def supplier_outage_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's fallback supplier and the extra miles if the nearest is unavailable."""
    fallback = F.get("nearest", 1)
    return read_assigned_customers(Tables(spark, data_dir), k=2).select(
        "customer_id",
        "supplier_id",
        fallback["site_id"].alias("fallback_supplier_id"),
        to_rounded_miles(fallback["metres"] - F.col("metres")).alias("extra_miles"),
    )
