"""Delivery network planning: catchments, zones and new supplier sites.

The inputs are located customers (`customer_id`, `lat`, `lon`). They are aggregated per point first,
so the cost of the spatial operations does not depend on the number of customers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.geo import (
    METRES_PER_MILE,
    distance_metres,
    has_coordinates,
    point,
)
from ladlework.operators.graph import connected_components
from ladlework.operators.joins import lookup_join
from ladlework.operators.spatial import join_within_radius
from ladlework.plans.delivery.places import (
    POINT_COLUMNS,
    as_sites,
    count_customers_per_point,
    read_located_customers,
)
from ladlework.plans.delivery.suppliers import geocode_suppliers
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def count_catchment_customers(
    located_customers: DataFrame,
    cities: DataFrame,
    radii_miles: Sequence[int] = (10, 25, 50),
) -> DataFrame:
    """Count the customers within each radius of every gazetteer point, as `customers_<radius>`."""
    centres = cities.filter(has_coordinates(point())).select(*POINT_COLUMNS).distinct()
    customer_points = as_sites(
        count_customers_per_point(located_customers).drop("lowest_id")
    )
    radius_by_column = {
        f"customers_{radius}": radius * METRES_PER_MILE for radius in radii_miles
    }
    counts = (
        join_within_radius(centres, customer_points, max(radius_by_column.values()))
        .groupBy(*POINT_COLUMNS)
        .agg(
            *[
                F.sum(F.when(F.col("metres") <= metres, F.col("customers"))).alias(name)
                for name, metres in radius_by_column.items()
            ]
        )
    )
    return centres.join(counts, POINT_COLUMNS, "left").fillna(0, list(radius_by_column))


def assign_contiguous_zones(
    located_customers: DataFrame, max_hop_miles: float = 15
) -> DataFrame:
    """Assign customers to zones: connected components of points linked within `max_hop_miles`."""
    nodes = materialize(
        count_customers_per_point(located_customers).select(
            *POINT_COLUMNS,
            F.col("lowest_id").alias("node"),
            F.col("customers").alias("weight"),
        )
    )
    edges = join_within_radius(
        nodes.select(F.col("node").alias("a"), *POINT_COLUMNS),
        as_sites(nodes.select(F.col("node").alias("b"), *POINT_COLUMNS)),
        max_hop_miles * METRES_PER_MILE,
    )
    zones = connected_components(nodes, edges.filter(F.col("a") < F.col("b")))
    return lookup_join(located_customers, zones, POINT_COLUMNS).select(
        "customer_id",
        F.col("group_id").alias("zone_id"),
        F.col("group_weight").alias("zone_customers"),
    )


def choose_new_sites(
    located_customers: DataFrame,
    existing_points: DataFrame,
    max_sites: int = 5,
    radius_miles: float = 100,
) -> DataFrame:
    """Greedily select up to `max_sites` customer points that cover the most uncovered customers.

    Each candidate's marginal gain is computed once and updated incrementally: after each
    selection, only the newly covered customers are subtracted from nearby candidates.
    """
    radius_metres = radius_miles * METRES_PER_MILE
    customer_points = materialize(
        count_customers_per_point(located_customers).drop("lowest_id")
    )

    def compute_gain_deltas(points: DataFrame, sign: int) -> DataFrame:
        pairs = join_within_radius(
            customer_points.select(*POINT_COLUMNS), as_sites(points), radius_metres
        )
        return pairs.select(
            *POINT_COLUMNS, (sign * F.col("customers")).alias("newly_covered")
        )

    covered = join_within_radius(
        customer_points, as_sites(existing_points.select(*POINT_COLUMNS)), radius_metres
    )
    uncovered = materialize(customer_points.join(covered, POINT_COLUMNS, "left_anti"))
    gains = compute_gain_deltas(uncovered, +1)
    selected_sites = gains.select(
        F.lit(0).cast("bigint").alias("site_rank"), "*"
    ).limit(0)
    for site_rank in range(1, max_sites + 1):
        gains = materialize(
            gains.groupBy(*POINT_COLUMNS)
            .agg(F.sum("newly_covered").alias("newly_covered"))
            .filter(F.col("newly_covered") > 0)
        )
        best_candidate = gains.orderBy(F.desc("newly_covered"), *POINT_COLUMNS).limit(1)
        site = best_candidate.first()
        if site is None:
            break
        selected_sites = selected_sites.union(
            best_candidate.select(F.lit(site_rank), "*")
        )
        is_covered = (
            distance_metres(point(F.lit(site.lon), F.lit(site.lat)), point())
            <= radius_metres
        )
        gains = gains.union(compute_gain_deltas(uncovered.filter(is_covered), -1))
        uncovered = uncovered.filter(~is_covered)
    return selected_sites


def place_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers within 10, 25 and 50 miles of every point, to choose partner stores."""
    tables = Tables(spark, data_dir)
    return count_catchment_customers(read_located_customers(tables), tables.us_cities)


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into delivery zones whose stops are connected by hops of at most 15 miles."""
    return assign_contiguous_zones(
        materialize(read_located_customers(Tables(spark, data_dir)))
    )


def new_supplier_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose five new supplier sites that cover the most unserved customers within 100 miles."""
    tables = Tables(spark, data_dir)
    existing_points = geocode_suppliers(tables.supplier_info, tables.us_cities)
    return choose_new_sites(read_located_customers(tables), existing_points)
