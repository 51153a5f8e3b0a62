"""Capacity-constrained assignment of customers to suppliers."""

import functools
import math
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.functions.geo import distance_metres, point, to_rounded_miles
from ladlework.operators.joins import lookup_join, cross_join_lookup
from ladlework.operators.ranking import first_per_group
from ladlework.operators.sequence import value_at_position
from ladlework.plans.delivery.places import (
    POINT_COLUMNS,
    as_sites,
    count_customers_per_point,
    read_located_customers,
)
from ladlework.plans.delivery.suppliers import geocode_suppliers
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def assign_within_capacity(
    located_customers: DataFrame,
    supplier_points: DataFrame,
    capacity_factor: Fraction = Fraction(6, 5),
) -> DataFrame:
    """Assign customers to suppliers, capping each at `capacity_factor` times an even share.

    The result matches a greedy assignment that sorts all customer-supplier pairs by rounded miles,
    supplier and customer, then accepts each pair whose customer is unassigned and whose supplier
    has capacity left.

    No customer is rejected before the first supplier overflows, so all can be matched to their
    nearest available supplier at once. The first supplier to overflow keeps its nearest customers
    up to capacity and is removed, and the rest are rematched: one iteration per supplier that
    fills up. Customers at the same point are assigned in id order, so each candidate row is a
    point and an id range, and individual customers are read only to find where to split a range.
    """
    located_customers = materialize(located_customers)
    sites = as_sites(
        supplier_points.select("supplier_id", *POINT_COLUMNS).dropna().distinct()
    )
    supplier_count = sites.select("supplier_id").distinct().count()
    capacity = math.ceil(
        capacity_factor * located_customers.count() / max(supplier_count, 1)
    )

    unassigned = count_customers_per_point(located_customers)
    metres = distance_metres(point(), point("site_lon", "site_lat"))
    distances = materialize(
        cross_join_lookup(unassigned.select(*POINT_COLUMNS), sites)
        .groupBy(*POINT_COLUMNS, "supplier_id")
        .agg(to_rounded_miles(F.min(metres)).alias("miles"))
    )
    assignments = []
    while True:
        nearest_available = first_per_group(
            distances, POINT_COLUMNS, ["miles", "supplier_id"]
        )
        candidates = materialize(unassigned.join(nearest_available, POINT_COLUMNS))
        overflow = _find_first_overflow(candidates, capacity)
        if overflow is None:
            assignments.append(candidates.withColumn("below_id", F.lit(None)))
            break
        is_full_supplier = F.col("supplier_id") == overflow.supplier_id
        at_cutoff = F.col("miles") == overflow.miles
        within_cutoff = is_full_supplier & (F.col("miles") <= overflow.miles)
        tied_customers = _get_customers_for_entries(
            candidates.filter(is_full_supplier & at_cutoff), located_customers
        )
        first_rejected_id = value_at_position(
            tied_customers, "customer_id", overflow.room + 1
        )
        rejected = tied_customers.filter(F.col("customer_id") >= first_rejected_id)

        accepted = candidates.filter(within_cutoff)
        remaining = candidates.filter(~within_cutoff)
        assignments.append(
            accepted.withColumn("below_id", F.when(at_cutoff, first_rejected_id))
        )
        unassigned = remaining.select(*unassigned.columns).union(
            count_customers_per_point(rejected)
        )
        distances = distances.filter(~is_full_supplier)

    return (
        _get_customers_for_entries(
            functools.reduce(DataFrame.unionByName, assignments), located_customers
        )
        .filter(F.col("below_id").isNull() | (F.col("customer_id") < F.col("below_id")))
        .select(
            "customer_id", "supplier_id", F.col("miles").alias("miles_from_customer")
        )
    )


def capacitated_supplier_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to nearby suppliers, capping each supplier at 20% above an even share."""
    tables = Tables(spark, data_dir)
    supplier_points = geocode_suppliers(tables.supplier_info, tables.us_cities)
    return assign_within_capacity(read_located_customers(tables), supplier_points)


def _find_first_overflow(candidates: DataFrame, capacity: int) -> Row | None:
    """Find the lowest `miles` at which a supplier overflows, and its remaining capacity, `room`."""
    running_total = F.sum("customers").over(
        Window.partitionBy("supplier_id").orderBy("miles")
    )
    return (
        candidates.groupBy("supplier_id", "miles")
        .agg(F.sum("customers").alias("customers"))
        .withColumn("room", capacity - (running_total - F.col("customers")))
        .filter(F.col("customers") > F.col("room"))
        .orderBy("miles", "supplier_id")
        .first()
    )


def _get_customers_for_entries(
    entries: DataFrame, located_customers: DataFrame
) -> DataFrame:
    return lookup_join(located_customers, entries, POINT_COLUMNS).filter(
        F.col("customer_id") >= F.col("lowest_id")
    )
