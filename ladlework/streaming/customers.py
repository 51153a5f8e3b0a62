"""Streaming jobs that maintain customers' supplier assignments and food preferences."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.geo import to_rounded_miles
from ladlework.functions.text import clean_label
from ladlework.operators.joins import skew_safe_join
from ladlework.operators.ranking import ascending_nulls_last, first_per_group
from ladlework.plans.delivery.places import (
    PLACE_COLUMNS,
    POINT_COLUMNS,
    get_place_points,
    with_place_keys,
)
from ladlework.plans.delivery.suppliers import geocode_suppliers, with_nearest_suppliers
from ladlework.plans.menu.preferences import (
    PREFERENCE_SLOTS,
    get_active_labels,
    count_active_answers,
    get_top_preferences,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.store import Changes, Store, StoredTable
from ladlework.sources.tables import Tables
from ladlework.streaming.runner import run_available_now

_SLOT_COLUMNS = [f"food_preference{slot + 1}" for slot in range(PREFERENCE_SLOTS)]

# The supplier is null if the customer's location is missing a coordinate.
ASSIGNMENTS = StoredTable(
    "supplier_assignments",
    "customer_id bigint, supplier_id bigint, miles_from_customer bigint, lat double, lon double",
    key=("customer_id",),
    bucket_column="customer_id",
)
PREFERENCES = StoredTable(
    "preferences",
    "customer_id bigint, food_pref_count bigint, first_labels array<string>, "
    + ", ".join(f"{name} string" for name in _SLOT_COLUMNS),
    key=("customer_id",),
    bucket_column="customer_id",
)


def merge_assignments(store: Store, addresses: DataFrame, places: DataFrame) -> Changes:
    """Upsert each batch customer's assignment, using their southernmost stored or new location."""
    keyed_addresses = with_place_keys(
        addresses.filter(F.col("customer_id").isNotNull())
    )
    matched = skew_safe_join(keyed_addresses, places, PLACE_COLUMNS)
    miles = to_rounded_miles("metres").alias("miles_from_customer")
    incoming = materialize(
        matched.select("customer_id", "supplier_id", miles, *POINT_COLUMNS).distinct()
    )
    existing = store.read(ASSIGNMENTS, like=incoming).join(
        incoming, "customer_id", "left_semi"
    )
    return {
        ASSIGNMENTS: first_per_group(
            incoming.union(existing),
            ["customer_id"],
            ascending_nulls_last(*POINT_COLUMNS),
        )
    }


def merge_preferences(store: Store, survey: DataFrame, tags: DataFrame) -> Changes:
    """Add the batch's answers to each customer's count and re-rank with the stored top labels."""
    counts = materialize(count_active_answers(survey))
    existing = store.read(PREFERENCES, like=counts).join(
        counts, "customer_id", "left_semi"
    )
    totals = (
        counts.union(existing.select(*counts.columns))
        .groupBy("customer_id")
        .agg(F.sum("food_pref_count").alias("food_pref_count"))
    )
    existing_labels = existing.select("customer_id", F.explode("first_labels"))
    ranked = get_top_preferences(get_active_labels(survey, tags).union(existing_labels))
    labels_by_rank = F.sort_array(F.collect_list(F.struct("rank", "tag_property")))[
        "tag_property"
    ]
    top_labels = ranked.groupBy("customer_id").agg(labels_by_rank.alias("first_labels"))
    slots = {
        name: clean_label(F.get("first_labels", i))
        for i, name in enumerate(_SLOT_COLUMNS)
    }
    return {
        PREFERENCES: totals.join(top_labels, "customer_id", "left").withColumns(slots)
    }


def stream_supplier_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign suppliers as addresses arrive, reassigning when a customer's location changes."""
    tables = Tables(spark, data_dir)
    supplier_points = geocode_suppliers(tables.supplier_info, tables.us_cities)
    places = materialize(
        with_nearest_suppliers(get_place_points(tables.us_cities), supplier_points)
    )
    merge_fn = functools.partial(merge_assignments, places=places)
    assignments = run_available_now(
        tables.stream("customer_address"), merge_fn, output_dir
    ).read(ASSIGNMENTS)
    assigned_customers = assignments.filter(F.col("supplier_id").isNotNull()).drop(
        *POINT_COLUMNS
    )
    return assigned_customers.join(
        tables.customer_data.select("customer_id"), "customer_id"
    )


def stream_preference_slots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's preference count and top three preferences."""
    tables = Tables(spark, data_dir)
    merge_fn = functools.partial(merge_preferences, tags=tables.recipe_tags)
    store = run_available_now(tables.stream("customer_survey"), merge_fn, output_dir)
    return store.read(PREFERENCES).drop("first_labels")
