"""Extract kit orders from the raw activity log and dispatch them to suppliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.operators.joins import skew_safe_join, lookup_join
from ladlework.operators.ranking import ascending_nulls_last, first_per_group
from ladlework.plans.activity.events import ORDER_KIT, filter_by_event_names
from ladlework.plans.delivery.suppliers import nearest_supplier
from ladlework.sources.files import Folder
from ladlework.sources.scratch import materialize, new_scratch_path
from ladlework.sources.tables import Tables

DISPATCHED = "dispatched"
QUARANTINE = "quarantine"


def extract_kit_orders(activity: DataFrame) -> DataFrame:
    """Return kit order events deduplicated by `event_id`, keeping the earliest loaded record."""
    order_by = ascending_nulls_last(
        "loaded_at", "event_timestamp", "user_id", "recipe_id"
    )
    deduped = first_per_group(
        filter_by_event_names(activity, [ORDER_KIT], "recipe_id"),
        ["event_id"],
        order_by,
    )
    return deduped.select("event_id", "event_timestamp", "user_id", "recipe_id").toDF(
        "event_id", "ordered_at", "customer_id", "recipe_id"
    )


def route_orders(
    orders: DataFrame, customers: DataFrame, recipes: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Add `status` (the first failed check, or `dispatched`) and the route of each valid order."""
    route_cols = ["supplier_id", "miles_from_customer"]
    customer_routes = customers.select(
        "customer_id", F.lit(True).alias("known_customer")
    ).join(assignments.select("customer_id", *route_cols), "customer_id", "left")
    known_recipes = recipes.select("recipe_id", F.lit(True).alias("known_recipe"))
    orders_with_routes = lookup_join(orders, customer_routes, ["customer_id"], "left")
    status = (
        F.when(F.isnull("ordered_at"), "no_timestamp")
        .when(F.isnull("known_customer"), "unknown_customer")
        .when(F.isnull("known_recipe"), "unknown_recipe")
        .when(F.isnull("miles_from_customer"), "no_route")
        .otherwise(DISPATCHED)
    )
    return skew_safe_join(
        orders_with_routes, known_recipes, ["recipe_id"], "left"
    ).select(
        *orders.columns,
        status.alias("status"),
        *[F.when(status == DISPATCHED, F.col(name)).alias(name) for name in route_cols],
    )


def kit_order_dispatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid kit orders partitioned by supplier, and quarantine the rest with a reason.

    The job is idempotent: reruns and restarts append only orders not already in either table.
    """
    tables = Tables(spark, data_dir)
    orders = materialize(extract_kit_orders(tables.website_activity))
    assignments = nearest_supplier(spark, data_dir)
    routed = route_orders(orders, tables.customer_data, tables.recipe, assignments)
    output = Folder(spark, output_dir or new_scratch_path(spark, "dispatch"))

    def read_processed_orders() -> DataFrame:
        dispatched = output.read_table(DISPATCHED, routed.schema)
        return dispatched.union(output.read_table(QUARANTINE, routed.schema))

    new_orders = materialize(
        routed.join(read_processed_orders(), "event_id", "left_anti")
    )
    output.append_table(
        DISPATCHED, new_orders.filter(F.col("status") == DISPATCHED), "supplier_id"
    )
    output.append_table(QUARANTINE, new_orders.filter(F.col("status") != DISPATCHED))
    return read_processed_orders()
