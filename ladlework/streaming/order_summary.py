"""Incremental summary of the largest orders for each customer in a cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.operators.joins import skew_safe_join
from ladlework.plans.orders.cohorts import (
    NUM_TOP_ORDERS,
    URGENT_AUTOMOBILE,
    get_largest_orders,
    aggregate_order_totals,
)
from ladlework.sources.store import Changes, Store, StoredTable
from ladlework.sources.tables import Tables
from ladlework.streaming.runner import calendar_period, run_available_now

ORDER_SUMMARY = StoredTable(
    "order_summary",
    "customer_key bigint, order_count bigint, last_order_date date, total_spent double,"
    " top_orders array<struct<order_key: bigint, total_price: double>>",
    key=("customer_key",),
    bucket_column="customer_key",
)


def merge_order_summary(store: Store, headers: DataFrame) -> Changes:
    """Upsert customer summaries from order headers, which must not appear in an earlier batch.

    An order outside a customer's top N can never re-enter it, so the stored top orders are the
    only earlier orders that need to be retained.
    """
    new_totals = aggregate_order_totals(headers)
    existing = store.read(ORDER_SUMMARY, like=headers).join(
        new_totals, "customer_key", "left_semi"
    )
    totals = (
        new_totals.union(existing.select(*new_totals.columns))
        .groupBy("customer_key")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )
    old_top_orders = existing.select("customer_key", F.inline("top_orders"))
    top_orders = get_largest_orders(
        old_top_orders.union(headers.select(*old_top_orders.columns))
    )
    return {ORDER_SUMMARY: totals.join(top_orders, "customer_key")}


def read_order_summary(store: Store) -> DataFrame:
    """Read the stored summary, with the top order keys flattened into columns."""
    order_keys = [
        F.get("top_orders.order_key", index).alias(f"order_{index + 1}_key")
        for index in range(NUM_TOP_ORDERS)
    ]
    summary = store.read(ORDER_SUMMARY)
    return summary.select(
        "customer_key", "order_count", "last_order_date", *order_keys, "total_spent"
    )


def urgent_order_summary_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge urgent automobile orders into a stored top-three summary, one batch per order year."""
    tables = Tables(spark, data_dir)
    customer = tables.customer

    def merge_batch(store: Store, headers: DataFrame) -> Changes:
        segment_customers = URGENT_AUTOMOBILE.customers(customer)
        return merge_order_summary(
            store, skew_safe_join(headers, segment_customers, ["customer_key"])
        )

    urgent_orders = URGENT_AUTOMOBILE.priority_orders(tables.stream("orders"))
    store = run_available_now(
        urgent_orders, merge_batch, output_dir, calendar_period("order_date", "year")
    )
    return read_order_summary(store)
