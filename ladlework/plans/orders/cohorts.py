"""Filter orders by market segment and priority, and find each customer's largest orders."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.numbers import exact_sum
from ladlework.operators.joins import lookup_join
from ladlework.operators.ranking import value_at_rank, top_n_per_group
from ladlework.sources.tables import Tables

NUM_TOP_ORDERS = 3


@dataclass(frozen=True)
class Cohort:
    """An exact-match filter on market segment and order priority."""

    segment: str
    priority: str

    def customers(self, customer: DataFrame) -> DataFrame:
        """Return the `customer_key` of each customer in the segment."""
        segment_customers = customer.filter(F.col("c_mktsegment") == self.segment)
        return segment_customers.select(F.col("c_custkey").alias("customer_key"))

    def priority_orders(self, orders: DataFrame) -> DataFrame:
        """Return the headers of all orders with the cohort's priority, regardless of segment."""
        headers = select_order_headers(orders).filter(
            F.col("order_priority") == self.priority
        )
        return headers.drop("order_priority")

    def restrict(self, df: DataFrame, customer: DataFrame) -> DataFrame:
        """Filter to rows whose `customer_key` is in the segment.

        Apply this after aggregating to avoid join skew: a customer with many orders then
        contributes only one row to the join.
        """
        return df.join(self.customers(customer), "customer_key")

    def orders(self, customer: DataFrame, orders: DataFrame) -> DataFrame:
        """Return the headers of the cohort's orders."""
        return lookup_join(
            self.priority_orders(orders), self.customers(customer), ["customer_key"]
        )


URGENT_AUTOMOBILE = Cohort(segment="AUTOMOBILE", priority="1-URGENT")


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Select the order header columns and rename them for reporting."""
    return orders.select(
        F.col("o_custkey").alias("customer_key"),
        F.to_date("o_orderdate").alias("order_date"),
        F.col("o_orderkey").alias("order_key"),
        F.col("o_totalprice").alias("total_price"),
        F.col("o_orderpriority").alias("order_priority"),
    )


def aggregate_order_totals(
    headers: DataFrame, keys: Sequence[str] = ("customer_key",)
) -> DataFrame:
    """Compute `order_count` and `last_order_date` over all orders in each group."""
    return headers.groupBy(*keys).agg(
        F.count("*").alias("order_count"), F.max("order_date").alias("last_order_date")
    )


def get_largest_orders(
    headers: DataFrame, keys: Sequence[str] = ("customer_key",), n: int = NUM_TOP_ORDERS
) -> DataFrame:
    """Return each group's top `n` orders by price as `top_orders`, with their `total_spent`."""
    ranked = top_n_per_group(
        headers, keys, [F.desc_nulls_last("total_price"), "order_key"], n
    )
    order_structs = [
        F.struct(
            *[
                value_at_rank(rank, name).alias(name)
                for name in ("order_key", "total_price")
            ]
        )
        for rank in range(1, n + 1)
    ]
    top_orders = F.slice(F.array(*order_structs), 1, F.count("*").cast("int"))
    return ranked.groupBy(*keys).agg(
        top_orders.alias("top_orders"), exact_sum("total_price").alias("total_spent")
    )


def order_numbers() -> Column:
    """Format the order keys in `top_orders` as a comma-separated string."""
    order_keys = F.col("top_orders.order_key").cast("array<string>")
    return F.array_join(order_keys, ",").alias("order_numbers")


def summarize_by_priority(
    customer: DataFrame, orders: DataFrame, n: int = NUM_TOP_ORDERS
) -> DataFrame:
    """Return order totals and the largest orders for each known customer and priority."""
    keys = ["customer_key", "order_priority"]
    headers = select_order_headers(orders).dropna(subset=keys)
    segments = customer.select(
        F.col("c_custkey").alias("customer_key"),
        F.col("c_mktsegment").alias("market_segment"),
    )
    return (
        aggregate_order_totals(headers, keys)
        .join(get_largest_orders(headers, keys, n), keys)
        .join(segments, "customer_key")
        .select(
            *keys,
            "market_segment",
            "order_count",
            "last_order_date",
            order_numbers(),
            "total_spent",
        )
    )


def cohort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the urgent orders of automobile customers."""
    tables = Tables(spark, data_dir)
    return URGENT_AUTOMOBILE.orders(tables.customer, tables.orders)


def last_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each automobile customer's latest urgent order."""
    tables = Tables(spark, data_dir)
    totals = aggregate_order_totals(URGENT_AUTOMOBILE.priority_orders(tables.orders))
    return URGENT_AUTOMOBILE.restrict(totals, tables.customer).drop("order_count")


def top_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and list each automobile customer's three largest urgent orders."""
    tables = Tables(spark, data_dir)
    largest_orders = get_largest_orders(
        URGENT_AUTOMOBILE.priority_orders(tables.orders)
    )
    return URGENT_AUTOMOBILE.restrict(largest_orders, tables.customer).select(
        "customer_key", "total_spent", order_numbers()
    )


def top_orders_all_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and list each customer's three largest orders per priority, across all segments."""
    tables = Tables(spark, data_dir)
    return summarize_by_priority(tables.customer, tables.orders)
