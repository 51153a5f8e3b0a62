"""Lookup queries for orders and line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.numbers import round_to_cents, mean_as_text
from ladlework.operators.joins import lookup_join
from ladlework.operators.ranking import ascending_nulls_last, top_n_per_group
from ladlework.plans.orders.cohorts import URGENT_AUTOMOBILE, select_order_headers
from ladlework.plans.orders.parts import join_order_lines
from ladlework.sources.tables import Tables

_RANKS = [1, 2, 3]


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with columns renamed for reporting."""
    return select_order_headers(Tables(spark, data_dir).orders)


def automobile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the automobile market segment."""
    return URGENT_AUTOMOBILE.customers(Tables(spark, data_dir).customer)


def orders_to_double_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return urgent orders whose price is over 400,000 or null, and orders with no customer key."""
    price = F.col("total_price")
    is_urgent = F.col("order_priority") == URGENT_AUTOMOBILE.priority
    needs_review = (is_urgent & ((price > 400_000) | price.isNull())) | F.col(
        "customer_key"
    ).isNull()
    return order_ledger(spark, data_dir).filter(needs_review)


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent orders."""
    orders = order_ledger(spark, data_dir)
    return orders.orderBy(F.desc_nulls_last("order_date"), "order_key").limit(100)


def rounded_order_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's price rounded half up to a whole number."""
    return order_ledger(spark, data_dir).select(
        "order_key", F.round("total_price").alias("price")
    )


def order_book_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order count and the first and last order dates."""
    return order_ledger(spark, data_dir).agg(
        F.count("*").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def revenue_per_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per order priority, rounding each price to cents first."""
    by_priority = order_ledger(spark, data_dir).groupBy("order_priority")
    return by_priority.agg(
        F.sum(round_to_cents("total_price")).cast("double").alias("revenue")
    )


def orders_above_their_priority_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders priced above the mean for their priority."""
    orders = order_ledger(spark, data_dir).withColumn(
        "price", round_to_cents("total_price")
    )
    priority_totals = orders.groupBy("order_priority").agg(
        F.sum("price").alias("revenue"), F.count("price").alias("orders")
    )
    return (
        lookup_join(orders, priority_totals, ["order_priority"])
        .filter(F.col("price") * F.col("orders") > F.col("revenue"))
        .select("order_key", "order_priority", "total_price")
    )


def order_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of orders placed."""
    by_count = _count_orders_per_customer(spark, data_dir).groupBy("order_count")
    return by_count.agg(F.count("*").alias("customer_count"))


def order_frequency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers with orders and their mean order count as display strings."""
    return _count_orders_per_customer(spark, data_dir).agg(
        F.count("*").cast("string").alias("customers"),
        mean_as_text("order_count").alias("orders_per_customer"),
    )


def largest_order_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the prices of each customer's three largest orders into columns."""
    by_rank = (
        _get_largest_orders(spark, data_dir)
        .groupBy("customer_key")
        .pivot("rank", _RANKS)
    )
    return by_rank.min("total_price").toDF(
        "customer_key", *[f"price_{rank}" for rank in _RANKS]
    )


def largest_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the key, date and price of each customer's three largest orders into columns."""
    value_columns = ["order_key", "order_date", "total_price"]
    by_rank = (
        _get_largest_orders(spark, data_dir)
        .groupBy("customer_key")
        .pivot("rank", _RANKS)
    )
    return by_rank.agg(*[F.min(column) for column in value_columns]).toDF(
        "customer_key",
        *[f"{column}_{rank}" for rank in _RANKS for column in value_columns],
    )


def mean_quantity_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean line item quantity for each part."""
    by_part = Tables(spark, data_dir).lineitem.groupBy(
        F.col("l_partkey").alias("part_key")
    )
    return by_part.agg(F.avg("l_quantity").alias("mean_quantity"))


def dearest_lines_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three line items by extended price for each part."""
    line_items = Tables(spark, data_dir).lineitem.select(
        "l_partkey", "l_orderkey", "l_extendedprice"
    )
    order_by = [F.desc_nulls_last("price"), *ascending_nulls_last("order_key")]
    valid_line_items = line_items.toDF("part_key", "order_key", "price").dropna(
        subset="part_key"
    )
    return top_n_per_group(valid_line_items, ["part_key"], order_by, 3, "line_rank")


def urgently_ordered_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct parts that appear in urgent orders."""
    tables = Tables(spark, data_dir)
    urgent_orders = URGENT_AUTOMOBILE.priority_orders(tables.orders)
    return (
        join_order_lines(urgent_orders, tables.lineitem).select("part_key").distinct()
    )


def _read_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ledger(spark, data_dir).filter(F.col("customer_key").isNotNull())


def _count_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    by_customer = _read_customer_orders(spark, data_dir).groupBy("customer_key")
    return by_customer.agg(F.count("*").alias("order_count"))


def _get_largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    order_by = [F.desc_nulls_last("total_price"), "order_key"]
    return top_n_per_group(
        _read_customer_orders(spark, data_dir), ["customer_key"], order_by, len(_RANKS)
    )
