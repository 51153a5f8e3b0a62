"""Consistency checks across orders, customers and line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.operators.joins import skew_safe_join
from ladlework.plans.orders.cohorts import select_order_headers
from ladlework.sources.tables import Tables


def find_invalid_orders(
    customer: DataFrame, orders: DataFrame, lineitem: DataFrame
) -> DataFrame:
    """Find orders with no header, an unknown customer, no line items or duplicate line numbers."""
    known_customers = customer.select("c_custkey", F.lit(True)).toDF(
        "customer_key", "has_customer"
    )
    order_keys = select_order_headers(orders).select("customer_key", "order_key")
    headers = skew_safe_join(
        order_keys, known_customers, ["customer_key"], "left"
    ).select("order_key", F.lit(True).alias("has_order"), "has_customer")
    line_counts = (
        lineitem.groupBy(F.col("l_orderkey").alias("order_key"), "l_linenumber")
        .agg(F.count("*").alias("copies"))
        .groupBy("order_key")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(F.when(F.col("l_linenumber").isNotNull(), F.col("copies") - 1)).alias(
                "repeated_lines"
            ),
        )
    )
    is_valid = (
        F.col("has_customer")
        & (F.col("line_count") > 0)
        & (F.col("repeated_lines") == 0)
    )
    return (
        headers.join(line_counts, "order_key", "full")
        .fillna(
            {
                "has_order": False,
                "has_customer": False,
                "line_count": 0,
                "repeated_lines": 0,
            }
        )
        .filter(~is_valid)
    )


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that would be excluded from the order reports or inflate their totals."""
    tables = Tables(spark, data_dir)
    return find_invalid_orders(tables.customer, tables.orders, tables.lineitem)
