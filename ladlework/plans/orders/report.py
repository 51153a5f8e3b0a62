"""Report on the customers with the most recent urgent orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.operators.joins import lookup_join
from ladlework.plans.orders.cohorts import (
    NUM_TOP_ORDERS,
    URGENT_AUTOMOBILE,
    Cohort,
    get_largest_orders,
    order_numbers,
    aggregate_order_totals,
)
from ladlework.plans.orders.parts import pivot_top_lines_by_price, join_order_lines
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

_SHORTLIST_FACTOR = 4


def build_recent_customer_report(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    cohort: Cohort = URGENT_AUTOMOBILE,
    n: int = NUM_TOP_ORDERS,
    limit: int = 100,
) -> DataFrame:
    """Return the top `n` orders and line items for the cohort's `limit` most recent customers.

    Customers whose cohort orders have no line items are excluded. The last order date and top line
    items are computed over all of a customer's cohort orders, not just the largest.

    Recency depends only on order headers, so line items are first joined for a small set of
    candidate customers, which avoids shuffling `lineitem`. If too few candidates have line items,
    the report falls back to processing the full cohort.
    """
    headers = cohort.priority_orders(orders)
    max_candidates = limit * _SHORTLIST_FACTOR
    candidates = _get_most_recent_customers(
        cohort.restrict(aggregate_order_totals(headers), customer), max_candidates
    )
    candidate_orders = materialize(
        lookup_join(headers, candidates, ["customer_key"], "left_semi")
    )
    report = materialize(_build_customer_rows(candidate_orders, lineitem, n))
    if (
        report.count() >= limit
        or aggregate_order_totals(candidate_orders).count() < max_candidates
    ):
        return _get_most_recent_customers(report, limit)
    return _get_most_recent_customers(
        _build_customer_rows(materialize(cohort.orders(customer, orders)), lineitem, n),
        limit,
    )


def urgent_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top urgent orders and line items for the last 100 automobile customers to order."""
    tables = Tables(spark, data_dir)
    return build_recent_customer_report(tables.customer, tables.orders, tables.lineitem)


def _build_customer_rows(headers: DataFrame, lineitem: DataFrame, n: int) -> DataFrame:
    return (
        aggregate_order_totals(headers)
        .join(get_largest_orders(headers, n=n), "customer_key")
        .select("customer_key", "last_order_date", order_numbers(), "total_spent")
        .join(
            pivot_top_lines_by_price(join_order_lines(headers, lineitem), n),
            "customer_key",
        )
    )


def _get_most_recent_customers(customers: DataFrame, limit: int) -> DataFrame:
    return customers.orderBy(
        F.desc_nulls_last("last_order_date"), "customer_key"
    ).limit(limit)
