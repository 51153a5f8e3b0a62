"""Break down a cohort's spend by line item and by part."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.numbers import round_to_cents, exact_sum, safe_divide
from ladlework.operators.joins import selective_join
from ladlework.operators.ranking import (
    ascending_nulls_last,
    pivot_by_rank,
    top_n_per_group,
)
from ladlework.operators.sequence import with_range_chunks, with_running_totals
from ladlework.plans.orders.cohorts import URGENT_AUTOMOBILE
from ladlework.sources.tables import Tables

NUM_TOP_PARTS = 3

_PART_SLOTS = {
    "part_{}_key": "part_key",
    "part_{}_quantity": "quantity",
    "part_{}_total_spent": "price",
}


def join_order_lines(headers: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Return the given orders' line items with their `customer_key`, preserving duplicates."""
    lines = lineitem.select(
        F.col("l_orderkey").alias("order_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("price"),
    )
    return selective_join(
        lines, headers.select("order_key", "customer_key"), ["order_key"]
    )


def pivot_top_lines_by_price(lines: DataFrame, n: int = NUM_TOP_PARTS) -> DataFrame:
    """Pivot each customer's top `n` line items by price into columns. Parts may repeat."""
    order_by = [
        F.desc_nulls_last("price"),
        *ascending_nulls_last("order_key", "part_key", "quantity"),
    ]
    return pivot_by_rank(
        top_n_per_group(lines, ["customer_key"], order_by, n),
        ["customer_key"],
        _PART_SLOTS,
        n,
    )


def pivot_top_parts_by_spend(lines: DataFrame, n: int = NUM_TOP_PARTS) -> DataFrame:
    """Pivot each customer's top `n` parts by total spend into columns."""
    parts = (
        lines.filter(F.col("part_key").isNotNull())
        .groupBy("customer_key", "part_key")
        .agg(
            exact_sum("quantity").alias("quantity"),
            F.sum(round_to_cents("price")).alias("spend"),
        )
    )
    ranked = top_n_per_group(
        parts, ["customer_key"], [F.desc_nulls_last("spend"), "part_key"], n
    )
    ranked_with_price = ranked.withColumn("price", F.col("spend").cast("double"))
    return pivot_by_rank(ranked_with_price, ["customer_key"], _PART_SLOTS, n)


def rank_parts_by_spend(lines: DataFrame) -> DataFrame:
    """Rank all parts by spend and add the cumulative share of total spend."""
    order_by = [F.desc("spend"), F.asc("part_key")]
    parts = with_range_chunks(
        lines.filter(F.col("part_key").isNotNull() & F.col("price").isNotNull())
        .groupBy("part_key")
        .agg(
            F.sum(round_to_cents("price")).alias("spend"),
            F.count_distinct("customer_key").alias("customer_count"),
        ),
        order_by,
    )
    ranked = with_running_totals(
        parts,
        order_by,
        F.col("chunk"),
        {"spend_rank": F.lit(1), "spend_so_far": F.col("spend")},
    )
    return ranked.select(
        "part_key",
        F.col("spend").cast("double").alias("total_spent"),
        "customer_count",
        "spend_rank",
        safe_divide("spend_so_far", parts.agg(F.sum("spend")).scalar()).alias(
            "running_share"
        ),
    )


def top_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most expensive line items in each automobile customer's urgent orders."""
    return pivot_top_lines_by_price(
        _get_urgent_automobile_lines(Tables(spark, data_dir))
    )


def top_parts_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three parts by spend in each automobile customer's urgent orders."""
    return pivot_top_parts_by_spend(
        _get_urgent_automobile_lines(Tables(spark, data_dir))
    )


def urgent_part_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all parts by urgent automobile spend, with cumulative share, for inventory planning."""
    return rank_parts_by_spend(_get_urgent_automobile_lines(Tables(spark, data_dir)))


def _get_urgent_automobile_lines(tables: Tables) -> DataFrame:
    return join_order_lines(
        URGENT_AUTOMOBILE.orders(tables.customer, tables.orders), tables.lineitem
    )
