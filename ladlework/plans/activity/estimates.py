"""Approximate traffic metrics from sketches, whose size is fixed regardless of data volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.plans.activity.events import (
    SEARCH,
    event_day,
    filter_by_event_names,
    normalized_search_term,
    filter_timestamped_session_events,
)
from ladlework.plans.activity.sessions import compute_session_day_spans, session_length
from ladlework.sources.tables import Tables

# 2**15 registers give distinct counts a standard error of about 0.6%.
_REACH_PRECISION = 15
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# With this many counters, the error in a term's count is below 0.05% of all searches.
_MAX_TRACKED_TERMS = 10_000
_TERM_SKETCH_GROUPS = 256


def daily_reach_sketches(activity: DataFrame) -> DataFrame:
    """Return one row per day with HyperLogLog sketches of its `sessions` and `users`."""
    return (
        activity.filter(F.col("event_timestamp").isNotNull())
        .groupBy(event_day())
        .agg(
            F.hll_sketch_agg("session_id", _REACH_PRECISION).alias("sessions"),
            F.hll_sketch_agg("user_id", _REACH_PRECISION).alias("users"),
        )
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sessions and users per day, week and month.

    The input may contain several sketches for the same day.
    """
    day = F.col("event_day")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "sessions", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("approx_sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_daily_length_quantiles(activity: DataFrame) -> DataFrame:
    """Return each day's exact session count and approximate p50, p90 and p99 session length."""
    lengths = compute_session_day_spans(
        filter_timestamped_session_events(activity)
    ).select("event_day", session_length())
    quantiles = F.percentile_approx(
        "session_length", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lengths.groupBy("event_day")
        .agg(F.count("*").alias("session_count"), quantiles.alias("quantiles"))
        .select(
            "event_day",
            "session_count",
            *[
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ],
        )
    )


def estimate_frequent_terms(
    activity: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the terms whose estimated count is at least `min_share` of all searches.

    Given the sketch's error bound, the default reports every term with at least 0.5% of searches
    and none with less than 0.4%. Only sketches are shuffled, never the long tail of terms. They
    are merged in two stages so that no task has to merge a sketch from every input split.
    """
    terms = (
        filter_by_event_names(activity, [SEARCH], "query")
        .select(normalized_search_term())
        .dropna()
    )
    partial_sketches = terms.groupBy(F.spark_partition_id() % _TERM_SKETCH_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(term, {_MAX_TRACKED_TERMS})").alias("sketch"),
        F.count("*").alias("searches"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {_MAX_TRACKED_TERMS})"
    # Group by a constant so empty input returns no rows; combining zero sketches would fail.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_estimate({merge_expr}, {_MAX_TRACKED_TERMS})").alias(
                "leaders"
            ),
            F.sum("searches").alias("searches"),
        )
        .select(F.inline("leaders"), "searches")
        .filter(F.col("count") >= min_share * F.col("searches"))
        .select(F.col("item").alias("term"), F.col("count").alias("approx_count"))
    )


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily session length quantiles, which are robust to outliers."""
    return estimate_daily_length_quantiles(Tables(spark, data_dir).website_activity)


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent search terms (heavy hitters), with estimated counts."""
    return estimate_frequent_terms(Tables(spark, data_dir).website_activity)
