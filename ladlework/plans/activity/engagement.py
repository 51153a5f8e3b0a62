"""Daily and all-time engagement reports.

Each report has a session branch and a recipe branch. The branches apply no filters and are unioned
rather than joined, so they share the same upstream plan and Spark reads, parses and deduplicates
the log only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.numbers import mean_as_text, safe_divide
from ladlework.operators.ranking import first_per_group
from ladlework.plans.activity.events import deduplicate_events, event_day
from ladlework.plans.activity.sessions import (
    aggregate_session_days,
    session_length,
    weighted_searches,
    aggregate_sessions,
    with_weighted_searches,
)
from ladlework.sources.tables import Tables

# Daily totals are additive, so a stored report can be corrected incrementally for late events.
DAY_TOTALS = [
    "unique_sessions",
    "span_count",
    "span_seconds",
    "viewing_sessions",
    "search_total",
]


def count_recipe_events(events: DataFrame, *group_keys: Column) -> DataFrame:
    """Count events per `recipe_id` as `recipe_count`. Null ids form a group with a count of 0."""
    return events.groupBy(*group_keys, "recipe_id").agg(
        F.count("recipe_id").alias("recipe_count")
    )


def get_top_recipe_per_day(daily_counts: DataFrame) -> DataFrame:
    """Return each day's row with the highest `recipe_count`, breaking ties by smallest id."""
    return first_per_group(daily_counts, ["event_day"], _recipe_popularity_order())


def aggregate_daily_totals(session_days: DataFrame, *group_keys: str) -> DataFrame:
    """Compute `DAY_TOTALS` per day and `group_keys`.

    `session_days` is the output of `aggregate_session_days` and must contain complete sessions.
    """
    return (
        with_weighted_searches(session_days, *group_keys)
        .groupBy("event_day", *group_keys)
        .agg(
            F.count("session_id").alias("unique_sessions"),
            F.count("session_start").alias("span_count"),
            F.sum(session_length()).alias("span_seconds"),
            F.count("num_search_events").alias("viewing_sessions"),
            F.sum("num_search_events").alias("search_total"),
        )
    )


def with_daily_means(daily_totals: DataFrame) -> DataFrame:
    """Add mean session length and mean weighted searches, computed from `DAY_TOTALS`."""
    return daily_totals.withColumns(
        {
            "avg_session_length": safe_divide("span_seconds", "span_count"),
            "avg_num_search_events": safe_divide("search_total", "viewing_sessions"),
        }
    )


def select_reportable_days(daily_metrics: DataFrame) -> DataFrame:
    """Select the report columns for days with a recipe event and a session that views a recipe."""
    measures = ["avg_session_length", "most_popular_recipe_id", "avg_num_search_events"]
    return daily_metrics.dropna(subset=measures).select(
        "event_day", "unique_sessions", *measures
    )


def build_daily_engagement_report(events: DataFrame) -> DataFrame:
    """Build the daily report. A session that crosses midnight counts on each of its days."""
    top_recipes = get_top_recipe_per_day(count_recipe_events(events, event_day()))
    daily_totals = (
        aggregate_daily_totals(aggregate_session_days(events))
        .unionByName(top_recipes, allowMissingColumns=True)
        .groupBy("event_day")
        .agg(
            *[F.max(name).alias(name) for name in DAY_TOTALS],
            F.max("recipe_id").alias("most_popular_recipe_id"),
        )
    )
    return select_reportable_days(with_daily_means(daily_totals))


def build_overall_engagement_report(events: DataFrame) -> DataFrame:
    """Build the all-time report, which always has four rows of `result_name` and `result_value`.

    Sessions are not split by day.
    """
    sessions = aggregate_sessions(events).select(
        "session_id", session_length(), weighted_searches(F.col("recipe_events"))
    )
    top_recipe = (
        count_recipe_events(events).orderBy(*_recipe_popularity_order()).limit(1)
    )
    measures = sessions.unionByName(top_recipe, allowMissingColumns=True).agg(
        F.count("session_id").cast("string").alias("unique_sessions"),
        mean_as_text("session_length").alias("avg_session_length_in_seconds"),
        mean_as_text("num_search_events").alias("avg_number_of_search_events"),
        F.max("recipe_id").alias("most_viewed_recipe"),
    )
    return measures.unpivot([], measures.columns, "result_name", "result_value")


def daily_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's sessions, mean session length, top recipe and mean weighted searches."""
    return build_daily_engagement_report(
        deduplicate_events(Tables(spark, data_dir).website_activity)
    )


def site_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, mean session length, mean weighted searches and top recipe for all time."""
    activity = Tables(spark, data_dir).website_activity
    return build_overall_engagement_report(deduplicate_events(activity, keep_user=True))


def daily_top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the recipe with the most events on each day."""
    events = deduplicate_events(Tables(spark, data_dir).website_activity)
    views = events.filter(
        F.col("recipe_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    return get_top_recipe_per_day(count_recipe_events(views, event_day()))


def overall_top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the recipe with the most events of all time."""
    events = deduplicate_events(
        Tables(spark, data_dir).website_activity, keep_user=True
    )
    counts = count_recipe_events(events.filter(F.col("recipe_id").isNotNull()))
    return counts.orderBy(*_recipe_popularity_order()).limit(1)


def _recipe_popularity_order() -> list[Column]:
    return [F.desc("recipe_count"), F.asc("recipe_id")]
