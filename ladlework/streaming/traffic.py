"""Streaming site traffic tables: clean events, daily sessions, reach and most viewed recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.times import bucket_start, interval, time_bucket
from ladlework.operators.joins import lookup_join, null_safe_anti_join
from ladlework.operators.ranking import top_n_per_group
from ladlework.operators.sequence import trailing_distinct_counts
from ladlework.plans.activity.estimates import (
    daily_reach_sketches,
    estimate_reach_by_period,
)
from ladlework.plans.activity.events import (
    EVENT_COLUMNS,
    event_day,
    filter_recipe_events,
    with_payload_fields,
)
from ladlework.plans.activity.sessions import (
    compute_daily_session_metrics,
    merged_span_aggs,
    compute_session_day_spans,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.store import Changes, Store, StoredTable, collect_distinct_days
from ladlework.sources.tables import Tables
from ladlework.streaming.runner import run_available_now

CLEAN_EVENTS = StoredTable(
    "clean_events",
    "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_name string,"
    " recipe_id string, first_loaded_at timestamp_ntz, event_day date",
    key=("event_day", *EVENT_COLUMNS),
    day_column="event_day",
)
SESSION_SPANS = StoredTable(
    "session_spans",
    "event_day date, session_id string, session_start timestamp_ntz, session_end timestamp_ntz",
    day_column="event_day",
)
DAILY_SESSIONS = StoredTable(
    "daily_sessions",
    "event_day date, unique_sessions bigint, avg_session_length double",
    key=("event_day",),
)
HOURLY_VIEWS = StoredTable(
    "hourly_views",
    "event_day date, hour bigint, recipe_id string, event_id bigint",
    day_column="event_day",
    bucket_column="recipe_id",
)
TOP_RECIPES = StoredTable(
    "top_recipes",
    "window_start timestamp_ntz, recipe_rank bigint, recipe_id string, view_count bigint",
    key=("window_start", "recipe_rank"),
    bucket_column="window_start",
)
REACH_SKETCHES = StoredTable(
    "daily_reach_sketches",
    "event_day date, sessions binary, users binary",
    key=("event_day",),
)

WINDOW_HOURS = 6
RECIPES_PER_WINDOW = 3
MAX_VIEW_LATENESS = "24 hours"


def merge_clean_events(store: Store, activity: DataFrame) -> Changes:
    """Upsert batch events that are new or have an earlier load time than the stored row."""
    batch_events = materialize(
        with_payload_fields(activity, "event_name", "recipe_id")
        .groupBy(event_day(), *EVENT_COLUMNS)
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    stored_events = store.read(CLEAN_EVENTS, collect_distinct_days(batch_events))
    not_loaded_earlier = F.col("rows.first_loaded_at") >= F.col(
        "others.first_loaded_at"
    )
    return {
        CLEAN_EVENTS: null_safe_anti_join(
            batch_events, stored_events, CLEAN_EVENTS.key, not_loaded_earlier
        )
    }


def merge_daily_sessions(store: Store, activity: DataFrame) -> Changes:
    """Append the batch's session spans and recompute metrics for the affected days."""
    batch_spans = materialize(compute_session_day_spans(activity))
    merged_spans = (
        store.read(SESSION_SPANS, collect_distinct_days(batch_spans))
        .unionByName(batch_spans)
        .groupBy("event_day", "session_id")
        .agg(*merged_span_aggs())
    )
    return {
        SESSION_SPANS: batch_spans,
        DAILY_SESSIONS: compute_daily_session_metrics(merged_spans),
    }


def merge_top_recipes(store: Store, activity: DataFrame) -> Changes:
    """Append the batch's on-time views by hour and re-rank the affected windows.

    Counts never decrease, so only the batch's recipes are recounted, and only their top N are
    merged with the stored rankings. A recipe may be undercounted in a window where it has no new
    views, but that can neither lower a stored count nor change the ranking.
    """
    is_on_time = F.col("loaded_at") <= F.col("event_timestamp") + interval(
        MAX_VIEW_LATENESS
    )
    hour = time_bucket("event_timestamp", "1 hour").alias("hour")
    batch_views = materialize(
        filter_recipe_events(activity.filter(is_on_time)).select(
            event_day(), hour, "recipe_id", "event_id"
        )
    )

    stored_views = store.read(
        HOURLY_VIEWS, collect_distinct_days(batch_views, margin=1), like=batch_views
    )
    # Grouping by event deduplicates within the shuffle that the count already requires.
    views = (
        _get_views_in_affected_windows(stored_views, batch_views)
        .unionByName(batch_views)
        .groupBy("recipe_id", "event_id")
        .agg(F.collect_set("hour").alias("hours"))
        .select("recipe_id", "event_id", F.explode("hours").alias("hour"))
    )
    window_start = bucket_start(F.col("hour") - (WINDOW_HOURS - 1), "1 hour").alias(
        "window_start"
    )
    view_counts = trailing_distinct_counts(
        views, ["recipe_id"], "event_id", "hour", {"view_count": WINDOW_HOURS}
    )
    batch_top_recipes = materialize(
        _rank_top_recipes(view_counts.select(window_start, "recipe_id", "view_count"))
    )
    candidates = (
        store.read(TOP_RECIPES, like=batch_top_recipes)
        .join(batch_top_recipes.select("window_start"), "window_start", "left_semi")
        .unionByName(batch_top_recipes)
        .groupBy("window_start", "recipe_id")
        .agg(F.max("view_count").alias("view_count"))
    )
    return {HOURLY_VIEWS: batch_views, TOP_RECIPES: _rank_top_recipes(candidates)}


def merge_reach_sketches(store: Store, activity: DataFrame) -> Changes:
    """Merge the batch's daily HyperLogLog sketches with the stored sketches for the same days."""
    batch_sketches = materialize(daily_reach_sketches(activity))
    stored_sketches = store.read(REACH_SKETCHES).join(
        batch_sketches, "event_day", "left_semi"
    )
    union_aggs = [F.hll_union_agg(name).alias(name) for name in ("sessions", "users")]
    return {
        REACH_SKETCHES: stored_sketches.union(batch_sketches)
        .groupBy("event_day")
        .agg(*union_aggs)
    }


def approx_site_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily sketches and estimate distinct sessions and users by day, week and month."""
    activity = Tables(spark, data_dir).stream("website_activity")
    store = run_available_now(activity, merge_reach_sketches, output_dir)
    return estimate_reach_by_period(store.read(REACH_SKETCHES))


def stream_clean_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of parsed events, removing duplicates however late they arrive."""
    activity = Tables(spark, data_dir).stream("website_activity")
    return (
        run_available_now(activity, merge_clean_events, output_dir)
        .read(CLEAN_EVENTS)
        .drop("event_day")
    )


def stream_daily_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily session counts and average lengths, updating past days for late data."""
    activity = Tables(spark, data_dir).stream("website_activity")
    return run_available_now(activity, merge_daily_sessions, output_dir).read(
        DAILY_SESSIONS
    )


def stream_top_recipes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the three most viewed recipes per six-hour sliding window."""
    activity = Tables(spark, data_dir).stream("website_activity")
    return run_available_now(activity, merge_top_recipes, output_dir).read(TOP_RECIPES)


def _get_views_in_affected_windows(
    stored_views: DataFrame, batch_views: DataFrame
) -> DataFrame:
    """Return stored views within one window length of their recipe's hour range in the batch."""
    hour_bounds = batch_views.groupBy("recipe_id").agg(
        (F.min("hour") - (WINDOW_HOURS - 1)).alias("first_hour"),
        (F.max("hour") + (WINDOW_HOURS - 1)).alias("last_hour"),
    )
    in_bounds = F.col("hour").between(F.col("first_hour"), F.col("last_hour"))
    return (
        lookup_join(stored_views, hour_bounds, ["recipe_id"])
        .filter(in_bounds)
        .select(*stored_views.columns)
    )


def _rank_top_recipes(view_counts: DataFrame) -> DataFrame:
    order_by = [F.desc("view_count"), "recipe_id"]
    return top_n_per_group(
        view_counts, ["window_start"], order_by, RECIPES_PER_WINDOW, "recipe_rank"
    )
