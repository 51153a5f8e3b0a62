"""Search attribution: match each search to its session's next recipe view within a time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.times import interval, time_bucket
from ladlework.operators.sequence import with_previous
from ladlework.plans.activity.events import (
    SEARCH,
    deduplicate_events,
    event_day,
    has_event_name,
    filter_timestamped_session_events,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.store import Changes, Store, StoredTable, collect_distinct_days
from ladlework.sources.tables import Tables
from ladlework.streaming.runner import run_available_now

SHOWN_RECIPES = StoredTable(
    "shown_recipes",
    "event_day date, session_id string, viewed_at timestamp_ntz, recipe_id string",
    day_column="event_day",
)
SEARCH_OUTCOMES = StoredTable(
    "search_outcomes",
    "event_id bigint, session_id string, searched_at timestamp_ntz, viewed_at timestamp_ntz,"
    " recipe_id string, event_day date",
    key=("event_day", "event_id", "session_id", "searched_at"),
    day_column="event_day",
)

ATTRIBUTION_WINDOW = "10 minutes"


def with_first_view(searches: DataFrame, views: DataFrame) -> DataFrame:
    """Add the `viewed_at` and `recipe_id` of the session's first view within `ATTRIBUTION_WINDOW`.

    The view must come strictly after the search, and ties go to the smallest `recipe_id`. Searches
    and views are unioned and scanned in reverse chronological order, which avoids a range join.
    """
    timeline = searches.unionByName(views, allowMissingColumns=True)
    event_time = F.coalesce("searched_at", "viewed_at")
    is_view = F.col("viewed_at").isNotNull()
    matched = with_previous(
        timeline,
        keys=["session_id"],
        order=[event_time.desc(), is_view, F.desc("recipe_id")],
        value=F.when(is_view, F.struct("viewed_at", "recipe_id")),
        into="next_view",
    )
    in_window = F.col("next_view.viewed_at") <= F.col("searched_at") + interval(
        ATTRIBUTION_WINDOW
    )
    outcomes = matched.filter(~is_view).withColumn(
        "outcome", F.when(in_window, F.col("next_view"))
    )
    return outcomes.select(*searches.columns, "outcome.*")


def merge_search_outcomes(store: Store, activity: DataFrame) -> Changes:
    """Match the batch's searches to views, and rematch stored searches its views could affect."""
    is_view = F.col("recipe_id").isNotNull()
    events = deduplicate_events(filter_timestamped_session_events(activity)).filter(
        has_event_name(SEARCH) | is_view
    )
    new_events = materialize(events.withColumn("event_day", event_day()))
    new_searches = new_events.filter(has_event_name(SEARCH)).withColumnRenamed(
        "event_timestamp", "searched_at"
    )
    new_views = new_events.filter(is_view).select(
        "event_day",
        "session_id",
        F.col("event_timestamp").alias("viewed_at"),
        "recipe_id",
    )

    days = collect_distinct_days(new_events, margin=1)
    old_outcomes = store.read(SEARCH_OUTCOMES, days)
    old_searches = _filter_to_affected_range(
        old_outcomes, "searched_at", new_events, periods_after=0
    )
    old_views = _filter_to_affected_range(
        store.read(SHOWN_RECIPES, days), "viewed_at", new_events, periods_after=1
    )
    key_cols = SEARCH_OUTCOMES.key
    searches = (
        new_searches.select(*key_cols).union(old_searches.select(*key_cols)).distinct()
    )
    outcomes = with_first_view(searches, new_views.unionByName(old_views))
    return {SHOWN_RECIPES: new_views, SEARCH_OUTCOMES: outcomes}


def stream_search_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each search to the first recipe view within ten minutes to find abandoned searches."""
    activity = Tables(spark, data_dir).stream("website_activity")
    store = run_available_now(activity, merge_search_outcomes, output_dir)
    return store.read(SEARCH_OUTCOMES).drop("event_day")


def _filter_to_affected_range(
    existing: DataFrame, timestamp_col: str, new_events: DataFrame, periods_after: int
) -> DataFrame:
    """Keep same-session rows from one time bucket before a new event to `periods_after` after."""
    period = F.col("period")
    affected_periods = (
        new_events.select(
            "session_id",
            time_bucket("event_timestamp", ATTRIBUTION_WINDOW).alias("period"),
        )
        .distinct()
        .withColumn("period", F.explode(F.sequence(period - 1, period + periods_after)))
    )
    bucketed = existing.withColumn(
        "period", time_bucket(timestamp_col, ATTRIBUTION_WINDOW)
    )
    return bucketed.join(affected_periods, ["session_id", "period"], "left_semi").drop(
        "period"
    )
