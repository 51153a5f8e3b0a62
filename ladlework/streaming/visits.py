"""Sessionize each signed-in user's events into visits by inactivity gap, across site sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.functions.times import interval, time_bucket
from ladlework.operators.joins import null_safe_anti_join
from ladlework.plans.activity.events import event_day, filter_timestamped_user_events
from ladlework.sources.scratch import materialize
from ladlework.sources.store import (
    Changes,
    Store,
    StoredTable,
    collect_distinct_days,
    with_deletions,
)
from ladlework.sources.tables import Tables
from ladlework.streaming.runner import run_available_now

COUNTED_EVENTS = StoredTable(
    "counted_events",
    "event_day date, user_id bigint, event_id bigint, event_timestamp timestamp_ntz",
    day_column="event_day",
)
# Partitioned by end day for pruning: an event cannot affect a visit that ended well before it.
VISITS = StoredTable(
    "visits",
    "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count bigint,"
    " end_day date",
    key=("end_day", "user_id", "visit_start"),
    day_column="end_day",
)

INACTIVITY_TIMEOUT = "30 minutes"


def aggregate_event_intervals(events: DataFrame) -> DataFrame:
    """Pre-aggregate distinct events into one interval per user and `INACTIVITY_TIMEOUT` bucket.

    Events in one time bucket always share a visit, so even the busiest user yields few rows a day.
    """
    return (
        events.groupBy(
            "user_id",
            time_bucket("event_timestamp", INACTIVITY_TIMEOUT).alias("period"),
        )
        .agg(
            F.min("event_timestamp").alias("visit_start"),
            F.max("event_timestamp").alias("visit_end"),
            F.count("*").alias("event_count"),
        )
        .drop("period")
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each user's intervals that overlap or are at most `INACTIVITY_TIMEOUT` apart."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    max_previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_visit = F.col("visit_start") > max_previous_end + interval(
        INACTIVITY_TIMEOUT
    )
    return (
        intervals.withColumn("after_pause", starts_new_visit)
        .withColumn("visit", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("visit")
    )


def merge_visits(store: Store, activity: DataFrame) -> Changes:
    """Merge the batch's new events into visits, replacing stored visits they extend or bridge."""
    batch_events = materialize(
        filter_timestamped_user_events(activity)
        .select(event_day(), "user_id", "event_id", "event_timestamp")
        .distinct()
    )
    days = collect_distinct_days(batch_events, margin=1)
    if not days:
        return {}
    new_events = materialize(
        null_safe_anti_join(
            batch_events, store.read(COUNTED_EVENTS, days), batch_events.columns
        )
    )

    recent_days = store.days_from(VISITS, min(days))
    stored_visits = store.read(VISITS, recent_days).join(
        new_events.select("user_id").distinct(), "user_id", "left_semi"
    )
    intervals = aggregate_event_intervals(new_events).unionByName(
        stored_visits.drop("end_day")
    )
    merged_visits = materialize(
        merge_intervals(intervals).withColumn("end_day", F.to_date("visit_end"))
    )
    keys_to_delete = stored_visits.select(*VISITS.key).join(
        merged_visits, list(VISITS.key), "left_anti"
    )
    upserts = merged_visits.join(stored_visits, merged_visits.columns, "left_anti")
    return {COUNTED_EVENTS: new_events, VISITS: with_deletions(upserts, keys_to_delete)}


def stream_user_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of visits per signed-in user, with a 30-minute inactivity timeout."""
    activity = Tables(spark, data_dir).stream("website_activity")
    return (
        run_available_now(activity, merge_visits, output_dir)
        .read(VISITS)
        .drop("end_day")
    )
