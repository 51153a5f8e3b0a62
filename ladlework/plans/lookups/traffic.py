"""Lookup queries for the raw website activity log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.functions.times import interval, seconds_between
from ladlework.operators.ranking import ascending_nulls_last, first_per_group
from ladlework.plans.activity.events import (
    deduplicate_events,
    event_day,
    filter_timestamped_session_events,
    filter_timestamped_user_events,
    with_payload_fields,
)
from ladlework.plans.activity.sessions import aggregate_sessions
from ladlework.sources.tables import Tables


def signed_in_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a non-null `user_id`."""
    activity = Tables(spark, data_dir).website_activity.select(
        "event_id", "session_id", "user_id"
    )
    return activity.filter(F.col("user_id").isNotNull())


def signed_in_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a non-null `user_id` per day."""
    by_day = Tables(spark, data_dir).website_activity.groupBy(event_day())
    return by_day.agg(F.count("user_id").alias("signed_in_rows"))


def row_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event date and load date of each row."""
    activity = Tables(spark, data_dir).website_activity
    return activity.select(
        "event_id", event_day(), F.to_date("loaded_at").alias("load_day")
    )


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ingestion latency in whole seconds."""
    delay = seconds_between("event_timestamp", "loaded_at").alias("delay_seconds")
    return Tables(spark, data_dir).website_activity.select("event_id", delay)


def row_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows `on_time` if loaded within an hour, or `doubtful` if late or missing a timestamp."""
    is_on_time = F.col("loaded_at") <= F.col("event_timestamp") + interval("1 hour")
    timeliness = F.when(is_on_time, "on_time").otherwise("doubtful").alias("timeliness")
    return Tables(spark, data_dir).website_activity.select("event_id", timeliness)


def row_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the device and traffic source from each row's payload."""
    parsed = with_payload_fields(
        Tables(spark, data_dir).website_activity, "device", "source"
    )
    return parsed.select("event_id", "device", "source")


def rows_per_day_and_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day and event name."""
    parsed = with_payload_fields(Tables(spark, data_dir).website_activity, "event_name")
    return parsed.groupBy(event_day(), "event_name").agg(
        F.count("*").alias("row_count")
    )


def rows_per_session_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean row count per session for each day."""
    by_day = _count_rows_per_session_day(spark, data_dir).groupBy("event_day")
    return by_day.agg(F.avg("row_count").alias("rows_per_session"))


def busiest_session_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session with the highest row count for each day."""
    row_counts = _count_rows_per_session_day(spark, data_dir)
    return first_per_group(
        row_counts, ["event_day"], [F.desc("row_count"), "session_id"]
    )


def session_opening_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest row of each session."""
    sort_columns = ["event_timestamp", "event_id", "user_id"]
    events = filter_timestamped_session_events(
        Tables(spark, data_dir).website_activity
    ).select("session_id", *sort_columns)
    return first_per_group(events, ["session_id"], ascending_nulls_last(*sort_columns))


def session_event_view_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (event, recipe event) pairs in each session without materializing them.

    This is the session's fan-out in any report that joins its events to its recipe events.
    """
    sessions = aggregate_sessions(
        deduplicate_events(Tables(spark, data_dir).website_activity)
    )
    recipe_sessions = sessions.filter(
        F.col("session_id").isNotNull() & (F.col("recipe_events") > 0)
    )
    pair_count = F.col("event_count").cast("double") * F.col("recipe_events")
    return recipe_sessions.select("session_id", pair_count.alias("pairings"))


def user_activity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last event timestamps for each signed-in user."""
    return (
        filter_timestamped_user_events(Tables(spark, data_dir).website_activity)
        .groupBy("user_id")
        .agg(
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
        )
    )


def numbered_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each signed-in user's active days in chronological order, starting at 1."""
    user_days = filter_timestamped_user_events(
        Tables(spark, data_dir).website_activity
    ).select("user_id", event_day())
    day_number = F.row_number().over(Window.partitionBy("user_id").orderBy("event_day"))
    return user_days.distinct().withColumn("day_number", day_number.cast("bigint"))


def _count_rows_per_session_day(spark: SparkSession, data_dir: str) -> DataFrame:
    events = filter_timestamped_session_events(Tables(spark, data_dir).website_activity)
    return events.groupBy(event_day(), "session_id").agg(
        F.count("*").alias("row_count")
    )
