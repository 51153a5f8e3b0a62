"""Site load: session concurrency and bot detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.functions.times import (
    MICROS_PER_SECOND,
    interval,
    to_micros,
    start_of_day,
)
from ladlework.operators.ranking import first_per_group
from ladlework.operators.sequence import time_chunk, with_running_totals
from ladlework.plans.activity.events import filter_timestamped_session_events
from ladlework.plans.activity.sessions import compute_session_day_spans, session_length
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def compute_daily_peak_concurrency(activity: DataFrame) -> DataFrame:
    """Return each active day's peak concurrent session count and when it was first reached.

    A session is open from its first to its last event, inclusive. It therefore increments a
    running total at its start and decrements it a microsecond after its end. The total is also
    sampled at the start of every day with an event, which marks that day as active.
    """

    def build_delta(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("peak_at"), F.lit(delta).alias("change"))

    session_window = Window.partitionBy("session_id").orderBy("event_day")
    deltas = F.array(
        build_delta(start_of_day("event_day"), 0),
        F.when(F.col("opens"), build_delta(F.col("session_start"), +1)),
        F.when(
            F.col("closes"),
            build_delta(F.col("session_end") + interval("1 microsecond"), -1),
        ),
    )
    net_deltas = materialize(
        compute_session_day_spans(filter_timestamped_session_events(activity))
        .withColumn("opens", F.lag("event_day").over(session_window).isNull())
        .withColumn("closes", F.lead("event_day").over(session_window).isNull())
        .select(F.inline(deltas))
        .filter(F.col("peak_at").isNotNull())
        .groupBy(F.to_date("peak_at").alias("event_day"), "peak_at")
        .agg(
            F.sum("change").alias("change"),
            F.bool_or(F.col("change") == 0).alias("marks_day"),
        )
    )
    concurrency = with_running_totals(
        net_deltas,
        ["peak_at"],
        time_chunk("peak_at"),
        {"peak_sessions": F.col("change")},
    )
    peaks = first_per_group(
        concurrency, ["event_day"], [F.desc("peak_sessions"), "peak_at"]
    )
    active_days = net_deltas.filter("marks_day").select("event_day")
    return peaks.join(active_days, "event_day").select(
        "event_day", "peak_sessions", "peak_at"
    )


def compute_session_rates(activity: DataFrame) -> DataFrame:
    """Compute each session's event count, length and peak event count in any 60-second window.

    Sessions are partitioned into time chunks. Events in a chunk's last minute are replicated to
    the next chunk, so every event's full lookback window is in one partition. Events are first
    aggregated to one row per timestamp, so a stuck clock cannot skew a chunk.
    """
    events = filter_timestamped_session_events(activity).select(
        "session_id", "event_timestamp", "event_id"
    )
    event_chunk = time_chunk("event_timestamp")
    lookahead_chunk = time_chunk(F.col("event_timestamp") + interval("1 minute"))
    timestamp_counts = (
        events.distinct().groupBy("session_id", "event_timestamp").count()
    )
    chunked = timestamp_counts.select(
        "*",
        to_micros("event_timestamp").alias("at"),
        event_chunk.alias("home"),
        F.explode(F.sequence(event_chunk, lookahead_chunk)).alias("chunk"),
    )
    # Subtracting two cumulative sums takes linear time; Spark recomputes a sliding frame per row.
    chunk_window = Window.partitionBy("session_id", "chunk").orderBy("at")
    cumulative_window = chunk_window.rangeBetween(Window.unboundedPreceding, 0)
    lagged_window = chunk_window.rangeBetween(
        Window.unboundedPreceding, -60 * MICROS_PER_SECOND
    )
    trailing_minute_count = F.sum("count").over(cumulative_window) - F.zeroifnull(
        F.sum("count").over(lagged_window)
    )
    return (
        chunked.withColumn("in_last_minute", trailing_minute_count)
        .groupBy("session_id")
        .agg(
            F.sum(F.when(F.col("chunk") == F.col("home"), F.col("count"))).alias(
                "event_count"
            ),
            F.max("in_last_minute").alias("peak_per_minute"),
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
        )
        .select("session_id", "event_count", "peak_per_minute", session_length())
    )


def detect_bot_sessions(
    activity: DataFrame, events_per_minute: int = 30, max_session_seconds: int = 86_400
) -> DataFrame:
    """Return sessions that reach `events_per_minute` or last longer than `max_session_seconds`."""
    is_too_fast = F.col("peak_per_minute") >= events_per_minute
    is_too_long = F.col("session_length") > max_session_seconds
    return compute_session_rates(activity).filter(is_too_fast | is_too_long)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak session concurrency and when it occurred, for capacity planning."""
    return compute_daily_peak_concurrency(Tables(spark, data_dir).website_activity)


def robot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely bot sessions by event rate or length, since they distort the means."""
    return detect_bot_sessions(Tables(spark, data_dir).website_activity)
