"""Session path analysis: funnels, event transitions and search attribution."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.functions.numbers import safe_divide
from ladlework.functions.times import MICROS_PER_SECOND, to_micros
from ladlework.operators.joins import skew_safe_join
from ladlework.operators.sequence import with_previous
from ladlework.plans.activity.events import (
    ADD_TO_BOX,
    ORDER_KIT,
    SEARCH,
    VIEW_RECIPE,
    event_day,
    has_event_name,
    filter_by_event_names,
    normalized_search_term,
    filter_timestamped_session_events,
    with_payload_fields,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

ORDER_FUNNEL = {
    "searched": SEARCH,
    "viewed": VIEW_RECIPE,
    "added": ADD_TO_BOX,
    "ordered": ORDER_KIT,
}


def with_previous_step(events: DataFrame, label_column: str) -> DataFrame:
    """Return each session's distinct labelled steps, with the prior step in a `previous` struct."""
    order = ["event_timestamp", "event_id", label_column]
    steps = filter_timestamped_session_events(events).filter(
        F.col(label_column).isNotNull()
    )
    return with_previous(
        steps.select("session_id", *order),
        keys=["session_id"],
        order=order,
        value=F.struct("event_timestamp", label_column),
        into="previous",
        distinct=True,
    )


def compute_daily_funnel(
    activity: DataFrame, steps: Mapping[str, str] = ORDER_FUNNEL
) -> DataFrame:
    """Count the sessions that reach each funnel step, by the day of their first step.

    `steps` maps output columns to event names. A step is the session's earliest matching event
    strictly after the previous step, on any day. A session that misses a step drops out.
    """
    event_names = list(steps.values())
    events = materialize(
        filter_by_event_names(
            filter_timestamped_session_events(activity), event_names
        ).select("session_id", "event_timestamp", "event_name")
    )
    step_sessions = materialize(
        events.filter(has_event_name(event_names[0]))
        .groupBy("session_id")
        .agg(
            F.min(event_day()).alias("event_day"),
            F.min("event_timestamp").alias("reached_at"),
        )
    )
    completed_steps = step_sessions.select("event_day", F.lit(0).alias("step"))
    for step, event_name in enumerate(event_names[1:], start=1):
        step_sessions = materialize(
            skew_safe_join(
                events.filter(has_event_name(event_name)), step_sessions, ["session_id"]
            )
            .filter(F.col("event_timestamp") > F.col("reached_at"))
            .groupBy("session_id", "event_day")
            .agg(F.min("event_timestamp").alias("reached_at"))
        )
        completed_steps = completed_steps.union(
            step_sessions.select("event_day", F.lit(step))
        )
    return completed_steps.groupBy("event_day").agg(
        *[
            F.count_if(F.col("step") == step).alias(column)
            for step, column in enumerate(steps)
        ]
    )


def compute_event_transitions(activity: DataFrame) -> DataFrame:
    """Compute the count, share and mean time gap for each pair of consecutive event types."""
    steps = with_previous_step(
        with_payload_fields(activity, "event_name"), "event_name"
    )
    gap_micros = to_micros("event_timestamp") - to_micros("previous.event_timestamp")
    transitions = (
        steps.filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.event_name").alias("from_event"),
            F.col("event_name").alias("to_event"),
        )
        .agg(F.count("*").alias("transition_count"), F.avg(gap_micros).alias("avg_gap"))
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_event"))
    return transitions.select(
        "from_event",
        "to_event",
        "transition_count",
        safe_divide("transition_count", outgoing_total).alias("share"),
        (F.col("avg_gap") / MICROS_PER_SECOND).alias("avg_gap_seconds"),
    )


def attribute_events_to_search_terms(activity: DataFrame) -> DataFrame:
    """Count searches, views and orders per term, using last-touch attribution within a session."""
    events = (
        filter_by_event_names(
            filter_timestamped_session_events(activity),
            [SEARCH, VIEW_RECIPE, ORDER_KIT],
            "query",
        )
        .select(
            "session_id",
            "event_timestamp",
            "event_id",
            "event_name",
            normalized_search_term(),
        )
        .filter(~has_event_name(SEARCH) | F.col("term").isNotNull())
        .distinct()
    )
    # Views and orders sort before searches with the same timestamp, so they are not attributed to
    # those searches. Among tied searches, the one that takes precedence sorts last.
    attributed = with_previous(
        events,
        keys=["session_id"],
        order=["event_timestamp", has_event_name(SEARCH), "event_id", F.desc("term")],
        value=F.col("term"),
        into="last_term",
    )
    return (
        attributed.withColumn("term", F.coalesce("term", "last_term"))
        .filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.count_distinct(F.when(has_event_name(SEARCH), F.col("event_id"))).alias(
                "search_count"
            ),
            F.count_if(has_event_name(VIEW_RECIPE)).alias("view_count"),
            F.count_if(has_event_name(ORDER_KIT)).alias("order_count"),
        )
    )


def search_to_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel: search, recipe view, add to box and order."""
    return compute_daily_funnel(Tables(spark, data_dir).website_activity)


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and mean duration of transitions between event types."""
    return compute_event_transitions(Tables(spark, data_dir).website_activity)


def search_term_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute recipe views and orders to the most recent preceding search term."""
    return attribute_events_to_search_terms(Tables(spark, data_dir).website_activity)
