"""Incremental updates to the daily session report.

A session's weight depends on all its days, so one new event can change any earlier day. Instead of
recomputing those days, each batch subtracts its sessions' previous contributions from the daily
totals and adds their updated contributions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.operators.joins import null_safe_semi_join
from ladlework.operators.ranking import first_per_group
from ladlework.plans.activity.engagement import (
    DAY_TOTALS,
    aggregate_daily_totals,
    select_reportable_days,
    with_daily_means,
)
from ladlework.plans.activity.events import (
    EVENT_COLUMNS,
    SEARCH,
    event_day,
    has_event_name,
    with_payload_fields,
)
from ladlework.plans.activity.sessions import merged_span_aggs, aggregate_session_days
from ladlework.sources.scratch import materialize
from ladlework.sources.store import Changes, Store, StoredTable, collect_distinct_days
from ladlework.sources.tables import Tables
from ladlework.streaming.runner import calendar_period, run_available_now

# Only searches and recipe events are counted, so only they need deduplication state.
COUNTED_EVENTS = StoredTable(
    "counted_events",
    "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_name string,"
    " recipe_id string, event_day date",
    day_column="event_day",
    bucket_column="event_id",
)
# Per-batch partial aggregates by session and day.
SESSION_DAY_PARTS = StoredTable(
    "session_day_parts",
    "event_day date, session_id string, session_start timestamp_ntz, session_end timestamp_ntz,"
    " searches bigint, recipe_events bigint",
    bucket_column="session_id",
)
# Per-batch view counts by recipe and day.
RECIPE_DAY_PARTS = StoredTable(
    "recipe_day_parts",
    "event_day date, recipe_id string, views bigint",
    bucket_column="recipe_id",
)
# The report columns, followed by the totals they are derived from.
DAILY_REPORT = StoredTable(
    "daily_report",
    "event_day date, unique_sessions bigint, avg_session_length double,"
    " most_popular_recipe_id string, avg_num_search_events double, span_count bigint,"
    " span_seconds bigint, viewing_sessions bigint, search_total decimal(38,0), top_views bigint",
    key=("event_day",),
)

_RECIPE_DAY_KEY = ["event_day", "recipe_id"]


def merge_daily_report(store: Store, activity: DataFrame) -> Changes:
    """Upsert the days affected by a batch of raw activity. Batches may arrive in any order."""
    spans = materialize(_compute_session_spans(activity))
    batch_days = collect_distinct_days(spans)
    counted_events = store.read(COUNTED_EVENTS, batch_days, like=activity)
    new_events = store.write(
        COUNTED_EVENTS, _get_uncounted_events(activity, counted_events)
    )

    # Other event types affect only the session span, so its endpoints are enough to represent them.
    endpoints = F.explode(F.array("session_start", "session_end")).alias(
        "event_timestamp"
    )
    events = new_events.rows.unionByName(
        spans.select("session_id", endpoints), allowMissingColumns=True
    )
    new_partials = store.write(SESSION_DAY_PARTS, aggregate_session_days(events))
    sessions = spans.select("session_id")
    old_partials = null_safe_semi_join(
        store.read(SESSION_DAY_PARTS, like=sessions), sessions, ["session_id"]
    )

    view_events = new_events.rows.filter(F.col("recipe_id").isNotNull())
    view_counts = view_events.groupBy(*_RECIPE_DAY_KEY).agg(F.count("*").alias("views"))
    new_views = store.write(RECIPE_DAY_PARTS, view_counts)
    is_batch_day = F.col("event_day").isin(sorted(batch_days - {None}))
    old_views = store.read(RECIPE_DAY_PARTS, like=view_events).filter(is_batch_day)

    recipe_candidates = _get_top_recipe_candidates(old_views, new_views.rows)
    deltas = _compute_daily_deltas(old_partials, new_partials.rows)
    updated_totals = _apply_daily_deltas(
        store.read(DAILY_REPORT), deltas, recipe_candidates
    )
    return {
        COUNTED_EVENTS: new_events,
        SESSION_DAY_PARTS: new_partials,
        RECIPE_DAY_PARTS: new_views,
        DAILY_REPORT: with_daily_means(updated_totals),
    }


def read_daily_report(store: Store) -> DataFrame:
    """Read the stored report, which matches `daily_session_report` over all processed rows."""
    return select_reportable_days(store.read(DAILY_REPORT))


def daily_report_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily session report, one batch per load week."""
    activity = Tables(spark, data_dir).stream("website_activity")
    store = run_available_now(
        activity, merge_daily_report, output_dir, calendar_period("loaded_at", "week")
    )
    return read_daily_report(store)


def _compute_session_spans(activity: DataFrame) -> DataFrame:
    """Compute session spans per day, null days included. Duplicates and payloads have no effect."""
    event_time = F.col("event_timestamp")
    event_spans = activity.withColumns(
        {"session_start": event_time, "session_end": event_time}
    )
    return event_spans.groupBy(event_day(), "session_id").agg(*merged_span_aggs())


def _get_uncounted_events(activity: DataFrame, counted_events: DataFrame) -> DataFrame:
    """Return the deduplicated searches and recipe events not yet counted, using one shuffle."""
    return (
        with_payload_fields(activity, "event_name", "recipe_id")
        .filter(has_event_name(SEARCH) | F.col("recipe_id").isNotNull())
        .select(*EVENT_COLUMNS, F.lit(False).alias("counted"))
        .union(counted_events.select(*EVENT_COLUMNS, F.lit(True)))
        .groupBy(*EVENT_COLUMNS)
        .agg(F.bool_or("counted").alias("counted"))
        .filter(~F.col("counted"))
        .select(*EVENT_COLUMNS, event_day())
    )


def _compute_daily_deltas(
    old_partials: DataFrame, new_partials: DataFrame
) -> DataFrame:
    """Return the sessions' signed `DAY_TOTALS`: negative before the batch, positive after it."""
    before_and_after = (
        old_partials.withColumn("sign", F.explode(F.lit([-1, 1])))
        .unionByName(new_partials.withColumn("sign", F.lit(1)))
        .groupBy("event_day", "session_id", "sign")
        .agg(
            *merged_span_aggs(),
            F.sum("searches").alias("searches"),
            F.sum("recipe_events").alias("recipe_events"),
        )
    )
    signed_totals = [(F.col("sign") * F.col(name)).alias(name) for name in DAY_TOTALS]
    return aggregate_daily_totals(before_and_after, "sign").select(
        "event_day", "sign", *signed_totals
    )


def _get_top_recipe_candidates(old_views: DataFrame, new_views: DataFrame) -> DataFrame:
    """Return each day's most viewed candidate. Only recipes with new views can rise to the top."""
    totals = (
        old_views.unionByName(new_views)
        .groupBy("event_day", F.col("recipe_id").alias("most_popular_recipe_id"))
        .agg(F.sum("views").alias("top_views"))
    )
    return first_per_group(
        totals, ["event_day"], [F.desc("top_views"), "most_popular_recipe_id"]
    )


def _apply_daily_deltas(
    report: DataFrame, deltas: DataFrame, recipe_candidates: DataFrame
) -> DataFrame:
    """Return the updated totals and top recipe for each day that has a delta."""
    views = F.col("top_views")
    top_recipe = F.min(F.when(views > 0, F.struct(-views, "most_popular_recipe_id")))
    return (
        report.unionByName(deltas, allowMissingColumns=True)
        .unionByName(recipe_candidates, allowMissingColumns=True)
        .groupBy("event_day")
        .agg(
            *[F.sum(name).alias(name) for name in DAY_TOTALS],
            top_recipe["most_popular_recipe_id"].alias("most_popular_recipe_id"),
            F.max(views).alias("top_views"),
            F.count("sign").alias("corrections"),
        )
        .filter(F.col("event_day").isNotNull() & (F.col("corrections") > 0))
    )
