"""Session length and search count metrics, per session and per session-day.

Every metric starts with a map-side partial aggregation, so no task ever receives a whole session,
however large it is.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.functions.numbers import decimal_product
from ladlework.functions.payload import may_contain_any
from ladlework.functions.times import seconds_between
from ladlework.operators.joins import lookup_join
from ladlework.plans.activity.events import (
    SEARCH,
    deduplicate_events,
    event_day,
    has_event_name,
    filter_timestamped_session_events,
    with_payload_fields,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def session_length() -> Column:
    """Return the whole seconds between `session_start` and `session_end`."""
    return seconds_between("session_start", "session_end").alias("session_length")


def merged_span_aggs() -> list[Column]:
    """Return aggregates that merge several spans into one `session_start` and `session_end`."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]


def aggregate_sessions(events: DataFrame) -> DataFrame:
    """Compute each session's time span and event counts. Null session IDs form a single group."""
    return events.groupBy("session_id").agg(
        F.count("*").alias("event_count"), *_span(), *_event_count_aggs()
    )


def aggregate_session_days(events: DataFrame) -> DataFrame:
    """Compute each session's span and event counts per `event_day` (null for null timestamps)."""
    return events.groupBy(event_day(), "session_id").agg(*_span(), *_event_count_aggs())


def compute_session_day_spans(activity: DataFrame) -> DataFrame:
    """Compute each session's time span per `event_day`.

    Duplicates do not affect the span, so the payload is not read.
    """
    timestamped = activity.filter(F.col("event_timestamp").isNotNull())
    return timestamped.groupBy(event_day(), "session_id").agg(*_span())


def weighted_searches(weight: Column) -> Column:
    """Return `searches` times `weight`, or null without a session ID or a positive weight.

    The reports weight a session by its recipe event count, regardless of when those occurred.
    """
    is_eligible = F.col("session_id").isNotNull() & (weight > 0)
    return F.when(is_eligible, decimal_product("searches", weight)).alias(
        "num_search_events"
    )


def with_weighted_searches(session_days: DataFrame, *partition_cols: str) -> DataFrame:
    """Add `num_search_events` to the output of `aggregate_session_days`.

    The input must include every day of each session. Weights are computed per `session_id` and
    `partition_cols`.
    """
    weight = F.sum("recipe_events").over(
        Window.partitionBy("session_id", *partition_cols)
    )
    weighted = session_days.withColumn("weight", weight)
    return weighted.select(*session_days.columns, weighted_searches(F.col("weight")))


def compute_daily_session_metrics(spans: DataFrame) -> DataFrame:
    """Compute the daily session count and mean session length.

    The null `session_id` group is included in the mean but not in the count.
    """
    return spans.groupBy("event_day").agg(
        F.count("session_id").alias("unique_sessions"),
        F.avg(session_length()).alias("avg_session_length"),
    )


def count_searches_in_viewing_sessions(activity: DataFrame) -> DataFrame:
    """Count distinct searches in each session that has a recipe event.

    The deduplication key includes `user_id`. Only searches need deduplicating; a session's other
    rows are aggregated before the shuffle.
    """
    return (
        _prefilter_searches_and_views(activity)
        .groupBy("session_id")
        .agg(
            F.count_distinct(_search_dedup_key("user_id")).alias("num_search_events"),
            F.count("recipe_id").alias("views"),
        )
        .filter(F.col("views") > 0)
        .drop("views")
    )


def count_searches_before_first_view(activity: DataFrame) -> DataFrame:
    """Return the first view time and prior search count for each session with a recipe event."""
    viewed_at = F.when(F.col("recipe_id").isNotNull(), F.col("event_timestamp"))
    # Reduce each session to one row per distinct search, plus one row for all other events.
    preaggregated = materialize(
        _prefilter_searches_and_views(filter_timestamped_session_events(activity))
        .groupBy("session_id", _search_dedup_key().alias("search"))
        .agg(F.min(viewed_at).alias("viewed_at"))
        .select(
            "session_id",
            F.col("search.event_timestamp").alias("searched_at"),
            "viewed_at",
        )
    )
    first_views = (
        preaggregated.filter(F.col("viewed_at").isNotNull())
        .groupBy("session_id")
        .agg(F.min("viewed_at").alias("first_view_at"))
    )
    return (
        lookup_join(preaggregated.drop("viewed_at"), first_views, ["session_id"])
        .groupBy("session_id", "first_view_at")
        .agg(
            F.count_if(F.col("searched_at") < F.col("first_view_at")).alias(
                "num_search_events"
            )
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's overall event count, start, end and length."""
    events = deduplicate_events(
        Tables(spark, data_dir).website_activity, keep_user=True
    )
    return aggregate_sessions(events).select(
        "session_id", "event_count", "session_start", "session_end", session_length()
    )


def session_day_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's length per active day."""
    spans = compute_session_day_spans(Tables(spark, data_dir).website_activity)
    return spans.select("event_day", "session_id", session_length())


def daily_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and mean session length per day."""
    return compute_daily_session_metrics(
        compute_session_day_spans(Tables(spark, data_dir).website_activity)
    )


def session_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report's fact table: length and weighted searches per session and day."""
    session_days = aggregate_session_days(
        deduplicate_events(Tables(spark, data_dir).website_activity)
    )
    return (
        with_weighted_searches(session_days)
        .filter(F.col("event_day").isNotNull())
        .select(
            "event_day",
            "session_id",
            session_length(),
            F.col("num_search_events").cast("bigint"),
        )
    )


def weighted_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weighted search counts for each session with a recipe event.

    The values are decimals because the product of two counts can overflow a 64-bit integer.
    """
    session_days = aggregate_session_days(
        deduplicate_events(Tables(spark, data_dir).website_activity)
    )
    return (
        with_weighted_searches(session_days)
        .dropna(subset=["event_day", "num_search_events"])
        .select(
            "event_day", "session_id", F.col("num_search_events").cast("decimal(38,0)")
        )
    )


def converting_session_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted search count for each session with a recipe event."""
    return count_searches_in_viewing_sessions(Tables(spark, data_dir).website_activity)


def searches_before_first_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the searches before each session's first recipe view."""
    return count_searches_before_first_view(Tables(spark, data_dir).website_activity)


def _prefilter_searches_and_views(activity: DataFrame) -> DataFrame:
    """Parse only rows that have a session ID and whose raw payload may be a search or a view."""
    candidates = activity.filter(
        may_contain_any(F.col("event_details"), SEARCH, "recipe_id")
    )
    return with_payload_fields(
        candidates.filter(F.col("session_id").isNotNull()), "event_name", "recipe_id"
    )


def _search_dedup_key(*extra_cols: str) -> Column:
    """Return the key that deduplicates searches within a session, or null for other events."""
    return F.when(
        has_event_name(SEARCH),
        F.struct("event_id", "event_timestamp", "recipe_id", *extra_cols),
    )


def _span() -> list[Column]:
    return [
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
    ]


def _event_count_aggs() -> list[Column]:
    return [
        F.count_if(has_event_name(SEARCH)).alias("searches"),
        F.count("recipe_id").alias("recipe_events"),
    ]
