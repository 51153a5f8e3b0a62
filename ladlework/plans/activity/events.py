"""Parse, filter and deduplicate events from the raw activity log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.payload import may_contain_any, extract_payload_fields
from ladlework.functions.text import normalize_text
from ladlework.operators.columns import with_computed_once
from ladlework.sources.tables import Tables

SEARCH = "search"
VIEW_RECIPE = "view_recipe"
ADD_TO_BOX = "add_to_box"
ORDER_KIT = "order_kit"

# Deduplication key: rows that match on these columns are the same event, even if others differ.
EVENT_COLUMNS = ["event_id", "session_id", "event_timestamp", "event_name", "recipe_id"]


def with_payload_fields(activity: DataFrame, *fields: str) -> DataFrame:
    """Add payload fields as string columns, and a `payload_ok` flag for well-formed payloads.

    Each column is named after its key, except `event_name`, which is read from the key `event`.
    """
    keys = ["event" if field == "event_name" else field for field in fields]
    parsed = with_computed_once(
        activity, "_payload", extract_payload_fields(F.col("event_details"), keys)
    )
    return parsed.select(
        *activity.columns,
        *[F.col("_payload")[key].alias(field) for key, field in zip(keys, fields)],
        F.col("_payload").isNotNull().alias("payload_ok"),
    )


def filter_by_event_names(
    activity: DataFrame, event_names: list[str], *fields: str
) -> DataFrame:
    """Keep rows whose `event_name` is in `event_names`, extracting any extra payload `fields`."""
    candidates = activity.filter(may_contain_any(F.col("event_details"), *event_names))
    return with_payload_fields(candidates, "event_name", *fields).filter(
        F.col("event_name").isin(event_names)
    )


def filter_recipe_events(activity: DataFrame) -> DataFrame:
    """Keep rows with a `recipe_id`. Each counts as a view, regardless of its event name."""
    candidates = activity.filter(may_contain_any(F.col("event_details"), "recipe_id"))
    return with_payload_fields(candidates, "recipe_id").filter(
        F.col("recipe_id").isNotNull()
    )


def filter_timestamped_session_events(activity: DataFrame) -> DataFrame:
    """Keep rows with a non-null `session_id` and `event_timestamp`."""
    return activity.filter(
        F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )


def filter_timestamped_user_events(activity: DataFrame) -> DataFrame:
    """Keep rows with a non-null `user_id` (a signed-in user) and `event_timestamp`."""
    return activity.filter(
        F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )


def deduplicate_events(activity: DataFrame, keep_user: bool = False) -> DataFrame:
    """Parse events and drop duplicate deliveries.

    Rows are deduplicated on `EVENT_COLUMNS`, not on `event_id` alone, so one id with two
    timestamps is two events. With `keep_user`, `user_id` is also kept and is part of the key.
    """
    columns = [*EVENT_COLUMNS, "user_id"] if keep_user else EVENT_COLUMNS
    return (
        with_payload_fields(activity, "event_name", "recipe_id")
        .select(*columns)
        .distinct()
    )


def get_distinct_recipe_views(activity: DataFrame, viewer_column: str) -> DataFrame:
    """Return distinct pairs of a non-null viewer (`user_id` or `session_id`) and a `recipe_id`."""
    identified = activity.filter(F.col(viewer_column).isNotNull())
    return (
        filter_recipe_events(identified).select(viewer_column, "recipe_id").distinct()
    )


def event_day() -> Column:
    """Return the calendar date of `event_timestamp`."""
    return F.to_date("event_timestamp").alias("event_day")


def has_event_name(name: str) -> Column:
    """Return whether `event_name` equals `name`."""
    return F.col("event_name") == name


def normalized_search_term() -> Column:
    """Return the normalized `query` for search events, and null for other events."""
    return F.when(has_event_name(SEARCH), normalize_text("query")).alias("term")


def parse_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw activity log into deduplicated events."""
    return deduplicate_events(Tables(spark, data_dir).website_activity)
