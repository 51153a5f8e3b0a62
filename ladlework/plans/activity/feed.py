"""Data quality metrics for the activity feed. These jobs count raw rows, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.payload import infer_payload_key_types, mask_payload_values
from ladlework.functions.times import interval
from ladlework.plans.activity.events import with_payload_fields
from ladlework.sources.tables import Tables


def count_daily_quality_issues(
    activity: DataFrame, recipes: DataFrame, late_threshold: str = "1 hour"
) -> DataFrame:
    """Count rows per load day, in total and by quality issue. A row may have several issues."""
    loaded_at = F.col("loaded_at")
    event_time = F.col("event_timestamp")
    load_day = F.to_date(loaded_at).alias("load_day")
    issue_conditions = {
        "late_rows": loaded_at > event_time + interval(late_threshold),
        "early_rows": loaded_at < event_time,
        "no_timestamp_rows": event_time.isNull(),
        "no_session_rows": F.col("session_id").isNull(),
        "bad_payload_rows": ~F.col("payload_ok"),
    }
    # Pre-aggregate to one row per recipe and day so that popular recipes do not skew the join.
    recipe_counts = (
        with_payload_fields(activity, "recipe_id")
        .groupBy(load_day, "recipe_id")
        .agg(
            F.count("*").alias("rows"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ],
        )
        .join(
            recipes.select("recipe_id", F.lit(True).alias("known")), "recipe_id", "left"
        )
    )
    is_unknown_recipe = F.col("recipe_id").isNotNull() & F.col("known").isNull()
    daily_counts = recipe_counts.groupBy("load_day").agg(
        F.sum("rows").alias("row_count"),
        *[F.sum(name).alias(name) for name in issue_conditions],
        F.sum(F.when(is_unknown_recipe, F.col("rows")).otherwise(0)).alias(
            "unknown_recipe_rows"
        ),
    )
    first_deliveries = (
        activity.groupBy("event_id")
        .agg(F.min(load_day).alias("load_day"))
        .groupBy("load_day")
        .agg(F.count("*").alias("first_deliveries"))
    )
    return daily_counts.join(first_deliveries, "load_day", "left").select(
        "load_day",
        "row_count",
        (F.col("row_count") - F.zeroifnull("first_deliveries")).alias("repeat_rows"),
        *issue_conditions,
        "unknown_recipe_rows",
    )


def profile_payload_keys(activity: DataFrame) -> DataFrame:
    """Return the row count and first and last load time per top-level key and value type.

    Only well-formed payloads are included.
    """
    payload_shapes = activity.groupBy(
        mask_payload_values(F.col("event_details")).alias("outline")
    ).agg(
        F.count("*").alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return (
        payload_shapes.select("*", F.inline(infer_payload_key_types(F.col("outline"))))
        .groupBy("payload_key", "value_type")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )


def event_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, incomplete and malformed rows and unknown recipes per load day."""
    tables = Tables(spark, data_dir)
    return count_daily_quality_issues(tables.website_activity, tables.recipe)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types, and when each was seen, to detect schema drift."""
    return profile_payload_keys(Tables(spark, data_dir).website_activity)
