"""Customer food preferences derived from food survey answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.text import clean_label
from ladlework.operators.joins import lookup_join
from ladlework.operators.ranking import (
    ascending_nulls_last,
    pivot_by_rank,
    top_n_per_group,
)
from ladlework.sources.tables import Tables

PREFERENCE_SLOTS = 3


def active_answers(survey: DataFrame) -> DataFrame:
    """Return the `customer_id` and `tag_id` of each active answer, keeping duplicates."""
    active = survey.filter(F.col("is_active") & F.col("customer_id").isNotNull())
    return active.select("customer_id", "tag_id")


def count_active_answers(survey: DataFrame) -> DataFrame:
    """Count active answers per customer as `food_pref_count`, including duplicates and unknown tags."""
    return (
        active_answers(survey)
        .groupBy("customer_id")
        .agg(F.count("*").alias("food_pref_count"))
    )


def get_active_labels(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the `customer_id` and raw `tag_property` of each active answer with a known tag."""
    labelled = lookup_join(active_answers(survey), tags, ["tag_id"])
    return labelled.select("customer_id", "tag_property")


def get_top_preferences(labels: DataFrame, n: int = PREFERENCE_SLOTS) -> DataFrame:
    """Return each customer's top `n` rows from `get_active_labels`, with `rank` and cleaned `tag`.

    Labels are sorted by their raw text, so a tag with a leading space or quote sorts first.
    Duplicate answers each get their own rank.
    """
    ranked = top_n_per_group(
        labels, ["customer_id"], ascending_nulls_last("tag_property"), n
    )
    return ranked.withColumn("tag", clean_label("tag_property"))


def pivot_preferences(ranked: DataFrame, n: int = PREFERENCE_SLOTS) -> DataFrame:
    """Pivot `get_top_preferences` output into columns `food_preference1` to `food_preference<n>`."""
    return pivot_by_rank(ranked, ["customer_id"], {"food_preference{}": "tag"}, n)


def get_tag_names(tags: DataFrame) -> DataFrame:
    """Return each `tag_id` with its cleaned `tag`, dropping null and empty tags."""
    return tags.select("tag_id", clean_label("tag_property").alias("tag")).filter(
        F.col("tag") != ""
    )


def get_active_tag_answers(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the `customer_id` and cleaned `tag` of each active answer, keeping duplicates."""
    tagged_answers = lookup_join(
        active_answers(survey), get_tag_names(tags), ["tag_id"]
    )
    return tagged_answers.select("customer_id", "tag")


def get_customer_tags(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the distinct (`customer_id`, `tag`) pairs from active answers."""
    return get_active_tag_answers(survey, tags).distinct()


def active_preference_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's active food preferences."""
    return count_active_answers(Tables(spark, data_dir).customer_survey)
