"""Lookup queries for recipes, tags and food preferences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.text import remove_quotes
from ladlework.operators.joins import skew_safe_join
from ladlework.plans.activity.events import filter_recipe_events
from ladlework.plans.menu.catalog import explode_labels
from ladlework.plans.menu.preferences import get_active_labels, get_top_preferences
from ladlework.sources.tables import Tables


def noodle_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipes whose name contains "noodle" (case-insensitive)."""
    recipes = Tables(spark, data_dir).recipe.select("recipe_id", "recipe_name")
    return recipes.filter(F.col("recipe_name").ilike("%noodle%"))


def short_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipes with at most seven ingredients."""
    filtered_recipes = Tables(spark, data_dir).recipe.filter(
        F.array_size("ingredients") <= 7
    )
    return filtered_recipes.select("recipe_id", "recipe_name")


def unquoted_recipe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipe names with double quotes removed, for printing on labels."""
    recipes = Tables(spark, data_dir).recipe
    return recipes.select(
        "recipe_id", remove_quotes("recipe_name").alias("recipe_name")
    )


def raw_recipe_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each recipe's tag list into one row per tag, without normalization."""
    recipes = Tables(spark, data_dir).recipe
    return recipes.select("recipe_id", F.explode("tag_list").alias("raw_tag"))


def example_recipe_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one recipe per tag, taking the first by name so the result is deterministic."""
    recipe_tags = explode_labels(Tables(spark, data_dir).recipe, "tag_list", "tag")
    return recipe_tags.groupBy("tag").agg(F.min("recipe_name").alias("recipe_name"))


def recipes_ever_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog recipes that appear in at least one website event."""
    tables = Tables(spark, data_dir)
    seen_recipe_ids = (
        filter_recipe_events(tables.website_activity).select("recipe_id").distinct()
    )
    return tables.recipe.select("recipe_id", "recipe_name").join(
        seen_recipe_ids, "recipe_id", "left_semi"
    )


def standing_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food preferences that are flagged as active."""
    return Tables(spark, data_dir).customer_survey.filter("is_active").drop("is_active")


def distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of customer, tag and active flag."""
    return Tables(spark, data_dir).customer_survey.distinct()


def active_answers_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active responses for each tag in the survey table, including zero counts."""
    by_tag = Tables(spark, data_dir).customer_survey.groupBy("tag_id")
    return by_tag.agg(F.count_if("is_active").alias("active_answers"))


def preferences_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active preference with its tag label and account email."""
    tables = Tables(spark, data_dir)
    labels = get_active_labels(tables.customer_survey, tables.recipe_tags)
    emails = tables.customer_data.select("customer_id", "email")
    return skew_safe_join(labels, emails, ["customer_id"])


def preference_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three preferences as a comma-separated string."""
    tables = Tables(spark, data_dir)
    top_preferences = get_top_preferences(
        get_active_labels(tables.customer_survey, tables.recipe_tags)
    )
    concatenated_tags = F.expr("listagg(tag, ',') WITHIN GROUP (ORDER BY rank)")
    return top_preferences.groupBy("customer_id").agg(
        concatenated_tags.alias("preferences")
    )
