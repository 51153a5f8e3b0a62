"""Recipe recommendations based on each customer's preferred tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.text import normalize_labels
from ladlework.operators.itemsets import match_itemsets
from ladlework.operators.joins import skew_safe_join
from ladlework.operators.ranking import ascending_nulls_last, top_n_per_group
from ladlework.plans.delivery.places import get_valid_customer_ids
from ladlework.plans.menu.catalog import explode_labels
from ladlework.plans.menu.preferences import (
    PREFERENCE_SLOTS,
    get_active_labels,
    get_top_preferences,
    pivot_preferences,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def with_suggested_recipe(preferences: DataFrame, recipes: DataFrame) -> DataFrame:
    """Add the `recipe_name` of a recipe tagged with `food_preference1`, or null if none matches.

    Recipes are pre-aggregated to the minimum name per tag, so popular tags do not fan out the join.
    """
    suggestions = materialize(
        explode_labels(recipes, "tag_list", "food_preference1")
        .groupBy("food_preference1")
        .agg(F.min("recipe_name").alias("recipe_name"))
    )
    joined = skew_safe_join(preferences, suggestions, ["food_preference1"], "left")
    return joined.select(*preferences.columns, "recipe_name")


def build_recommendation_report(
    customers: DataFrame, preferences: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Return contact details, preferences and a suggested recipe per customer, sorted by email."""
    contacts = customers.select("customer_id", "first_name", "email").join(
        preferences, "customer_id"
    )
    return with_suggested_recipe(contacts, recipes).orderBy(
        *ascending_nulls_last("email", "customer_id")
    )


def get_best_matching_recipes(
    labels: DataFrame,
    recipes: DataFrame,
    n: int = 3,
    max_preferences: int = PREFERENCE_SLOTS,
) -> DataFrame:
    """Return each customer's top `n` recipes by overlap with their first `max_preferences` labels.

    Avoids a customer-recipe cross join by ranking once per distinct preference set. Candidates are
    pruned to the `n` lowest recipe IDs matching each subset of those preferences, since any other
    recipe is outranked by `n` recipes that match at least as well.
    """
    preference_sets = materialize(
        get_top_preferences(labels, max_preferences)
        .filter(F.col("tag") != "")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("tag")).alias("wishes"))
    )
    max_bitmask = (F.pow(2, F.size("wishes")) - 1).cast("int")
    subsets = materialize(
        preference_sets.select("wishes")
        .distinct()
        .withColumn("bits", F.explode(F.sequence(F.lit(1), max_bitmask)))
        .withColumn(
            "subset", F.filter("wishes", lambda _, index: F.bit_get("bits", index) == 1)
        )
    )
    recipe_tags = recipes.select(
        "recipe_id", normalize_labels("tag_list").alias("items")
    )
    matches = match_itemsets(
        recipe_tags, subsets.select("subset").distinct(), max_preferences
    )
    pruned_matches = materialize(top_n_per_group(matches, ["subset"], ["recipe_id"], n))
    candidates = (
        subsets.join(pruned_matches, "subset")
        .groupBy("wishes", "recipe_id")
        .agg(F.max(F.size("subset")).cast("bigint").alias("matched_tags"))
    )
    order_cols = [F.desc("matched_tags"), "recipe_id"]
    top_recipes = materialize(
        top_n_per_group(candidates, ["wishes"], order_cols, n, "recipe_rank")
    )
    return skew_safe_join(preference_sets, top_recipes, ["wishes"]).select(
        "customer_id", "recipe_rank", "recipe_id", "matched_tags"
    )


def top_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the first three food preferences of each customer with a valid address."""
    return _get_valid_customer_preferences(Tables(spark, data_dir)).select(
        "customer_id",
        F.col("tag").alias("food_preference"),
        F.col("rank").alias("preference_rank"),
    )


def preference_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the first three food preferences of each customer with a valid address into columns."""
    return pivot_preferences(_get_valid_customer_preferences(Tables(spark, data_dir)))


def match_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one recipe for the first food preference of each customer with a valid address."""
    return with_suggested_recipe(
        preference_slots(spark, data_dir), Tables(spark, data_dir).recipe
    )


def recipe_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each valid customer's first three food preferences and a recipe for the first."""
    tables = Tables(spark, data_dir)
    preferences = preference_slots(spark, data_dir)
    return build_recommendation_report(tables.customer_data, preferences, tables.recipe)


def best_matching_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three recipes that best match each customer's first three preferences."""
    tables = Tables(spark, data_dir)
    return get_best_matching_recipes(
        get_active_labels(tables.customer_survey, tables.recipe_tags), tables.recipe
    )


def _get_valid_customer_preferences(tables: Tables) -> DataFrame:
    ranked = get_top_preferences(
        get_active_labels(tables.customer_survey, tables.recipe_tags)
    )
    return ranked.join(
        get_valid_customer_ids(tables.customer_address, tables.us_cities), "customer_id"
    )
