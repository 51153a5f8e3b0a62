"""Recipe catalog: tag and ingredient indexes, near-duplicates, frequent itemsets and demand."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.functions.text import clean_label, normalize_labels
from ladlework.functions.times import week_start
from ladlework.operators.columns import with_computed_once
from ladlework.operators.itemsets import frequent_itemsets
from ladlework.operators.similarity import find_similar_sets
from ladlework.plans.activity.events import ORDER_KIT, filter_by_event_names
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def explode_labels(recipes: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Explode `input_col` into normalized labels in `output_col`, keeping duplicates and blanks."""
    exploded = recipes.select(
        "recipe_id", "recipe_name", F.explode(input_col).alias(output_col)
    )
    return exploded.withColumn(output_col, clean_label(output_col))


def get_recipe_labels(recipes: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Return one row per `recipe_id` and distinct, non-empty normalized label in `input_col`."""
    return recipes.select(
        "recipe_id", F.explode(normalize_labels(input_col)).alias(output_col)
    )


def get_ingredient_sets(recipes: DataFrame) -> DataFrame:
    """Return each `recipe_id` with its set of normalized `ingredients`, excluding empty sets."""
    normalized = with_computed_once(
        recipes, "ingredients", normalize_labels("ingredients")
    )
    return normalized.filter(F.size("ingredients") > 0).select(
        "recipe_id", "ingredients"
    )


def near_duplicates(
    recipes: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all recipe pairs whose ingredients have a Jaccard similarity of at least `threshold`."""
    ingredient_sets = materialize(get_ingredient_sets(recipes).toDF("id", "members"))
    return find_similar_sets(ingredient_sets, threshold).withColumnsRenamed(
        {
            "id": "recipe_id",
            "other_id": "other_recipe_id",
            "shared": "shared_ingredients",
        }
    )


def find_frequent_ingredient_sets(
    recipes: DataFrame, min_recipes: int = 5, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return frequent itemsets of two or more ingredients.

    An itemset must meet both `min_recipes` (a count) and `min_support` (a fraction of the recipes
    that have ingredients).
    """
    ingredient_sets = materialize(get_ingredient_sets(recipes))
    min_count = max(min_recipes, math.ceil(min_support * ingredient_sets.count()))
    basket_items = ingredient_sets.select("recipe_id", F.explode("ingredients")).toDF(
        "basket", "item"
    )
    quoted_items = F.concat(F.lit('"'), F.array_join("subset", '","'), F.lit('"'))
    return frequent_itemsets(basket_items, min_count).select(
        quoted_items.alias("ingredient_set"),
        F.size("subset").cast("bigint").alias("set_size"),
        F.col("baskets").alias("recipe_count"),
    )


def compute_ingredient_demand(activity: DataFrame, recipes: DataFrame) -> DataFrame:
    """Count kit orders per ingredient and week, alongside the previous week's count."""
    timestamped_events = activity.filter(F.col("event_timestamp").isNotNull())
    weekly_kit_counts = (
        filter_by_event_names(timestamped_events, [ORDER_KIT], "recipe_id")
        .groupBy(week_start("event_timestamp").alias("week_start"), "recipe_id")
        .agg(F.count_distinct("event_id", "event_timestamp").alias("kits"))
    )
    previous_week_window = (
        Window.partitionBy("ingredient")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        weekly_kit_counts.join(recipes, "recipe_id")
        .withColumn("ingredient", F.explode(normalize_labels("ingredients")))
        .groupBy("week_start", "ingredient")
        .agg(F.sum("kits").alias("order_count"))
        .withColumn(
            "previous_week_count",
            F.zeroifnull(F.sum("order_count").over(previous_week_window)),
        )
    )


def tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode and normalize each recipe's tags, for lookup by tag."""
    return explode_labels(Tables(spark, data_dir).recipe, "tag_list", "tag")


def ingredient_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode and normalize each recipe's ingredients, for lookup by ingredient."""
    return explode_labels(Tables(spark, data_dir).recipe, "ingredients", "ingredient")


def similar_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipes with nearly identical ingredients, as candidates for kit substitution."""
    return near_duplicates(Tables(spark, data_dir).recipe)


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredients that frequently co-occur, as candidates for pre-packed bundles."""
    return find_frequent_ingredient_sets(Tables(spark, data_dir).recipe)


def weekly_ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kit orders per ingredient and week, for purchasing."""
    tables = Tables(spark, data_dir)
    return compute_ingredient_demand(tables.website_activity, tables.recipe)
