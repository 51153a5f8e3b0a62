"""Customer preferences: top tags by supplier, top recipes by state, and stated versus viewed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.numbers import safe_divide
from ladlework.functions.text import normalize_labels
from ladlework.operators.joins import skew_safe_join
from ladlework.operators.ranking import top_n_per_group
from ladlework.plans.activity.events import get_distinct_recipe_views
from ladlework.plans.delivery.places import filter_valid_addresses
from ladlework.plans.delivery.suppliers import read_assigned_customers
from ladlework.plans.menu.preferences import get_customer_tags
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def get_customer_recipe_views(activity: DataFrame) -> DataFrame:
    """Return the distinct (`customer_id`, `recipe_id`) pairs for recipes viewed on the site."""
    return get_distinct_recipe_views(activity, "user_id").withColumnRenamed(
        "user_id", "customer_id"
    )


def get_top_tags_per_supplier(
    assignments: DataFrame, customer_tags: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` most common tags among the customers assigned to each supplier."""
    counts = (
        assignments.filter(F.col("supplier_id").isNotNull())
        .join(customer_tags, "customer_id")
        .groupBy("supplier_id", "tag")
        .agg(F.count("*").alias("customer_count"))
    )
    ranked = top_n_per_group(
        counts, ["supplier_id"], [F.desc("customer_count"), "tag"], n, "tag_rank"
    )
    return ranked.select("supplier_id", "tag_rank", "tag", "customer_count")


def get_top_recipes_per_state(
    valid_addresses: DataFrame, views: DataFrame, recipes: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top `n` catalog recipes per state, by viewers with a valid address there."""
    counts = (
        skew_safe_join(
            views,
            valid_addresses.select("customer_id", "state_abbr").distinct(),
            ["customer_id"],
        )
        .groupBy("state_abbr", "recipe_id")
        .agg(F.count("*").alias("customer_count"))
        .join(recipes, "recipe_id")
    )
    order_by = [F.desc("customer_count"), "recipe_id"]
    return top_n_per_group(counts, ["state_abbr"], order_by, n, "recipe_rank").select(
        "state_abbr", "recipe_rank", "recipe_id", "recipe_name", "customer_count"
    )


def count_views_matching_tags(
    customer_tags: DataFrame, views: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Count, per tag, its customers' catalog recipe views and the views of recipes with that tag.

    Views are aggregated per customer and per (customer, tag) before the join with `customer_tags`,
    so a customer who has viewed the whole catalog still joins as one row per tag.
    """
    recipe_tags = recipes.select(
        "recipe_id", normalize_labels("tag_list").alias("tags")
    )
    tagged_views = skew_safe_join(materialize(views), recipe_tags, ["recipe_id"])
    view_counts = tagged_views.groupBy("customer_id").agg(F.count("*").alias("views"))
    tag_view_counts = (
        tagged_views.withColumn("tag", F.explode_outer("tags"))
        .groupBy("customer_id", "tag")
        .agg(F.count("*").alias("matches"))
    )
    return (
        customer_tags.join(tag_view_counts, ["customer_id", "tag"], "left")
        .join(view_counts, "customer_id")
        .groupBy("tag")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("views").alias("view_count"),
            F.zeroifnull(F.sum("matches")).alias("matching_views"),
        )
        .withColumn("match_share", safe_divide("matching_views", "view_count"))
    )


def supplier_preference_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most common preferences among the customers nearest to each supplier."""
    tables = Tables(spark, data_dir)
    customer_tags = get_customer_tags(tables.customer_survey, tables.recipe_tags)
    return get_top_tags_per_supplier(read_assigned_customers(tables), customer_tags)


def state_top_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five recipes viewed by the most customers in each state."""
    tables = Tables(spark, data_dir)
    valid_addresses = filter_valid_addresses(tables.customer_address, tables.us_cities)
    views = get_customer_recipe_views(tables.website_activity)
    return get_top_recipes_per_state(valid_addresses, views, tables.recipe)


def preference_view_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the recipes customers view match their stated tag preferences."""
    tables = Tables(spark, data_dir)
    customer_tags = get_customer_tags(tables.customer_survey, tables.recipe_tags)
    views = get_customer_recipe_views(tables.website_activity)
    return count_views_matching_tags(customer_tags, views, tables.recipe)
