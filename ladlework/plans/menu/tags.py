"""Tag audience analysis: supply and demand, tag affinity and audience overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.numbers import safe_divide
from ladlework.operators.cooccurrence import pair_counts
from ladlework.operators.joins import lookup_join, cross_join_lookup, spread
from ladlework.plans.menu.catalog import get_recipe_labels
from ladlework.plans.menu.preferences import (
    get_customer_tags,
    get_active_tag_answers,
    get_tag_names,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

# A sketch is exact up to 2**14 customers and has a standard error of about 0.8% above that.
_AUDIENCE_PRECISION = 14


def compute_tag_supply_and_demand(
    survey: DataFrame, tags: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Count customers and recipes for every tag that appears in the tag table or on a recipe."""
    tag_occurrences = (
        get_tag_names(tags)
        .select("tag")
        .unionByName(get_customer_tags(survey, tags), allowMissingColumns=True)
        .unionByName(
            get_recipe_labels(recipes, "tag_list", "tag"), allowMissingColumns=True
        )
    )
    return (
        tag_occurrences.groupBy("tag")
        .agg(
            F.count("customer_id").alias("customer_count"),
            F.count("recipe_id").alias("recipe_count"),
        )
        .withColumn(
            "customers_per_recipe", safe_divide("customer_count", "recipe_count")
        )
    )


def compute_tag_affinity(customer_tags: DataFrame, min_customers: int = 2) -> DataFrame:
    """Compute confidence and lift per ordered tag pair from distinct (`customer_id`, `tag`) rows."""
    basket_items = materialize(
        customer_tags.withColumnsRenamed({"customer_id": "basket", "tag": "item"})
    )
    audiences = basket_items.groupBy("item").agg(F.count("*").alias("audience"))
    total_customers = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = safe_divide("baskets", "audience")
    return (
        pair_counts(basket_items, at_least=min_customers)
        .join(audiences, "item")
        .join(audiences.toDF("other_item", "other_audience"), "other_item")
        .select(
            F.col("item").alias("tag"),
            F.col("other_item").alias("other_tag"),
            F.col("baskets").alias("customer_count"),
            confidence.alias("confidence"),
            (confidence * safe_divide(total_customers, "other_audience")).alias("lift"),
        )
    )


def estimate_audience_overlaps(answers: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of tags.

    Scans the answers once to build one theta sketch per tag, then derives all pairs from those.
    """
    sketches = materialize(
        answers.groupBy("tag").agg(
            F.theta_sketch_agg("customer_id", _AUDIENCE_PRECISION).alias("audience")
        )
    )
    other_sketches = sketches.toDF("other_tag", "other_audience")
    pairs = cross_join_lookup(
        sketches.select("tag"), other_sketches.select("other_tag")
    )
    pairs = spread(pairs.filter(F.col("tag") < F.col("other_tag")), "tag", "other_tag")
    union_sketch = F.theta_union("audience", "other_audience", _AUDIENCE_PRECISION)
    intersection_sketch = F.theta_intersection("audience", "other_audience")
    return (
        lookup_join(
            lookup_join(pairs, sketches, ["tag"]), other_sketches, ["other_tag"]
        )
        .select(
            "tag",
            "other_tag",
            F.theta_sketch_estimate(union_sketch).alias("approx_either"),
            F.theta_sketch_estimate(intersection_sketch).alias("approx_both"),
        )
        .withColumn("approx_both", F.least("approx_both", "approx_either"))
    )


def tag_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer demand with recipe supply for each tag to find gaps in the catalog."""
    tables = Tables(spark, data_dir)
    return compute_tag_supply_and_demand(
        tables.customer_survey, tables.recipe_tags, tables.recipe
    )


def preference_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring food preferences, with confidence and lift."""
    tables = Tables(spark, data_dir)
    return compute_tag_affinity(
        get_customer_tags(tables.customer_survey, tables.recipe_tags)
    )


def approx_tag_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unique reach and audience overlap of a campaign on any two preferences."""
    tables = Tables(spark, data_dir)
    return estimate_audience_overlaps(
        get_active_tag_answers(tables.customer_survey, tables.recipe_tags)
    )
