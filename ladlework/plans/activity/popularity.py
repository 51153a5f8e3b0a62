"""Recipe popularity metrics: co-views, daily trends and navigation PageRank."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.operators.cooccurrence import top_partners
from ladlework.operators.graph import page_rank
from ladlework.operators.ranking import top_n_per_group
from ladlework.plans.activity.events import (
    event_day,
    filter_recipe_events,
    get_distinct_recipe_views,
    filter_timestamped_session_events,
)
from ladlework.plans.activity.journeys import with_previous_step
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def get_top_coviewed_recipes(
    activity: DataFrame, n: int = 5, min_sessions: int = 2
) -> DataFrame:
    """Return each recipe's top `n` co-viewed recipes by session count, with no session size cap."""
    views = materialize(
        get_distinct_recipe_views(activity, "session_id").toDF("basket", "item")
    )
    return top_partners(views, n, at_least=min_sessions).select(
        F.col("item").alias("recipe_id"),
        F.col("rank").alias("coview_rank"),
        F.col("other_item").alias("other_recipe_id"),
        F.col("baskets").alias("session_count"),
    )


def get_daily_trending_recipes(
    activity: DataFrame, n: int = 10, lookback_days: int = 7
) -> DataFrame:
    """Return each day's top `n` recipes by session count relative to their trailing daily mean.

    Add-one smoothing on the mean keeps the score finite for a recipe with no prior views.
    """
    daily_counts = (
        filter_recipe_events(filter_timestamped_session_events(activity))
        .groupBy(event_day(), "recipe_id")
        .agg(F.count_distinct("session_id").alias("session_count"))
    )
    lookback_window = (
        Window.partitionBy("recipe_id")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-lookback_days, -1)
    )
    scored = daily_counts.withColumn(
        "prior_count", F.zeroifnull(F.sum("session_count").over(lookback_window))
    ).withColumn(
        "trend_score",
        lookback_days * F.col("session_count") / (F.col("prior_count") + lookback_days),
    )
    ranked = top_n_per_group(
        scored, ["event_day"], [F.desc("trend_score"), "recipe_id"], n, "trend_rank"
    )
    return ranked.select(
        "event_day",
        "trend_rank",
        "recipe_id",
        "session_count",
        "prior_count",
        "trend_score",
    )


def compute_recipe_pagerank(activity: DataFrame) -> DataFrame:
    """Compute PageRank for viewed recipes, using consecutive views in a session as edges."""
    transitions = materialize(
        with_previous_step(filter_recipe_events(activity), "recipe_id")
        .filter(~F.col("recipe_id").eqNullSafe(F.col("previous.recipe_id")))
        .groupBy(
            F.col("previous.recipe_id").alias("source"),
            F.col("recipe_id").alias("target"),
        )
        .agg(F.count("*").alias("weight")),
        dense=True,
    )
    nodes = transitions.select(F.col("target").alias("node"))
    edges = transitions.filter(F.col("source").isNotNull())
    return page_rank(nodes, edges).withColumnRenamed("node", "recipe_id")


def recipe_coviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, for each recipe, the five recipes most often viewed in the same session."""
    return get_top_coviewed_recipes(Tables(spark, data_dir).website_activity)


def trending_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top ten recipes by session growth relative to the previous week."""
    return get_daily_trending_recipes(Tables(spark, data_dir).website_activity)


def recipe_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recipes by their PageRank in the recipe-to-recipe navigation graph."""
    return compute_recipe_pagerank(Tables(spark, data_dir).website_activity)
