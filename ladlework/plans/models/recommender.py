"""Recipe recommendations based on the view history of users with the same interests."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.functions.text import normalize_labels
from ladlework.operators.joins import skew_safe_join, lookup_join, spread
from ladlework.operators.ranking import first_per_group, top_n_per_group
from ladlework.operators.sequence import with_row_index
from ladlework.plans.activity.events import (
    filter_recipe_events,
    filter_timestamped_user_events,
)
from ladlework.plans.models.training import TRAINING_CUTOFF, is_before, report_metrics
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

NUM_RECOMMENDATIONS = 10

# Smoothing pseudo-count: views added to each interest group, distributed by global popularity.
_DAMPING = 200
_RANKS_PER_TASK = 10_000
_USER_RECIPE_KEY = ["user_id", "recipe_id"]


def get_user_views(
    activity: DataFrame, recipes: DataFrame, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each user's viewed catalog recipes, flagged `in_history` and `seen_later` by cutoff."""
    views = (
        filter_recipe_events(filter_timestamped_user_events(activity))
        .groupBy(*_USER_RECIPE_KEY)
        .agg(
            F.bool_or(is_before(cutoff)).alias("in_history"),
            F.bool_or(~is_before(cutoff)).alias("seen_later"),
        )
    )
    return skew_safe_join(
        materialize(views), recipes.select("recipe_id"), ["recipe_id"]
    )


def get_most_popular_unseen(
    history: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top `n` unseen recipes by viewer count, with global `popularity_rank`."""
    viewer_counts = history.groupBy("recipe_id").count()
    ranking = with_row_index(viewer_counts, [F.desc("count"), "recipe_id"], "place")
    users = history.groupBy("user_id").agg(
        F.lit(0).alias("first"), F.count("*").alias("seen")
    )
    unseen = _get_top_unseen(users, ranking, history, n)
    return unseen.select(
        *_USER_RECIPE_KEY, (F.col("place") + 1).alias("popularity_rank")
    )


def infer_main_interests(history: DataFrame, recipes: DataFrame) -> DataFrame:
    """Infer each user's `interest`: the tag furthest above its expected count in their full history."""
    recipe_tags = recipes.select(
        "recipe_id", normalize_labels("tag_list").alias("tags")
    )
    user_tag_counts = materialize(
        skew_safe_join(history, recipe_tags, ["recipe_id"])
        .select("user_id", F.explode("tags").alias("interest"))
        .groupBy("user_id", "interest")
        .count()
    )
    global_total = user_tag_counts.agg(F.sum("count")).scalar()
    tag_totals = user_tag_counts.groupBy("interest").agg(F.sum("count").alias("usual"))
    user_total = F.sum("count").over(Window.partitionBy("user_id"))
    excess = (F.col("count") - user_total * (F.col("usual") / global_total)).alias(
        "excess"
    )
    scored = lookup_join(user_tag_counts, tag_totals, ["interest"]).select(
        "user_id", "interest", excess
    )
    return first_per_group(scored, ["user_id"], [F.desc("excess"), "interest"]).drop(
        "excess"
    )


def score_recipes_by_interest(
    history: DataFrame, recipes: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top `n` unseen recipes by `score`, among those their interest group viewed.

    A recipe's score is its share of views among users with the same main interest, smoothed
    towards its global share of views.
    """
    interests = materialize(infer_main_interests(history, recipes))
    interest_views = materialize(
        skew_safe_join(history, interests, ["user_id"])
        .groupBy("interest", "recipe_id")
        .count()
    )
    global_shares = history.groupBy("recipe_id").agg(
        (F.count("*") / history.count()).alias("overall")
    )
    interest_totals = interest_views.groupBy("interest").agg(
        F.sum("count").alias("views")
    )
    score = (F.col("count") + _DAMPING * F.col("overall")) / (F.col("views") + _DAMPING)
    scored = lookup_join(
        interest_views.join(global_shares, "recipe_id"), interest_totals, ["interest"]
    ).select(F.col("interest").alias("list"), "recipe_id", score.alias("score"))
    ranking = with_row_index(scored, ["list", F.desc("score"), "recipe_id"], "place")
    start_ranks = ranking.groupBy(F.col("list").alias("interest")).agg(
        F.min("place").alias("first")
    )
    seen_counts = history.groupBy("user_id").agg(F.count("*").alias("seen"))
    users = lookup_join(interests, start_ranks, ["interest"]).join(
        seen_counts, "user_id"
    )
    unseen = _get_top_unseen(users, ranking, history, n)
    return unseen.filter(F.col("list") == F.col("interest")).select(
        *_USER_RECIPE_KEY, "score"
    )


def recommend(
    history: DataFrame,
    recipes: DataFrame,
    popular: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each user's top `n` unseen recipes by score, padded from `get_most_popular_unseen`."""
    candidates = (
        score_recipes_by_interest(history, recipes, n)
        .unionByName(popular, allowMissingColumns=True)
        .groupBy(*_USER_RECIPE_KEY)
        .agg(
            F.zeroifnull(F.max("score")).alias("score"),
            F.max("popularity_rank").alias("tiebreak"),
        )
    )
    order_by = [F.desc("score"), F.asc_nulls_last("tiebreak"), "recipe_id"]
    ranked = top_n_per_group(candidates, ["user_id"], order_by, n, "recipe_rank")
    return ranked.select("user_id", "recipe_rank", "recipe_id", "score")


def learned_recipe_recommendations(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Recommend ten unseen recipes to each user based on browsing history."""
    tables = Tables(spark, data_dir)
    views = materialize(get_user_views(tables.website_activity, tables.recipe))
    history, holdout = (
        views.filter(period).select(*_USER_RECIPE_KEY)
        for period in ("in_history", "seen_later")
    )
    popular = materialize(get_most_popular_unseen(history))
    recommendations = materialize(recommend(history, tables.recipe, popular))
    metrics = {
        "hits": recommendations.join(holdout, _USER_RECIPE_KEY).count(),
        "baseline_hits": popular.join(holdout, _USER_RECIPE_KEY).count(),
    }
    report_metrics(spark, "learned_recipe_recommendations", metrics, metrics_dir)
    return recommendations


def _get_top_unseen(
    users: DataFrame, ranking: DataFrame, history: DataFrame, n: int
) -> DataFrame:
    """Return each user's top `n` unseen rows of `ranking`, starting at the rank in `first`.

    A user who has seen s recipes needs at most s + n ranks checked, so the cost scales with the
    history size rather than with users times recipes.
    """
    chunk_start = F.col("start")
    last_rank = F.col("first") + F.col("seen") + n - 1
    chunk_ranks = F.sequence(
        chunk_start, F.least(chunk_start + _RANKS_PER_TASK - 1, last_rank)
    )
    candidate_ranks = (
        users.withColumn(
            "start", F.explode(F.sequence("first", last_rank, F.lit(_RANKS_PER_TASK)))
        )
        .transform(spread, "user_id", "start")
        .withColumn("place", F.explode(chunk_ranks))
    )
    unseen = skew_safe_join(candidate_ranks, ranking, ["place"]).join(
        history, _USER_RECIPE_KEY, "left_anti"
    )
    return top_n_per_group(unseen, ["user_id"], ["place"], n)
