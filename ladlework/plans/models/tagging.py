"""Predict recipe tags from ingredient words."""

import functools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.numbers import from_billionths, to_billionths
from ladlework.functions.text import normalize_labels
from ladlework.operators.joins import skew_safe_join, lookup_join
from ladlework.operators.ranking import top_n_per_group
from ladlework.plans.menu.catalog import get_recipe_labels
from ladlework.plans.models.training import Metrics, report_metrics
from ladlework.session import get_shuffle_partition_count
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

NUM_FOLDS = 5
# Smoothing pseudo-count: treat each word as if it also appeared in this many average recipes.
_DAMPING = 10
# One block of recipes is scored against one band of tags within a task.
_RECIPES_PER_BLOCK = 20_000
_TAGS_PER_BAND = 64
_FIRST_BANDS, _WIDENING = 2, 8


def suggest_tags(recipes: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` most likely tags for each recipe with at least one ingredient.

    A tag's score is its share of tagged recipes, plus the amount by which each of the recipe's
    ingredient words raises that share. Scores are computed out of fold, so a recipe's own tags
    never leak into its suggestions.

    The most frequent tags are scored first, along with an upper bound for the remaining tags.
    Recipes whose upper bound ranks in the top `n` are rescored against more tags, so the result
    is exact.
    """
    words = F.split(F.lower(F.array_join("ingredients", " ")), r"\s+")
    catalog = materialize(
        recipes.withColumn("ingredients", normalize_labels("ingredients")).select(
            "recipe_id",
            F.pmod(F.hash("recipe_id"), F.lit(NUM_FOLDS)).alias("fold"),
            F.when(F.size("ingredients") > 0, F.array_distinct(words)).alias("words"),
            normalize_labels("tag_list").alias("tags"),
        )
    )
    shares, effects = _train(catalog)

    pending = catalog.filter(F.col("words").isNotNull()).drop("tags")
    resolved_dfs, num_bands = [], _FIRST_BANDS
    while True:
        ranked = materialize(_get_top_tags(pending, shares, effects, num_bands, n))
        unresolved = ranked.filter(F.col("tag").isNull()).select(
            F.col("recipe_id").alias("doubted")
        )
        if unresolved.isEmpty():
            return functools.reduce(DataFrame.union, resolved_dfs, ranked)
        join_condition = F.col("recipe_id").eqNullSafe(F.col("doubted"))
        resolved_dfs.append(ranked.join(unresolved, join_condition, "left_anti"))
        pending = materialize(pending.join(unresolved, join_condition, "left_semi"))
        num_bands *= _WIDENING


def evaluate_tag_suggestions(
    suggestions: DataFrame, recipes: DataFrame, n: int = 3
) -> Metrics:
    """Count correct suggestions for the model and for a baseline of the `n` most frequent tags."""
    actual_tags = get_recipe_labels(recipes, "tag_list", "tag")
    top_tags = (
        actual_tags.groupBy("tag").count().orderBy(F.desc("count"), "tag").limit(n)
    )
    scored_ids = suggestions.select("recipe_id").distinct()
    baseline_hits = actual_tags.join(top_tags, "tag", "left_semi").join(
        scored_ids, "recipe_id"
    )
    return {
        "hits": suggestions.join(actual_tags, ["recipe_id", "tag"]).count(),
        "baseline_hits": baseline_hits.count(),
    }


def recipe_tag_suggestions(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Suggest three tags per recipe from its ingredients, so untagged ones can be recommended."""
    recipes = Tables(spark, data_dir).recipe
    suggestions = materialize(suggest_tags(recipes))
    metrics = evaluate_tag_suggestions(suggestions, recipes)
    report_metrics(spark, "recipe_tag_suggestions", metrics, metrics_dir)
    return suggestions


def _train(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the out-of-fold `share` of each tag and each word's `effect` on it, if positive."""
    tagged = catalog.filter(F.size("tags") > 0)
    words_df = _explode_column(tagged, "words", "word")
    shares = materialize(
        _count_in_other_folds(
            _explode_column(tagged, "tags", "tag"), ["tag"], "with_tag"
        )
        .join(_count_in_other_folds(tagged, [], "recipes"), "fold")
        .select("fold", "tag", (F.col("with_tag") / F.col("recipes")).alias("share"))
    )
    effect = (F.col("with_both") - F.col("with_word") * F.col("share")) / (
        F.col("with_word") + _DAMPING
    )
    effects = materialize(
        _count_in_other_folds(
            _explode_column(words_df, "tags", "tag"), ["word", "tag"], "with_both"
        )
        .join(_count_in_other_folds(words_df, ["word"], "with_word"), ["fold", "word"])
        .join(shares, ["fold", "tag"])
        .filter(effect > 0)
        .select("fold", "word", "tag", to_billionths(effect).alias("effect"))
    )
    return shares, effects


def _get_top_tags(
    recipes: DataFrame, shares: DataFrame, effects: DataFrame, num_bands: int, n: int
) -> DataFrame:
    """Return each recipe's top `n` among the most frequent tags that fit in `num_bands` bands.

    The last slot holds a null sentinel tag as an upper bound for all remaining tags. It takes their
    maximum share and each word's maximum effect on them, and wins ties, so none can outrank it.
    """
    last_slot = num_bands * _TAGS_PER_BAND - 1
    slot = F.coalesce("slot", F.lit(last_slot))
    band = F.floor(slot / _TAGS_PER_BAND).alias("band")
    tag_slots = materialize(
        top_n_per_group(shares, ["fold"], [F.desc("share"), "tag"], last_slot + 1)
        .withColumn("slot", F.col("rank") - 1)
        .select(
            "fold", "slot", F.when(slot < last_slot, F.col("tag")).alias("tag"), "share"
        )
    )
    max_effects = [
        F.max(F.when(F.col("at") == i, F.col("effect"))) for i in range(_TAGS_PER_BAND)
    ]
    word_bands = (
        skew_safe_join(effects, tag_slots, ["fold", "tag"], "left")
        .withColumn("at", slot % _TAGS_PER_BAND)
        .groupBy("fold", "word", band)
        .agg(F.array(*max_effects).alias("effects"))
    )
    tag_bands = tag_slots.groupBy("fold", band).agg(
        F.sort_array(F.collect_list(F.struct("slot", "tag", "share"))).alias("tags")
    )

    def score_tag(entry: Column, index: Column) -> Column:
        score = entry["share"] + from_billionths(
            F.coalesce(F.get("effects", index), F.lit(0))
        )
        return F.struct((-score).alias("negated"), entry["tag"].alias("tag"))

    top_tags_per_band = (
        lookup_join(
            _sum_word_effects(recipes, word_bands, num_bands),
            tag_bands,
            ["fold", "band"],
        )
        .select(
            "recipe_id",
            F.inline(F.slice(F.sort_array(F.transform("tags", score_tag)), 1, n)),
        )
        .withColumn("score", -F.col("negated"))
    )
    order_by = [F.desc("score"), F.asc_nulls_first("tag")]
    ranked = top_n_per_group(top_tags_per_band, ["recipe_id"], order_by, n, "tag_rank")
    return ranked.select("recipe_id", "tag_rank", "tag", "score")


def _sum_word_effects(
    recipes: DataFrame, word_bands: DataFrame, num_bands: int
) -> DataFrame:
    """Sum each recipe's word `effects` for the first `band` and any other band its words affect.

    A word's effects are shuffled once per block of recipes rather than once per recipe. They are
    summed within the block's task, so the exploded (recipe, word, tag) rows are never shuffled.
    """
    num_blocks = math.ceil(recipes.count() / (NUM_FOLDS * _RECIPES_PER_BLOCK)) or 1
    num_partitions = max(
        get_shuffle_partition_count(recipes.sparkSession), num_blocks * num_bands
    )
    # A null word never matches in the join, so every recipe gets band 0 (the most frequent tags).
    words = F.array_append("words", F.lit(None).cast("string"))
    effect_sums = [F.sum(F.get("effects", i)) for i in range(_TAGS_PER_BAND)]
    return (
        recipes.withColumn("block", F.pmod(F.xxhash64("recipe_id"), F.lit(num_blocks)))
        .repartition(num_partitions, "fold", "block")
        .withColumn("word", F.explode(words))
        .groupBy("fold", "block", "word")
        .agg(F.collect_list(F.struct("recipe_id")).alias("recipes"))
        # Force a sort-merge join: sparse bands compress so well that Spark would broadcast them.
        .join(word_bands.hint("merge"), ["fold", "word"], "left")
        .withColumn("band", F.zeroifnull("band"))
        .repartition(num_partitions, "fold", "block", "band")
        .select("fold", "block", "band", "effects", F.inline("recipes"))
        .groupBy("fold", "block", "band", "recipe_id")
        .agg(F.array(*effect_sums).alias("effects"))
    )


def _count_in_other_folds(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Compute out-of-fold counts by counting once per fold and summing over the other folds."""
    return (
        df.groupBy("fold", *keys)
        .count()
        .withColumn("fold", F.explode(_other_folds()))
        .groupBy("fold", *keys)
        .agg(F.sum("count").alias(output_col))
    )


def _other_folds() -> Column:
    return F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("fold"))


def _explode_column(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return df.withColumn(output_col, F.explode(input_col)).drop(input_col)
