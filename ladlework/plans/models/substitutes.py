"""Ingredient substitution models trained on the recipe catalog or on historical swaps.

Both models rank an ingredient's substitutes by their frequency in a specific `context`, smoothed
towards their overall frequency for its base `food` (the last word of the ingredient name). Neither
model cross joins the vocabulary with itself or applies a minimum ingredient frequency.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName
from ladlework.functions.numbers import exact_sum
from ladlework.functions.text import remove_quotes
from ladlework.operators.joins import skew_safe_join, lookup_join
from ladlework.operators.ranking import first_per_group, top_n_per_group
from ladlework.plans.models.training import (
    TRAINING_CUTOFF,
    Metrics,
    is_before,
    report_metrics,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

NUM_SUBSTITUTES = 5

# Smoothing pseudo-counts: uses added to each context, following the base food's distribution.
_COOCCURRENCE_DAMPING = 200
_SWAP_DAMPING = 5
# Minimum share of a context's recipes that an ingredient must appear in to count as a staple.
_MIN_STAPLE_SHARE = 0.2
# Mutually exclusive pairs must co-occur at least this many standard deviations less than expected.
_MIN_SIGNIFICANCE = 4


def find_substitutes(recipes: DataFrame, n: int = NUM_SUBSTITUTES) -> DataFrame:
    """Find up to `n` substitutes per ingredient based on their use in similar recipes.

    An ingredient's context is the food whose co-occurrence count with it most exceeds the expected
    count. Variants of the same base food are scored by their share of that food's uses in the
    context. A different food qualifies only if it is a mutually exclusive staple of the context,
    and is scored by its share of the context's recipes that lack the ingredient.
    """
    usage_counts = _count_ingredient_uses(recipes)
    cooccurrences = materialize(
        _get_ingredient_lists(recipes)
        .withColumn(
            "context", F.explode(F.array_distinct(F.transform("items", _base_food)))
        )
        .select("context", F.explode_outer("items").alias("substitute"))
        .groupBy(_base_food("substitute").alias("food"), "context", "substitute")
        .count()
        .filter(F.col("food") != F.col("context"))
    )
    context_sizes = usage_counts.groupBy(F.col("food").alias("context")).agg(
        F.sum("count").alias("dishes")
    )
    cooccurrences_with_sizes = lookup_join(cooccurrences, context_sizes, ["context"])
    pair_stats = cooccurrences_with_sizes.join(
        usage_counts.select("substitute", F.col("count").alias("uses")), "substitute"
    )
    excess = F.col("count") - F.col("uses") * (F.col("dishes") / recipes.count())
    best_contexts = materialize(
        first_per_group(pair_stats, ["substitute"], [excess.desc(), "context"])
    )
    targets = usage_counts.join(
        best_contexts.select("substitute", "context"), "substitute", "left"
    )
    variants = _score_candidates(
        targets, _shares(usage_counts), cooccurrences, _COOCCURRENCE_DAMPING, n
    )
    return _rank_substitutes(
        variants.union(
            _find_mutually_exclusive_staples(best_contexts, cooccurrences_with_sizes)
        ),
        n,
    )


def learn_from_swaps(
    recipes: DataFrame, swaps: DataFrame, n: int = NUM_SUBSTITUTES
) -> DataFrame:
    """Find up to `n` substitutes per catalog ingredient based on customer swaps.

    Rarely swapped ingredients fall back to the swaps of their base food, and foods with no swaps to
    their most common catalog variants. `score` is the probability that the substitute is chosen.
    """
    usage_counts = _count_ingredient_uses(recipes)
    swap_counts = materialize(
        _count_catalog_swaps(swaps, usage_counts)
        .withColumn("food", _base_food("ingredient"))
        .withColumnRenamed("ingredient", "context")
    )
    counts_by_food = (
        _shares(usage_counts)
        .withColumnRenamed("share", "count")
        .unionByName(
            swap_counts.groupBy("food", "substitute").agg(F.sum("count").alias("count"))
        )
        .groupBy("food", "substitute")
        .agg(F.sum("count").alias("count"))
    )
    targets = usage_counts.withColumn("context", F.col("substitute"))
    return _rank_substitutes(
        _score_candidates(
            targets, _shares(materialize(counts_by_food)), swap_counts, _SWAP_DAMPING, n
        ),
        n,
    )


def evaluate_substitutes(
    recommendations: DataFrame,
    recipes: DataFrame,
    swaps: DataFrame,
    n: int = NUM_SUBSTITUTES,
) -> Metrics:
    """Count swaps matched by the model and by a baseline of each food's `n` most common variants."""
    usage_counts = _count_ingredient_uses(recipes)
    variants = top_n_per_group(
        usage_counts, ["food"], [F.desc("count"), "substitute"], n + 1
    )
    variants = variants.select("food", "substitute", F.col("count").alias("score"))
    ingredients = usage_counts.select("food", F.col("substitute").alias("ingredient"))
    baseline = _rank_substitutes(lookup_join(ingredients, variants, ["food"]), n)
    swap_counts = materialize(_count_catalog_swaps(swaps, usage_counts))
    join_keys = ["ingredient", "substitute"]
    swaps_by_metric = {
        "swaps": swap_counts,
        "hits": swap_counts.join(recommendations, join_keys),
        "baseline_hits": swap_counts.join(baseline, join_keys),
    }
    return {
        name: df.agg(F.sum("count")).first()[0] or 0
        for name, df in swaps_by_metric.items()
    }


def ingredient_substitutes(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Learn substitutes for out-of-stock ingredients from the recipe catalog.

    If a swaps table exists, it is used for evaluation only, never for training.
    """
    tables = Tables(spark, data_dir)
    recommendations = materialize(find_substitutes(tables.recipe))
    if tables.holds("ingredient_swaps"):
        metrics = evaluate_substitutes(
            recommendations, tables.recipe, tables.ingredient_swaps
        )
        report_metrics(spark, "ingredient_substitutes", metrics, metrics_dir)
    return recommendations


def swap_substitutes(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Learn substitutes from customer swaps before the cutoff and evaluate on later swaps."""
    tables = Tables(spark, data_dir)
    swaps = tables.ingredient_swaps
    before_cutoff = is_before(TRAINING_CUTOFF, "swapped_at")
    recommendations = materialize(
        learn_from_swaps(tables.recipe, swaps.filter(before_cutoff))
    )
    metrics = evaluate_substitutes(
        recommendations, tables.recipe, swaps.filter(~before_cutoff)
    )
    report_metrics(spark, "swap_substitutes", metrics, metrics_dir)
    return recommendations


def _normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name, remove its quotes, and collapse and trim its whitespace."""
    return F.lower(F.trim(F.regexp_replace(remove_quotes(name), r"\s+", " ")))


def _base_food(ingredient: ColumnOrName) -> Column:
    return F.substring_index(ingredient, " ", -1)


def _get_ingredient_lists(recipes: DataFrame) -> DataFrame:
    names = F.filter(
        F.transform("ingredients", _normalize_name), lambda name: name != ""
    )
    return recipes.select(F.array_distinct(names).alias("items"))


def _count_ingredient_uses(recipes: DataFrame) -> DataFrame:
    """Count recipes per ingredient, returning the ingredient as `substitute` with its base `food`."""
    ingredients = _get_ingredient_lists(recipes).select(
        F.explode_outer("items").alias("substitute")
    )
    food = _base_food("substitute").alias("food")
    return materialize(ingredients.dropna().groupBy(food, "substitute").count())


def _shares(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("food").agg(exact_sum("count").alias("total"))
    share = (F.col("count") / F.col("total")).alias("share")
    return lookup_join(counts, totals, ["food"]).select("food", "substitute", share)


def _count_catalog_swaps(swaps: DataFrame, usage_counts: DataFrame) -> DataFrame:
    """Count swaps per (`ingredient`, `substitute`) pair of different catalog ingredients."""
    return (
        swaps.groupBy(
            *[
                _normalize_name(name).alias(name)
                for name in ("ingredient", "substitute")
            ]
        )
        .count()
        .filter(F.col("ingredient") != F.col("substitute"))
        .join(usage_counts.select("substitute"), "substitute")
        .join(
            usage_counts.select(F.col("substitute").alias("ingredient")), "ingredient"
        )
    )


def _find_mutually_exclusive_staples(
    best_contexts: DataFrame, cooccurrences: DataFrame
) -> DataFrame:
    """Find context staples whose co-occurrence with an ingredient is rare and significantly below chance.

    A shared context alone is not enough, since such foods are usually complements. Recipe length
    bounds the number of staples per context.
    """
    ingredient_share = F.col("own")
    staple_share = F.col("other")
    context_size = F.col("dishes")
    share = F.col("count") / context_size
    staples = cooccurrences.filter(share >= _MIN_STAPLE_SHARE).select(
        "context", "substitute", share.alias("other")
    )
    ingredients = best_contexts.select(
        F.col("substitute").alias("ingredient"),
        "food",
        "context",
        context_size,
        share.alias("own"),
    )
    pair_counts = cooccurrences.select("context", "substitute", "count").toDF(
        "food", "substitute", "together"
    )
    observed = F.zeroifnull("together")
    expected = context_size * ingredient_share * staple_share
    stddev = F.sqrt(expected * (1 - ingredient_share) * (1 - staple_share))
    return (
        lookup_join(ingredients, staples, ["context"])
        .filter(F.col("food") != _base_food("substitute"))
        .join(pair_counts, ["food", "substitute"], "left")
        .filter(10 * observed <= expected)
        .filter(expected - observed >= _MIN_SIGNIFICANCE * stddev)
        .select(
            "ingredient",
            "substitute",
            (staple_share / F.greatest(staple_share, 1 - ingredient_share)).alias(
                "score"
            ),
        )
    )


def _score_candidates(
    targets: DataFrame,
    priors: DataFrame,
    context_counts: DataFrame,
    damping: int,
    n: int,
) -> DataFrame:
    """Score the top substitutes per target ingredient by smoothing `context_counts` towards `priors`.

    Substitutes not observed in a context rank by prior share, so only each food's top priors need
    to be considered. Keeps `n + 1` candidates because self-matches are filtered out later.
    """
    group_keys = ["food", "context"]
    targets = materialize(
        targets.select(F.col("substitute").alias("ingredient"), *group_keys).fillna("")
    )
    priors = materialize(priors)
    top_priors = top_n_per_group(
        priors, ["food"], [F.desc("share"), "substitute"], n + 1
    ).drop("rank")
    contexts = targets.select(*group_keys).distinct()
    context_counts = context_counts.join(contexts, group_keys, "left_semi")
    score = (F.zeroifnull("count") + damping * F.col("share")) / (
        F.zeroifnull("total") + damping
    )
    scored = (
        context_counts.join(priors, ["food", "substitute"])
        .join(
            lookup_join(contexts, top_priors, ["food"]),
            [*group_keys, "substitute", "share"],
            "full",
        )
        .join(
            context_counts.groupBy(*group_keys).agg(F.sum("count").alias("total")),
            group_keys,
            "left",
        )
        .select(*group_keys, "substitute", score.alias("score"))
    )
    top_candidates = materialize(
        top_n_per_group(scored, group_keys, [F.desc("score"), "substitute"], n + 1)
    )
    return skew_safe_join(targets, top_candidates, group_keys).select(
        "ingredient", "substitute", "score"
    )


def _rank_substitutes(candidates: DataFrame, n: int) -> DataFrame:
    valid_candidates = candidates.filter(F.col("ingredient") != F.col("substitute"))
    ranked = top_n_per_group(
        valid_candidates,
        ["ingredient"],
        [F.desc("score"), "substitute"],
        n,
        "substitute_rank",
    )
    return ranked.select("ingredient", "substitute_rank", "substitute", "score")
