"""Item co-occurrence counts. Inputs are distinct, non-null (`basket`, `item`) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlework.operators.joins import skew_safe_join, expanding_join
from ladlework.operators.ranking import top_n_per_group
from ladlework.sources.scratch import materialize

_ITEMS_PER_TASK = 250


def pair_counts(basket_items: DataFrame, at_least: int = 1) -> DataFrame:
    """Count the `baskets` that contain both `item` and a different `other_item`.

    Each pair is counted once and returned in both directions. Matches are partially aggregated
    within each task, and large baskets are split across tasks. The cost is still quadratic in
    basket size, so this suits baskets drawn from a limited vocabulary; otherwise use
    `top_partners`. `basket_items` is scanned several times, so materialize it first.
    """
    other_items = basket_items.withColumnRenamed("item", "other_item")
    counts = (
        expanding_join(
            basket_items, other_items, ["basket"], rows_per_task=_ITEMS_PER_TASK
        )
        .filter(F.col("item") < F.col("other_item"))
        .groupBy("item", "other_item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= at_least)
    )
    reversed_pair = F.struct(
        F.col("other_item").alias("item"), F.col("item").alias("other_item")
    )
    return counts.select(
        F.inline(F.array(F.struct("item", "other_item"), reversed_pair)), "baskets"
    )


def top_partners(
    basket_items: DataFrame,
    n: int,
    at_least: int = 1,
    large_basket_threshold: int = 1000,
) -> DataFrame:
    """Return each item's top `n` co-occurring items by shared `baskets`, with a `rank`.

    Ties go to the lowest item. The result is exact, but avoids enumerating item pairs in large
    baskets, such as a crawler's basket containing every item. Items in exactly the same large
    baskets form an equivalence class, and only classes are paired, regardless of the number of
    large baskets. The cost therefore never exceeds that of pairing the items directly.
    """
    large_baskets = materialize(
        basket_items.groupBy("basket")
        .count()
        .filter(F.col("count") > large_basket_threshold)
    )
    if large_baskets.isEmpty():
        counts = pair_counts(basket_items, at_least)
    else:
        counts = _pair_counts_with_large_baskets(
            basket_items, large_baskets, n, at_least
        )
    return top_n_per_group(counts, ["item"], [F.desc("baskets"), "other_item"], n)


def _pair_counts_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, n: int, at_least: int
) -> DataFrame:
    """Return exact counts for a candidate set that includes every item's top `n` pairs."""
    large_basket_items, small_basket_items = (
        materialize(skew_safe_join(basket_items, large_baskets, ["basket"], how))
        for how in ("left_semi", "left_anti")
    )
    # The class id, `kind`, is a fixed-size, order-independent 128-bit hash of its large baskets.
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
        for half in ("high", "low")
    ]
    item_classes = materialize(
        large_basket_items.groupBy("item").agg(F.struct(*hash_halves).alias("kind"))
    )
    overlaps = materialize(_item_class_overlaps(large_basket_items, item_classes))
    candidates = (
        pair_counts(small_basket_items)
        .unionByName(
            _top_pairs_by_item_class(item_classes, overlaps, n).withColumn(
                "baskets", F.lit(0)
            )
        )
        .groupBy("item", "other_item")
        .agg(F.sum("baskets").alias("baskets"))
        .join(item_classes, "item", "left")
        .join(item_classes.toDF("other_item", "other_kind"), "other_item", "left")
    )
    return (
        skew_safe_join(candidates, overlaps, ["kind", "other_kind"], "left")
        .select(
            "item",
            "other_item",
            (F.col("baskets") + F.zeroifnull("shared")).alias("baskets"),
        )
        .filter(F.col("baskets") >= at_least)
    )


def _item_class_overlaps(
    large_basket_items: DataFrame, item_classes: DataFrame
) -> DataFrame:
    """Count the large baskets `shared` by classes `kind` and `other_kind`, including self-pairs."""
    basket_classes = materialize(
        large_basket_items.join(item_classes, "item")
        .select("basket", F.col("kind").alias("item"))
        .distinct()
    )
    self_pairs = basket_classes.groupBy("item").count().select("item", "item", "count")
    return (
        pair_counts(basket_classes)
        .union(self_pairs)
        .toDF("kind", "other_kind", "shared")
    )


def _top_pairs_by_item_class(
    item_classes: DataFrame, overlaps: DataFrame, n: int
) -> DataFrame:
    """Return each item's top pairs, considering only large baskets.

    Items in a class are interchangeable, so each class is represented by its lowest `n + 1` items.
    The extra item is needed because self-pairs are excluded.
    """
    representatives = top_n_per_group(
        item_classes.toDF("other_item", "other_kind"),
        ["other_kind"],
        ["other_item"],
        n + 1,
    )
    candidates = overlaps.join(representatives.drop("rank"), "other_kind")
    top_candidates = materialize(
        top_n_per_group(candidates, ["kind"], [F.desc("shared"), "other_item"], n + 1)
    )
    pairs = skew_safe_join(item_classes, top_candidates, ["kind"]).select(
        "item", "other_item"
    )
    return pairs.filter(F.col("item") != F.col("other_item"))
