"""Itemset matching and frequent itemset mining over baskets.

A basket is a sorted array `items` without duplicates. Candidate itemsets are extended one item at
a time and pruned at each level, which avoids enumerating every subset of a large basket.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlework.operators.joins import lookup_join, spread
from ladlework.sources.scratch import materialize


def match_itemsets(
    baskets: DataFrame, target_itemsets: DataFrame, max_size: int
) -> DataFrame:
    """Return a row per basket and target `subset` it contains, keeping all columns but `items`.

    `target_itemsets` must also include every prefix of each itemset.
    """
    candidates, matches = _init_itemsets(baskets), []
    for _ in range(max_size):
        candidates = _prune_itemsets(_extend_itemsets(candidates), target_itemsets)
        matches.append(candidates.drop("items"))
    return functools.reduce(DataFrame.unionByName, matches)


def frequent_itemsets(basket_items: DataFrame, min_support_count: int) -> DataFrame:
    """Find every `subset` of two or more items that occurs in at least `min_support_count` baskets.

    The support count is returned in `baskets`. `basket_items` must contain distinct (`basket`,
    `item`) rows and is read twice.
    """
    candidates = _trim_remaining_items(
        _extend_itemsets(
            _init_itemsets(_drop_infrequent_items(basket_items, min_support_count))
        )
    )
    frequent_by_level = []
    while True:
        extended = _extend_itemsets(candidates)
        support_counts = extended.groupBy("subset").agg(
            F.sum("copies").alias("baskets")
        )
        frequent_by_level.append(
            materialize(support_counts.filter(F.col("baskets") >= min_support_count))
        )
        if frequent_by_level[-1].isEmpty():
            return functools.reduce(DataFrame.unionByName, frequent_by_level)
        # Merge candidates with the same subset and remaining items so they are extended only once.
        candidates = materialize(
            _merge_duplicates(
                _prune_itemsets(extended, frequent_by_level[-1]), "subset", "items"
            )
        )


def _drop_infrequent_items(
    basket_items: DataFrame, min_support_count: int
) -> DataFrame:
    """Drop infrequent items and return the distinct baskets, with their counts in `copies`."""
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support_count)
    )
    baskets = (
        lookup_join(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(
            F.sort_array(F.collect_list("item")).alias("items"),
            F.lit(1).alias("copies"),
        )
    )
    return spread(_merge_duplicates(baskets, "items"), "items")


def _merge_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.sum("copies").alias("copies"))


def _init_itemsets(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn(
        "subset", F.array().cast(baskets.schema["items"].dataType)
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Explode the remaining `items`, appending each one to `subset` in its own row."""
    exploded = candidates.select("*", F.posexplode("items").alias("_position", "_item"))
    return exploded.withColumn("subset", F.array_append("subset", F.col("_item"))).drop(
        "_item"
    )


def _trim_remaining_items(extended: DataFrame) -> DataFrame:
    """Keep only the `items` that follow the one just appended."""
    remaining_items = F.slice("items", F.col("_position") + 2, F.size("items"))
    return extended.withColumn("items", remaining_items).drop("_position")


def _prune_itemsets(extended: DataFrame, allowed_itemsets: DataFrame) -> DataFrame:
    return _trim_remaining_items(
        lookup_join(extended, allowed_itemsets, ["subset"], "left_semi")
    )
