"""Exact Jaccard set similarity join that uses prefix filtering to limit candidate pairs."""

import itertools
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlework.operators.joins import skew_safe_join, expanding_join
from ladlework.sources.scratch import materialize

_SETS_PER_TASK = 500
_SIGNATURE_SIZE = 3
_MAX_COMBINED_PREFIX_LENGTH = 13


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least `threshold`.

    `sets` has a unique `id` and `members`, a sorted, non-empty array without duplicates or nulls.
    It is read several times, so it should be materialized. The result has `id` and `other_id`
    (with `id` < `other_id`), the intersection size `shared`, and `similarity`.

    Identical sets are deduplicated into one `kind` for the search and expanded to pairs at the end.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    distinct_sets = materialize(
        sets.groupBy("members").agg(
            F.min("id").alias("kind"), F.count("*").alias("copies")
        )
    )
    self_matches = distinct_sets.filter(F.col("copies") > 1).select(
        "kind",
        F.col("kind").alias("other_kind"),
        F.size("members").alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    matches = materialize(
        _find_similar_distinct_sets(distinct_sets, threshold).unionByName(self_matches)
    )

    id_mapping = materialize(
        skew_safe_join(sets, distinct_sets, ["members"]).select("kind", "id")
    )
    pairs = expanding_join(
        skew_safe_join(id_mapping, matches, ["kind"]),
        id_mapping.toDF("other_kind", "other_id"),
        ["other_kind"],
        rows_per_task=_SETS_PER_TASK,
    )
    is_canonical_pair = (F.col("kind") != F.col("other_kind")) | (
        F.col("id") < F.col("other_id")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least("id", "other_id").alias("id"),
        F.greatest("id", "other_id").alias("other_id"),
        F.col("shared").cast("bigint"),
        "similarity",
    )


def _find_similar_distinct_sets(
    distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find similar pairs among deduplicated sets using prefix filtering.

    Members are sorted by ascending frequency. If at most `slack` of a set's members can be missing
    from a match, the first three shared members must lie in its prefix of length `slack + 3`. Each
    triple from that prefix is a signature, and only sets that share a signature are compared in
    full (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Triples stay selective even
    when each individual member is common.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    sorted_sets = materialize(_sort_members_by_frequency(distinct_sets))
    size = F.col("size")
    other_size = F.col("other_size")

    # Tiny sets may share fewer than three members, and large sets have too many combinations, so
    # both use single-member signatures. The smaller set of a pair determines the signature type.
    min_combined_size = (_SIGNATURE_SIZE - 1) * (numerator + denominator) // (
        2 * numerator
    ) + 1
    max_combined_size = (
        (_MAX_COMBINED_PREFIX_LENGTH - _SIGNATURE_SIZE)
        * numerator
        // max(denominator - numerator, 1)
    )
    min_match_size = size - F.floor(size * (denominator - numerator) / denominator)
    larger_signatures = _signatures(
        sorted_sets,
        slack=size - min_match_size,
        combined=(size >= min_combined_size) & (min_match_size <= max_combined_size),
        single=(min_match_size < min_combined_size) | (size > max_combined_size),
    ).filter(min_match_size < size)
    # Matching a set of equal or greater size requires more overlap, so the prefix can be shorter.
    smaller_signatures = _signatures(
        sorted_sets,
        slack=F.floor(size * (denominator - numerator) / (denominator + numerator)),
        combined=size.between(min_combined_size, max_combined_size),
        single=~size.between(min_combined_size, max_combined_size),
    ).toDF("other_kind", "other_size", "signature")

    candidates = (
        expanding_join(
            larger_signatures,
            materialize(smaller_signatures),
            ["signature"],
            rows_per_task=_SETS_PER_TASK,
        )
        .filter(F.struct(other_size, "other_kind") < F.struct(size, "kind"))
        .filter(other_size >= min_match_size)
        .select("kind", "other_kind")
        .distinct()
    )
    overlap = F.col("shared")
    union_size = size + other_size - overlap
    return (
        candidates.join(sorted_sets, "kind")
        .join(
            sorted_sets.toDF("other_kind", "other_members", "other_size"), "other_kind"
        )
        .withColumn("shared", F.size(F.array_intersect("members", "other_members")))
        .filter(overlap * denominator >= union_size * numerator)
        .select(
            "kind", "other_kind", overlap, (overlap / union_size).alias("similarity")
        )
    )


def _sort_members_by_frequency(distinct_sets: DataFrame) -> DataFrame:
    """Return (`kind`, `members`, `size`), sorting members by ascending frequency across sets."""
    members = distinct_sets.select("kind", F.explode("members").alias("member"))
    frequencies = materialize(members.groupBy("member").agg(F.count("*").alias("uses")))
    sorted_members = F.sort_array(F.collect_list(F.struct("uses", "member")))["member"]
    return (
        skew_safe_join(members, frequencies, ["member"])
        .groupBy("kind")
        .agg(sorted_members.alias("members"), F.count("*").alias("size"))
    )


def _signatures(
    sorted_sets: DataFrame, slack: Column, combined: Column, single: Column
) -> DataFrame:
    """Generate (`kind`, `size`, `signature`) rows from member triples, single members, or both."""
    members = F.col("members")
    # Sort by highest index so that the combinations within a prefix of any length come first.
    combos = itertools.combinations(range(_MAX_COMBINED_PREFIX_LENGTH), _SIGNATURE_SIZE)
    sorted_combos = sorted(combos, key=max)
    positions = F.expr(
        f"array({', '.join(f'array{combo}' for combo in sorted_combos)})"
    )
    prefix_length = F.least(slack + _SIGNATURE_SIZE, F.col("size"))
    num_combos = prefix_length * (prefix_length - 1) * (prefix_length - 2) / 6
    signature_members = [
        F.get(members, F.col("choice")[i]) for i in range(_SIGNATURE_SIZE)
    ]
    combined_signatures = (
        sorted_sets.filter(combined)
        .withColumn("choice", F.explode(F.slice(positions, 1, num_combos.cast("int"))))
        .select("kind", "size", F.xxhash64(*signature_members).alias("signature"))
    )
    single_signatures = (
        sorted_sets.filter(single)
        .withColumn("member", F.explode(F.slice(members, 1, (slack + 1).cast("int"))))
        .select("kind", "size", F.xxhash64("member").alias("signature"))
    )
    return combined_signatures.unionByName(single_signatures)
