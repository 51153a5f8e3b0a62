"""Collapse equivalent sets, which differ only in shingles that appear in no other set.

A typical case is templated pages that each have a unique id or timestamp. Such sets of equal size
have the same overlap with any other set, so one can represent them all, as with exact duplicates.
A large group's cost then depends on its few equivalence classes, whereas comparing its families
would be quadratic in its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlework.llm.jaccard.index import explode_shingles
from ladlework.llm.jaccard.members import explode_members, regroup_members, array_xor
from ladlework.llm.jaccard.shingles import JaccardSimilarity
from ladlework.operators.joins import skew_safe_join
from ladlework.sources.scratch import materialize

_EQUIVALENCE_KEY = ["size", "shared", "shared_hash"]


def find_equivalent_sets(
    families: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each `set_id` that is linked to an equivalent set.

    `stand_in` is the representative of its class, and `twin_copies` is the class's document count.
    """
    shared_count = F.col("shared")
    size = F.col("size")
    keyed_sets = materialize(
        explode_members(families)
        .join(_exclusive_shingle_stats(families), "set_id", "left")
        .withColumn("shared", size - F.zeroifnull("private"))
        .withColumn(
            "shared_hash", F.col("set_hash").bitwiseXOR(F.zeroifnull("private_hash"))
        )
        .filter(100 * shared_count >= similarity.percent * (2 * size - shared_count))
        .select("family", "set_id", "copies", *_EQUIVALENCE_KEY)
    )
    # Pick representatives from the same few families so that the other families become empty.
    representative = F.min(F.struct("family", "set_id"))["set_id"].alias("stand_in")
    equivalence_classes = materialize(
        keyed_sets.groupBy(*_EQUIVALENCE_KEY)
        .agg(
            representative,
            F.sum("copies").alias("twin_copies"),
            F.count("*").alias("sets"),
        )
        .filter(F.col("sets") > 1)
    )
    equivalent_sets = skew_safe_join(keyed_sets, equivalence_classes, _EQUIVALENCE_KEY)
    return materialize(equivalent_sets.select("set_id", "stand_in", "twin_copies"))


def collapse_equivalent_sets(
    families: DataFrame, equivalent_sets: DataFrame
) -> DataFrame:
    """Return the families with each equivalence class replaced by its representative."""
    remaining = (
        explode_members(families)
        .join(equivalent_sets, "set_id", "left")
        .filter(F.coalesce("stand_in", "set_id") == F.col("set_id"))
        .withColumn("copies", F.coalesce("twin_copies", "copies"))
    )
    return regroup_members(remaining, families)


def _exclusive_shingle_stats(families: DataFrame) -> DataFrame:
    """Return the count and XOR of the shingles unique to each `set_id`.

    A leader's shingle is counted for every member, and each added or removed shingle adjusts the
    count by one. When the final count is one, the XOR of the counted ids is the owning set's id.
    """
    shingles = explode_shingles(
        families, holders=F.size("set_ids"), set_id=array_xor("set_ids")
    )
    counts = shingles.filter("in_leader").select("shingle", "holders", "set_id")
    members = explode_members(families)
    for diff_col, delta in (("added", 1), ("removed", -1)):
        counts = counts.union(
            members.select(F.explode(diff_col), F.lit(delta), "set_id")
        )
    return (
        counts.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.bit_xor("set_id").alias("set_id"))
        .filter(F.col("holders") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("private"), F.bit_xor("shingle").alias("private_hash"))
    )
