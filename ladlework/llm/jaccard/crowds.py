"""Cluster near-duplicates without comparing every pair of families.

A connected component only needs enough edges to span it, so when many families are similar, each is
first compared with a few hubs. Sets connected by the resulting edges form a cluster, within which
extra edges cannot change the components. Edges leaving a cluster are still searched exhaustively.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladlework.llm.jaccard.index import family_id
from ladlework.llm.jaccard.members import explode_members, regroup_members
from ladlework.operators.graph import with_component_labels
from ladlework.operators.joins import skew_safe_join
from ladlework.sources.scratch import materialize

# Up to this many similar families, direct comparison is faster than assigning a hub.
FEW_FAMILIES = 16

_HUBS_PER_FAMILY = 4


def find_hub_pairs(families: DataFrame) -> DataFrame:
    """Return candidate pairs of hub `a` and family `b`, at most `_HUBS_PER_FAMILY` per family.

    When many leaders share one of their lowest hashes, the largest of those families is their hub.
    """
    min_hashes = families.select(
        family_id(),
        F.size("set_ids").alias("members"),
        F.explode(F.slice("leader", 1, _HUBS_PER_FAMILY)).alias("mark"),
    )
    largest_family = F.max(F.struct("members", "family"))["family"]
    hubs = materialize(
        min_hashes.groupBy("mark")
        .agg(largest_family.alias("hub"), F.count("*").alias("families"))
        .filter(F.col("families") > FEW_FAMILIES)
    )
    pairs = (
        skew_safe_join(min_hashes, hubs, ["mark"])
        .select("hub", "family")
        .toDF("a", "b")
    )
    return materialize(pairs.filter(F.col("a") != F.col("b")).distinct())


def with_cluster_labels(families: DataFrame, edges: DataFrame) -> DataFrame:
    """Split each family into the members of its most common connected component and the rest.

    Components are computed from `edges` (`a`, `b`). The `crowd` column holds the component label
    for the first group and null for the rest.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = with_component_labels(nodes, edges).withColumnRenamed("node", "set_id")
    most_common_label = F.mode("label", deterministic=True).over(
        Window.partitionBy("family")
    )
    members = (
        explode_members(families)
        .join(labels, "set_id", "left")
        .withColumn(
            "crowd", F.when(F.col("label") == most_common_label, F.col("label"))
        )
    )
    return regroup_members(members, families, "crowd")
