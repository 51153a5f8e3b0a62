"""Helpers to explode families into one row per member and regroup members into families."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlework.llm.jaccard.index import family_id
from ladlework.sources.scratch import materialize


def explode_members(families: DataFrame) -> DataFrame:
    """Return one row per member, with its `size` and the XOR of its shingles as `set_hash`."""
    members = families.select(
        family_id(),
        F.size("leader").cast("bigint").alias("leader_size"),
        array_xor("leader").alias("leader_hash"),
        F.arrays_zip("set_ids", "copies", "added", "removed").alias("members"),
    )
    return (
        members.select(
            "family", "leader_size", "leader_hash", F.inline_outer("members")
        )
        .withColumnRenamed("set_ids", "set_id")
        .withColumn("size", F.col("leader_size") + F.size("added") - F.size("removed"))
        .withColumn(
            "set_hash",
            F.col("leader_hash").bitwiseXOR(array_xor(F.concat("added", "removed"))),
        )
    )


def regroup_members(
    members: DataFrame, families: DataFrame, *split_by: str
) -> DataFrame:
    """Regroup members under their original leaders, with a separate family per `split_by` value."""
    member = F.struct(F.col("set_id").alias("set_ids"), "copies", "added", "removed")
    grouped = (
        members.groupBy("family", *split_by)
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .join(families.select(family_id(), "leader"), "family")
    )
    columns = [
        name if name == "leader" else f"members.{name}" for name in families.columns
    ]
    return materialize(grouped.select(*columns, *split_by))


def array_xor(array_col: Column | str) -> Column:
    """Return the bitwise XOR of an array's elements."""
    return F.aggregate(
        array_col, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
