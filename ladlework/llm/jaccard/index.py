"""An inverted index over each family's rarest shingles, used to generate candidate pairs.

Shingles are globally ordered, rarest first. Linked sets have a first common shingle, and their
entire overlap must lie at or after its position in each set. For this positional filter, a posting
stores its `reach`: the maximum number of shingles any family member has from that position on.
"""

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladlework.llm.jaccard.shingles import JaccardSimilarity
from ladlework.operators.joins import skew_safe_join, spread
from ladlework.sources.scratch import materialize

TILE_ENTRIES = 512

_PAIRS_PER_BATCH = 2**18


class Posting(NamedTuple):
    """A family's entry in a shingle's posting list. `size` is the size of its smallest member."""

    size: int
    reach: int
    family: int
    tile: int


def family_id() -> Column:
    """Return the family id, which is the set id of its first member."""
    return F.col("set_ids")[0].alias("family")


def explode_shingles(families: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return one row per family and `shingle` of any member, with an `in_leader` flag."""
    with_shingles = families.withColumns(
        {**extra_cols, "own": F.size("leader"), "shingles": _family_shingles()}
    )
    exploded = with_shingles.select(
        *extra_cols, "own", F.posexplode_outer("shingles").alias("at", "shingle")
    )
    return exploded.select(
        *extra_cols, "shingle", (F.col("at") < F.col("own")).alias("in_leader")
    )


def count_exclusive_shingles(held: DataFrame, id_col: str) -> DataFrame:
    """Count the shingles unique to each id, given distinct (`id_col`, `shingle`) rows."""
    return (
        held.groupBy("shingle")
        .agg(F.min(id_col).alias(id_col), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy(id_col)
        .agg(F.count("*").alias("unshared"))
    )


def split_families(
    families: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Split families into those with enough shared shingles to link to another, and the rest.

    Most fall in the second group and need no indexing, as their members only match each other.
    """
    shared_count = F.col("vocabulary") - F.zeroifnull("unshared")
    shingles = explode_shingles(families, family=family_id())
    candidate_ids = materialize(
        _size_bounds(families)
        .join(count_exclusive_shingles(shingles, "family"), "family", "left")
        .filter(shared_count * 100 >= F.col("size") * similarity.percent)
        .select("family")
    )
    with_ids = families.select("*", family_id())
    candidates, isolated = (
        skew_safe_join(with_ids, candidate_ids, ["family"], how)
        for how in ("semi", "anti")
    )
    return materialize(candidates.drop("family")), isolated.drop("family")


def candidate_pairs(families: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return distinct candidate pairs of family ids (`a`, `b`), a superset of the linked pairs.

    Pairs within the same cluster (`crowd`, null if unclustered) may be omitted. Long posting lists
    are split into tiles, and each pair of tiles is searched by its own task. A list's largest
    cluster gets dedicated tiles, which are compared only with tiles outside that cluster.
    """
    postings = materialize(_build_postings(families, similarity))
    in_largest_cluster = F.col("crowd") == F.col("largest_crowd")
    regular_tiles = F.col("open_tiles")
    cluster_tiles = F.col("crowd_tiles")
    family_hash = F.xxhash64("family")
    tile = F.when(
        in_largest_cluster, regular_tiles + F.pmod(family_hash, cluster_tiles)
    )
    tiles_to_compare = F.when(in_largest_cluster, regular_tiles).otherwise(
        regular_tiles + cluster_tiles
    )
    tiled = (
        skew_safe_join(postings, materialize(_tile_counts(postings)), ["shingle"])
        .withColumn("tile", tile.otherwise(F.pmod(family_hash, regular_tiles)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles_to_compare - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
    )
    return (
        spread(tiled, "shingle", "low", "high")
        .groupBy("shingle", "low", "high")
        .agg(F.collect_list(F.array(*Posting._fields)).alias("entries"))
        .select((F.col("low") == F.col("high")).alias("one_tile"), "entries")
        .mapInArrow(
            functools.partial(_search_posting_lists, similarity), "a bigint, b bigint"
        )
        .distinct()
    )


def search_posting_list(
    postings: Iterable[Posting], similarity: JaccardSimilarity
) -> Iterator[tuple[Posting, Posting]]:
    """Yield the pairs in a posting list that pass the size and positional filters.

    Postings are grouped into blocks by set size, ordered by position within each block, and probed
    in ascending size order, so the required overlap never decreases. A posting with too little
    reach is therefore pruned permanently along with the rest of its block, and a probe with too
    little reach skips all remaining blocks.
    """
    blocks: dict[int, list[Posting]] = {}
    for probe in sorted(postings, key=lambda posting: (posting.size, -posting.reach)):
        min_overlap = -(-similarity.percent * probe.size // 100)
        exhausted_sizes = []
        for size, block in blocks.items():
            required_overlap = max(
                min_overlap, similarity.needed_overlap(size, probe.size)
            )
            if probe.reach < required_overlap:
                break
            while block and block[-1].reach < required_overlap:
                block.pop()
            yield from ((posting, probe) for posting in block)
            if not block:
                exhausted_sizes.append(size)
        for size in exhausted_sizes:
            del blocks[size]
        blocks.setdefault(probe.size, []).append(probe)


def _family_shingles() -> Column:
    """Return all shingles in a family, starting with the leader's."""
    return F.concat("leader", F.array_distinct(F.flatten("added")))


def _size_bounds(families: DataFrame, *extra_cols: str) -> DataFrame:
    leader_size = F.size("leader").cast("bigint")
    sizes = F.zip_with(
        "added",
        "removed",
        lambda added, removed: leader_size + F.size(added) - F.size(removed),
    )
    return families.select(
        family_id(),
        F.array_min(sizes).alias("size"),
        F.array_max(sizes).alias("largest"),
        F.array_max(F.transform("added", lambda added: F.size(added))).alias(
            "most_added"
        ),
        F.size(_family_shingles()).alias("vocabulary"),
        *extra_cols,
    )


def _build_postings(families: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build a posting for each shingle that could be the first a family shares with another."""
    shingles = explode_shingles(families, family=family_id())
    # Shingles unique to one family sort first and cannot contribute to an overlap.
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    suffix_window = (
        Window.partitionBy("family")
        .orderBy(F.desc("count"), F.desc("shingle"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    leader_count = F.count_if("in_leader").over(suffix_window)
    added_count = F.least(
        F.count_if(~F.col("in_leader")).over(suffix_window), "most_added"
    )
    reach = F.least(leader_count + added_count, "largest").alias("reach")
    return (
        skew_safe_join(shingles, shared_shingles, ["shingle"])
        .join(_size_bounds(families, "crowd"), "family")
        .select("shingle", "family", "crowd", "size", reach)
        .filter(F.col("reach") * 100 >= F.col("size") * similarity.percent)
    )


def _tile_counts(postings: DataFrame) -> DataFrame:
    """Count the tiles for `largest_crowd` and for the rest of each list that can yield pairs."""
    largest_cluster = F.max(
        F.when(F.col("crowd").isNotNull(), F.struct("count", "crowd"))
    )
    length = F.col("length")
    cluster_size = F.zeroifnull("largest.count")
    return (
        postings.groupBy("shingle", "crowd")
        .count()
        .groupBy("shingle")
        .agg(F.sum("count").alias("length"), largest_cluster.alias("largest"))
        .filter((length > 1) & (length > cluster_size))
        .select(
            "shingle",
            F.col("largest.crowd").alias("largest_crowd"),
            F.ceil(cluster_size / TILE_ENTRIES).alias("crowd_tiles"),
            F.ceil((length - cluster_size) / TILE_ENTRIES).alias("open_tiles"),
        )
    )


def _search_posting_lists(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a task's posting lists. Most pairs recur, so deduplicate them before the shuffle."""
    pairs: set[tuple[int, int]] = set()

    def flush_pairs() -> pa.RecordBatch:
        ordered_pairs = np.sort(np.array(list(pairs), np.int64).reshape(-1, 2))
        pairs.clear()
        return pa.record_batch(list(ordered_pairs.T), ["a", "b"])

    for batch in batches:
        for same_tile, postings in zip(
            batch["one_tile"].to_pylist(), batch["entries"].to_pylist()
        ):
            candidates = search_posting_list(map(Posting._make, postings), similarity)
            pairs.update(
                (a.family, b.family)
                for a, b in candidates
                if same_tile or a.tile != b.tile
            )
            if len(pairs) >= _PAIRS_PER_BATCH:
                yield flush_pairs()
    yield flush_pairs()
