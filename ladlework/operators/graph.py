"""Connected components and PageRank as iterative joins, materializing state to shared storage."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladlework.operators.joins import skew_safe_join, lookup_join
from ladlework.session import get_shuffle_partition_count
from ladlework.sources.scratch import materialize

_LINKS_PER_ROW = 1000
_LINKS_PER_BLOCK = 2_000_000
# A high-degree node with more adjacency rows than this overflows into the next block.
_HUB_ROWS_PER_BLOCK = 50
_STEPS_PER_CHECK = 8
# Link fields are stored as parallel arrays, which shuffle fewer bytes than an array of structs.
_MOVE = ["target_id", "target_shares", "weight"]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group_id` and `group_weight` to nodes (`node`, `weight`) linked by edges (`a`, `b`).

    Each group is a connected component. Its id is its minimum node, and its weight is the sum of
    its node weights. An isolated node forms its own component.
    """
    labelled = with_component_labels(nodes, edges)
    components = labelled.groupBy("label").agg(
        F.min("node").alias("group_id"), F.sum("weight").alias("group_weight")
    )
    return lookup_join(labelled, components, ["label"]).drop("label")


def with_component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `label` identifying the connected component of each `node`, given edges (`a`, `b`)."""
    labelled = nodes.withColumn("label", F.col("node"))
    label_mappings = _contract_graph(edges)
    if not label_mappings:
        return labelled
    # Later mappings are smaller, so compose them first and join to the nodes only once.
    final_labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = materialize(_relabel(mapping, "label", final_labels))
    return materialize(_relabel(labelled, "label", final_labels))


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain and return each pass's (`node`, `label`) mapping.

    Each pass labels every node with the lowest-hash node among itself and its neighbours, then
    merges nodes with equal labels. Reseeding the hash each pass removes a steady fraction of the
    nodes even from long chains, so the number of passes is logarithmic in the size of the largest
    component (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_mappings = []
    while not (edges := materialize(_deduplicate_edges(edges))).isEmpty():
        a = F.col("a")
        b = F.col("b")
        seed = F.lit(len(label_mappings))
        min_hash_node = F.when(F.xxhash64(seed, a) < F.xxhash64(seed, b), a).otherwise(
            b
        )
        mapping = materialize(
            edges.select(
                F.explode(F.array(a, b)).alias("node"), min_hash_node.alias("label")
            )
            .groupBy("node")
            .agg(F.min_by("label", F.xxhash64(seed, "label")).alias("label"))
        )
        label_mappings.append(mapping)
        edges = _relabel(_relabel(edges, "a", mapping), "b", mapping)
    return label_mappings


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unmatched nodes unchanged."""
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    joined = skew_safe_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, given links (`source`, `target`, `weight`).

    The random walk follows a link with probability `damping`, in proportion to its weight, and
    otherwise teleports to a random node; dangling nodes always teleport. Scores sum to 1. Iteration
    stops when the L1 change in scores between convergence checks is at most `tolerance`. Every
    target must be in `nodes`, and duplicate nodes count once. `links` is read several times.

    Nodes are partitioned into blocks, one per task. In each iteration, a block pre-aggregates its
    contributions by target node and shuffles only the sums. The receiving block looks up the
    corresponding node ids in a routing table.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    indexed_nodes = _assign_node_ids(nodes, links)
    num_blocks = _block_count(indexed_nodes)
    adjacency = _pack_links(indexed_nodes, links, damping, num_blocks)
    routes = _build_routing_table(adjacency, num_blocks)
    nodes = indexed_nodes.filter("listed")
    scores = nodes.select(
        "id", "shares", F.lit(1.0).alias("score"), F.lit(0.0).alias("before")
    )
    while True:
        stats = scores.agg(
            F.count("*").alias("nodes"),
            F.sum("score").alias("total"),
            F.sum(F.when(F.col("shares") > 0, F.col("score")).otherwise(0.0)).alias(
                "linked"
            ),
            F.sum(F.abs(F.col("score") - F.col("before"))).alias("moved"),
        ).first()
        if stats.nodes == 0 or stats.moved <= tolerance * stats.total:
            normalized_score = F.col("score") / (stats.total or 1.0)
            return nodes.join(scores, "id").select(
                "node", normalized_score.alias("score")
            )
        # Any constant teleport term gives the same scores up to scale. This one preserves their
        # sum, which removes the slowest-decaying error without a global aggregation per iteration.
        teleport = (stats.total - damping * stats.linked) / stats.nodes
        senders = _replicate_to_blocks(scores.filter(F.col("shares") > 0), num_blocks)
        incoming = senders.repartitionById(num_blocks, "block")
        for step_teleport in [0.0] + [teleport] * (_STEPS_PER_CHECK - 1):
            incoming = _aggregate_scores(
                _send_scores(incoming, adjacency, step_teleport, num_blocks), routes
            )
        scores = materialize(
            scores.select(
                "id",
                "shares",
                F.col("score").alias("before"),
                _block_id(F.lit(0), num_blocks),
            )
            .repartitionById(num_blocks, "block")
            .join(incoming.hint("shuffle_hash"), ["block", "id"], "left")
            .select(
                "id",
                "shares",
                "before",
                (F.zeroifnull("score") + teleport).alias("score"),
            )
        )


def _assign_node_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a numeric `id` to every node and link source, flagging those in `nodes` as `listed`.

    The id is the node's hash, so link endpoint ids can be computed without a shuffle. The few nodes
    with hash collisions get negative ids instead. `shares` is the number of bounded-size shards
    that a node's outgoing links are split into.
    """
    node_refs = nodes.select("node", F.lit(True).alias("listed")).unionByName(
        links.select(F.col("source").alias("node"), "weight"), allowMissingColumns=True
    )
    node_stats = node_refs.groupBy("node").agg(
        (F.count("listed") > 0).alias("listed"),
        F.sum("weight").alias("out_weight"),
        F.count("weight").alias("links"),
        F.ceil(F.count("weight") / _LINKS_PER_ROW).alias("shares"),
    )
    hashed = node_stats.withColumn("id", _node_hash("node"))
    is_unique = F.count("*").over(Window.partitionBy("id")) == 1
    fallback_id = -1 - F.monotonically_increasing_id()
    return materialize(
        hashed.withColumn("id", F.when(is_unique, F.col("id")).otherwise(fallback_id))
    )


def _node_hash(column: str) -> Column:
    return F.hash(column).cast("bigint") + 2**31


def _block_count(indexed_nodes: DataFrame) -> int:
    """Return the lowest block count that uses all cores and fits in memory, to limit shuffling."""
    spark = indexed_nodes.sparkSession
    num_cores = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partition_count(spark)
    )
    num_links = indexed_nodes.agg(F.sum("links")).first()[0] or 0
    return max(num_cores, math.ceil(num_links / _LINKS_PER_BLOCK))


def _pack_links(
    indexed_nodes: DataFrame, links: DataFrame, damping: float, num_blocks: int
) -> DataFrame:
    """Pack listed nodes' links into adjacency arrays, one row per shard, partitioned by `block`."""
    uses_defaults = F.col("listed") & (F.col("id") >= 0) & (F.col("shares") <= 1)
    overrides = materialize(
        indexed_nodes.filter(~uses_defaults).select("node", "id", "shares", "listed")
    )
    links = links.select("source", "target", "weight").dropna(
        subset=["source", "target"]
    )
    for endpoint in ("source", "target"):
        typed_links = links.withColumn(
            endpoint, F.col(endpoint).cast(indexed_nodes.schema["node"].dataType)
        )
        links = (
            skew_safe_join(
                typed_links,
                overrides.withColumnRenamed("node", endpoint),
                [endpoint],
                "left",
            )
            .filter(F.coalesce("listed", F.lit(True)))
            .withColumn(f"{endpoint}_id", F.coalesce("id", _node_hash(endpoint)))
            .withColumn(f"{endpoint}_shares", F.greatest("shares", F.lit(1)))
            .drop("id", "shares", "listed")
        )
    shard = F.pmod(F.xxhash64("target_id"), F.col("source_shares")).alias("share")
    packed = links.groupBy(F.col("source_id").alias("id"), shard).agg(
        F.collect_list(F.struct(*_MOVE)).alias("moves")
    )
    sources = indexed_nodes.filter(F.col("shares") > 0).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    adjacency = packed.join(sources.hint("shuffle_hash"), ["id", "share"]).select(
        _block_id(F.col("share"), num_blocks),
        "id",
        (damping / F.col("out_weight")).alias("per_weight"),
        *[F.col("moves")[name].alias(name) for name in _MOVE],
    )
    return materialize(adjacency).repartitionById(num_blocks, "block")


def _build_routing_table(adjacency: DataFrame, num_blocks: int) -> DataFrame:
    """List the target `id`s for each pair of `sender` block and receiving `block`."""
    routes = _build_messages(adjacency, F.lit(0.0), num_blocks).select(
        "sender", "block", "parcel.id"
    )
    return materialize(routes).repartitionById(num_blocks, "block")


def _send_scores(
    scores: DataFrame, adjacency: DataFrame, teleport: float, num_blocks: int
) -> DataFrame:
    """Add `teleport` to each node's `score` and shuffle its contributions to the receiving blocks.

    The teleport term is the same for all nodes, so it is applied locally and adds no shuffle rows.
    """
    score_per_weight = (F.zeroifnull("score") + teleport) * F.col("per_weight")
    scored_links = adjacency.join(scores.hint("shuffle_hash"), ["block", "id"], "left")
    messages = _build_messages(scored_links, score_per_weight, num_blocks).select(
        "sender", "block", "parcel.score"
    )
    return messages.repartitionById(num_blocks, "block")


def _aggregate_scores(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Sum the incoming `score` contributions by `block` and `id`."""
    return (
        messages.join(routes.hint("shuffle_hash"), ["block", "sender"])
        .select("block", F.inline(F.arrays_zip("id", "score")))
        .groupBy("block", "id")
        .agg(F.sum("score").alias("score"))
    )


def _build_messages(adjacency: DataFrame, held: Column, num_blocks: int) -> DataFrame:
    """Build a `parcel` array of (`id`, `score`), sorted by id, per `sender` and target `block`."""
    contributions = (
        adjacency.select("block", held.alias("held"), F.inline(F.arrays_zip(*_MOVE)))
        .groupBy("block", "target_id", "target_shares")
        .agg(F.sum(F.col("held") * F.col("weight")))
        .toDF("sender", "id", "shares", "score")
    )
    payload = F.sort_array(F.collect_list(F.struct("id", "score"))).alias("parcel")
    return (
        _replicate_to_blocks(contributions, num_blocks)
        .groupBy("sender", "block")
        .agg(payload)
    )


def _replicate_to_blocks(nodes: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each node to every `block` that contains one of its shards."""
    last_shard = F.least("shares", F.lit(num_blocks * _HUB_ROWS_PER_BLOCK)) - 1
    block_starts = F.explode(
        F.sequence(F.lit(0), last_shard, F.lit(_HUB_ROWS_PER_BLOCK))
    )
    return nodes.withColumn("share", block_starts).select(
        *nodes.columns, _block_id(F.col("share"), num_blocks)
    )


def _block_id(shard: Column, num_blocks: int) -> Column:
    position = F.col("id") + F.floor(shard / _HUB_ROWS_PER_BLOCK)
    return F.pmod(position, F.lit(num_blocks)).cast("int").alias("block")
