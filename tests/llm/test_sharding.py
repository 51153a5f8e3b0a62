"""Tests for consistent hashing: agreement with a reference simulation, balance and stability."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ladlework.llm.sharding import MAX_NODES, HashRing, assign_shards
from tests.llm.samples import EDGE_CASE_ROWS, assert_columns_preserved
from tests.support.compare import assert_same_rows
from tests.support.plans import only_scalable_steps


def simulate_shard_assignment(spark, keys_df, ring):
    shard = F.floor(F.col("id") / ring.virtual_nodes).cast("int")
    node_ids_df = spark.range(ring.shards * ring.virtual_nodes)
    nodes = node_ids_df.select(
        ring.position(shard, F.col("id") % ring.virtual_nodes), shard
    )
    keys_df = keys_df.select(
        ring.position("id", F.lit("turn")), ring.position("id"), "id"
    )
    nodes, pending = sorted(nodes.collect()), sorted(keys_df.collect())
    capacities = ring.capacities(len(pending))
    loads = Counter()
    while pending:
        open_nodes = [
            (pos, shard) for pos, shard in nodes if loads[shard] < capacities[shard]
        ]
        batch, pending = pending, []
        for priority, position, key in batch:
            _, shard = open_nodes[
                bisect.bisect_left(open_nodes, (position,)) % len(open_nodes)
            ]
            if loads[shard] < capacities[shard]:
                yield key, shard, loads[shard]
                loads[shard] += 1
            else:
                pending.append((priority, position, key))


def get_shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(map(len, slots_by_shard.values()))


@pytest.mark.parametrize(
    "ring", [HashRing(1, 1), HashRing(5, 2, seed=3), HashRing(5, 2, slack=0.2)], ids=str
)
@pytest.mark.usefixtures("many_partitions")
def test_assigns_keys_clockwise_to_first_shard_with_capacity(spark, ring):
    keys_df = spark.range(503)
    with only_scalable_steps(spark):
        assert_same_rows(
            assign_shards(keys_df, "id", ring),
            simulate_shard_assignment(spark, keys_df, ring),
        )


def test_adding_shard_moves_few_keys_between_existing_shards(spark):
    before, after = (
        assign_shards(spark.range(9001), "id", HashRing(n)).collect() for n in (8, 9)
    )
    assert get_shard_sizes(before) == [1125] * 7 + [1126] and get_shard_sizes(
        after
    ) == [1000] * 8 + [1001]
    old_shard_by_id = {row.id: row.shard for row in before}
    assert (
        sum(row.shard not in (old_shard_by_id[row.id], 8) for row in after)
        < 0.06 * 9001
    )


def test_skewed_null_key_overflows_to_other_shards(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id"))
    assert (
        get_shard_sizes(assign_shards(spark.range(600), key, HashRing(6)).collect())
        == [100] * 6
    )


def test_preserves_edge_case_rows_and_columns(odd_documents):
    sharded_df = assign_shards(odd_documents, "doc_id", HashRing(3))
    assert_columns_preserved(sharded_df, "shard", "slot")
    rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert get_shard_sizes(rows) == [3, 4, 4]


@pytest.mark.parametrize("rows", [0, 2])
def test_fewer_rows_than_shards(spark, rows):
    assert (
        get_shard_sizes(assign_shards(spark.range(rows), "id", HashRing(16)).collect())
        == [1] * rows
    )


def test_rejects_ring_too_large_to_broadcast():
    with pytest.raises(ValueError, match="broadcast"):
        HashRing(MAX_NODES, 2)
