"""Test the generic operators against brute-force results on skewed keys and edge cases."""

import itertools
import os
import random
from collections import Counter
from fractions import Fraction
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladlework.operators import graph, joins, sequence, spatial
from ladlework.operators.cooccurrence import top_partners
from ladlework.operators.similarity import find_similar_sets
from ladlework.operators.spelling import find_closest_spellings
from ladlework.sources.scratch import materialize
from tests.support.brute_force import (
    edit_distance,
    find_connected_components,
    distance_matrix_metres,
    collect_sets_by_key,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_final_plan, recorded_rows


@pytest.fixture
def draw():
    return random.Random(0)


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("nothing_is_small")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(table, draw, how):
    keys = [0] * 10 + [1] * 5 + [2, 3, None]
    left_df = table(
        [(draw.choice(keys), draw.randrange(50)) for _ in range(400)], "key int, a int"
    )
    right_df = table([(0, 1), (0, 1), (2, 2), (None, 3), (9, 4)], "key int, b int")
    joined_df = joins.salted_join(left_df, right_df, ["key"], how, rows_per_task=10)
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("key", [0, None])
def test_salted_join_distributes_duplicate_rows_across_partitions(spark, key):
    hot_key = F.when(F.col("id") >= 0, key).otherwise(1).cast("bigint").alias("id")
    duplicates_df = spark.range(0, 64_000, numPartitions=64).select(hot_key)
    joined_df = joins.salted_join(
        duplicates_df, spark.range(3), ["id"], "left", rows_per_task=1000
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 64_000 / 3


def test_lookup_join_broadcasts_only_small_tables(spark, request):
    def get_join_plan():
        return get_final_plan(
            joins.lookup_join(spark.range(100), spark.range(10), ["id"])
        )

    assert "SortMergeJoin" not in get_join_plan()
    request.getfixturevalue("nothing_is_small")
    assert "SortMergeJoin" in get_join_plan()


@pytest.mark.parametrize(
    "rows, value",
    [
        (5_000_000, "id % 7"),
        (5_000, "repeat('x', 10000)"),
        (500, "named_struct('items', array_repeat('some text', 10000))"),
    ],
    ids=["many rows", "long texts", "nested lists"],
)
def test_large_highly_compressed_table_is_not_broadcastable(spark, rows, value):
    stored_df = materialize(spark.range(rows).select(F.expr(value).alias("value")))
    assert (
        sum(os.path.getsize(urlparse(file).path) for file in stored_df.inputFiles())
        < 2**20
    )
    assert not joins.is_broadcastable(stored_df)
    assert joins.is_broadcastable(materialize(stored_df.limit(10)))


def test_broadcast_size_check_accounts_for_explode(spark):
    assert not joins.is_broadcastable(
        spark.range(100).select(F.explode(F.expr("sequence(1, 50000)")))
    )


@pytest.mark.parametrize("inline_rows", [0, 10])
def test_cross_join_lookup_preserves_exact_values(table, monkeypatch, inline_rows):
    monkeypatch.setattr(joins, "MAX_INLINE_ROWS", inline_rows)
    rows = [(1,), (1,), (None,)]
    lookup = [(0.1 + 0.2, 'a "b"\n'), (None, None), (1e-300, "")]
    joined_df = joins.cross_join_lookup(
        table(rows, "a int"), table(lookup, "x double, y string")
    )
    assert Counter(collect_rows(joined_df)) == Counter(
        a + b for a, b in itertools.product(rows, lookup)
    )


@pytest.mark.parametrize("chunk_size", [1, 7, 1000])
def test_with_previous_is_independent_of_chunk_size(table, draw, chunk_size):
    rows = [
        (draw.choice("aab"), index, draw.choice([None] * 8 + [index]))
        for index in range(300)
    ]
    expected, last_non_null = [], {}
    for key, index, value in rows:
        expected.append((key, index, value, last_non_null.get(key)))
        if value is not None:
            last_non_null[key] = value
    chunk = F.floor(F.col("at") / chunk_size)
    source_df = table(rows, "key string, at int, value int")
    window_args = (source_df, ["key"], ["at"])
    value_args = (F.col("value"), "previous")
    assert_same_rows(
        sequence.with_previous_by_chunk(*window_args, chunk, *value_args), expected
    )
    assert_same_rows(sequence.with_previous(*window_args, *value_args), expected)


def test_running_totals_across_range_chunks(spark, table, draw):
    amounts = [draw.randrange(-5, 10) for _ in range(500)]
    order_by = [F.desc("at")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chunked_df = sequence.with_range_chunks(
            table(enumerate(amounts), "at int, amount int"), order_by
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert chunked_df.select("chunk").distinct().count() == 8
    totals_df = sequence.with_running_totals(
        chunked_df, order_by, F.col("chunk"), {"total": F.col("amount")}
    )
    assert_same_rows(
        totals_df.select("at", "total"),
        [(index, sum(amounts[index:])) for index in range(500)],
    )


@pytest.mark.parametrize("count", [0, 1, 500])
@pytest.mark.usefixtures("many_partitions")
def test_row_index_follows_sort_order_without_gaps(spark, count):
    indexed_df = sequence.with_row_index(spark.range(count), [F.desc("id")], "place")
    assert_same_rows(indexed_df, [(value, count - 1 - value) for value in range(count)])


@pytest.mark.parametrize("position", [1, 30, 25_000])
def test_value_at_position(spark, position):
    values_df = spark.range(30_000, 0, -1).select((F.col("id") * 3).alias("value"))
    assert sequence.value_at_position(values_df, "value", position) == 3 * position


def generate_geo_points(rng, count):
    """Generate points worldwide, with clusters at the North Pole, on the antimeridian and in one town."""
    regions = [
        (-90, 90, -180, 180),
        (89, 90, -180, 180),
        (-1, 1, 179, 181),
        (40, 40.01, 5, 5.01),
    ]
    sampled_regions = (rng.choice(regions) for _ in range(count))
    return [
        (rng.uniform(south, north), (rng.uniform(west, east) + 180) % 360 - 180)
        for south, north, west, east in sampled_regions
    ]


@pytest.mark.parametrize("radius", [0, 500, 90_000, 6_000_000, 30_000_000])
@pytest.mark.usefixtures("either_join")
def test_join_within_radius(table, draw, radius):
    points = generate_geo_points(draw, 150)
    sites = generate_geo_points(draw, 100) + points[:5]
    pairs_df = spatial.join_within_radius(
        table([*points, (None, 1.0)], "lat double, lon double"),
        table(sites, "site_lat double, site_lon double"),
        radius,
    )
    matching_indices = np.argwhere(distance_matrix_metres(points, sites) <= radius)
    assert_same_rows(
        pairs_df.drop("metres"), [points[a] + sites[b] for a, b in matching_indices]
    )


@pytest.mark.parametrize("inline_rows", [0, 500], ids=["on a grid", "in place"])
def test_nearest_sites(table, draw, monkeypatch, inline_rows):
    monkeypatch.setattr(joins, "MAX_INLINE_ROWS", inline_rows)
    points = generate_geo_points(draw, 120)
    locations = generate_geo_points(draw, 20) * 2
    site_ids = [draw.randrange(15) for _ in locations]
    sites = [(site_id, *coords) for site_id, coords in zip(site_ids, locations)] + [
        (-1, None, 0.0)
    ]
    result_df = spatial.with_nearest_sites(
        table([*points, (None, 1.0)], "lat double, lon double"),
        table(sites, "site_id int, site_lat double, site_lon double"),
        k=2,
    )
    expected = [
        (
            *coords,
            list(
                dict.fromkeys(
                    site_id for _, site_id in sorted(zip(distances, site_ids))
                )
            )[:2],
        )
        for coords, distances in zip(points, distance_matrix_metres(points, locations))
    ]
    assert_same_rows(
        result_df.select("lat", "lon", "nearest.site_id"),
        [*expected, (None, 1.0, None)],
    )


@pytest.mark.usefixtures("either_join")
def test_diameters(table, draw):
    groups = {
        "town": [(draw.uniform(40, 41), draw.uniform(5, 7)) for _ in range(1500)],
        "globe": generate_geo_points(draw, 200),
        "pair": [(0.0, 179.0), (0.0, -179.0)],
    }
    rows = [(name, *coords) for name in groups for coords in groups[name]] + [
        ("alone", 1.0, 1.0)
    ]
    expected = [
        (name, len(points), distance_matrix_metres(points, points).max())
        for name, points in groups.items()
    ]
    result_df = spatial.diameters(
        table(rows, "name string, lat double, lon double"), ["name"]
    )
    assert_same_rows(result_df, expected)


def test_connected_components_with_long_chain_hub_and_isolated_nodes(table, draw):
    chain_edges = itertools.pairwise(range(600))
    hub_edges = [(1500, spoke) for spoke in range(1000, 1500)]
    random_edges = [
        (draw.randrange(2000, 2300), draw.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = [*chain_edges, *hub_edges, *random_edges, (7, 7), (1, 0)]
    nodes_df = table([(node, 1) for node in range(2300)], "node long, weight int")
    components_df = graph.connected_components(nodes_df, table(edges, "a long, b long"))
    assert_same_rows(
        components_df.drop("weight"), find_connected_components(range(2300), edges)
    )


def test_page_rank_with_hub_adjacency_list_split_across_rows(table):
    num_spokes = 2500
    nodes_df = table([(node,) for node in range(num_spokes + 1)], "node int")
    hub_edges = [(0, spoke + 1, 2) for spoke in range(num_spokes)]
    edges_df = table(hub_edges, "source int, target int, weight int")
    hub_score = 1 / (num_spokes + 1 + 0.85)
    expected = [(0, hub_score)] + [
        (spoke + 1, (1 - hub_score) / num_spokes) for spoke in range(num_spokes)
    ]
    assert_same_rows(graph.page_rank(nodes_df, edges_df), expected)


def test_page_rank_does_not_shuffle_isolated_nodes_every_iteration(table):
    num_nodes = 5000
    nodes_df = table([(node,) for node in range(num_nodes)], "node int")
    edges_df = table([(0, 1, 1)], "source int, target int, weight int")
    expected = [
        (node, (1.85 if node == 1 else 1) / (num_nodes + 0.85))
        for node in range(num_nodes)
    ]
    with recorded_rows(nodes_df.sparkSession) as row_metrics:
        assert_same_rows(graph.page_rank(nodes_df, edges_df), expected)
    assert row_metrics["shuffled"] < 6 * num_nodes


def solve_page_rank(node_ids, edges):
    """Solve the PageRank linear system for (node, score) pairs, ignoring edges from unknown nodes."""
    node_index = {node: index for index, node in enumerate(node_ids)}
    weights = np.zeros((len(node_ids), len(node_ids)))
    for source, target, weight in edges:
        if source in node_index:
            weights[node_index[source], node_index[target]] += weight
    transition_matrix = weights / weights.sum(axis=1, keepdims=True).clip(min=1)
    scores = np.linalg.solve(
        np.eye(len(node_ids)) - 0.85 * transition_matrix.T, np.ones(len(node_ids))
    )
    return zip(node_ids, scores / scores.sum())


def test_page_rank_iterations_do_not_shuffle_one_row_per_node_or_edge(table, draw):
    node_ids = range(1500)
    edges = [
        (node, draw.choice(node_ids), draw.randint(1, 5))
        for node in node_ids
        for _ in range(10)
    ]
    nodes_df = table([(node,) for node in node_ids], "node long")
    with recorded_rows(nodes_df.sparkSession) as row_metrics:
        scores_df = graph.page_rank(
            nodes_df, table(edges, "source int, target int, weight int")
        )
        assert_same_rows(scores_df, solve_page_rank(node_ids, edges))
    assert row_metrics["shuffled"] < 3 * len(edges)


@pytest.mark.usefixtures("either_join")
def test_page_rank_with_multi_block_hubs_hash_collisions_and_unknown_sources(
    spark, table, draw, monkeypatch
):
    monkeypatch.setattr(graph, "_LINKS_PER_ROW", 3)
    monkeypatch.setattr(graph, "_HUB_ROWS_PER_BLOCK", 2)
    monkeypatch.setattr(graph, "_LINKS_PER_BLOCK", 70)
    candidates_df = spark.range(400_000).select(F.xxhash64("id").alias("id"))
    ids_by_hash_df = candidates_df.groupBy(F.hash("id")).agg(
        F.collect_list("id").alias("ids")
    )
    collisions = ids_by_hash_df.filter(F.size("ids") == 2).collect()
    colliding_ids, (known_id, unknown_id), *_ = sorted(
        sorted(pair.ids) for pair in collisions
    )
    node_ids = [*range(100), *colliding_ids, known_id]
    sources = [*node_ids, unknown_id, None] * 3
    edges = [(source, draw.choice(node_ids), draw.randint(1, 5)) for source in sources]
    for hub, spokes in {0: node_ids, colliding_ids[0]: node_ids[:20]}.items():
        edges += [
            edge for spoke in spokes for edge in [(hub, spoke, 1), (spoke, hub, 2)]
        ]
    scores_df = graph.page_rank(
        table([(node,) for node in node_ids * 2], "node long"),
        table(edges, "source long, target long, weight int"),
    )
    assert_same_rows(scores_df, solve_page_rank(node_ids, edges))


def test_with_previous_shuffles_small_groups_once_and_deduplicates(table):
    events = [
        (key, index) for key in range(1000) for index in range(100 if key == 0 else 5)
    ]
    duplicates_df = table(sorted(events * 2) + [(None, 1)], "key int, at int")
    expected = [(key, index, index - 1 if index else None) for key, index in events]
    with recorded_rows(duplicates_df.sparkSession) as row_metrics:
        result_df = sequence.with_previous(
            duplicates_df, ["key"], ["at"], F.col("at"), "before", distinct=True
        )
        assert_same_rows(result_df, expected)
    assert row_metrics["shuffled"] < 1.25 * duplicates_df.count()


@pytest.mark.parametrize(
    "giant_size", [1000, 20, 1], ids=["no giants", "few", "over 63"]
)
@pytest.mark.usefixtures("either_join")
def test_top_partners(table, draw, giant_size):
    sizes = [60, 60, 45, 30, 25] + [draw.randrange(1, 6) for _ in range(100)]
    basket_items = [draw.sample(range(60), size) for size in sizes]
    members = [(key, item) for key, items in enumerate(basket_items) for item in items]
    baskets_by_item = collect_sets_by_key((item, key) for key, item in members)
    expected = []
    for item, baskets in baskets_by_item.items():
        cooccurrences = sorted(
            (-len(baskets & baskets_by_item[other]), other) for other in baskets_by_item
        )
        top_items = [
            (other, -neg_count)
            for neg_count, other in cooccurrences
            if other != item and neg_count <= -2
        ][:3]
        expected += [
            (item, *partner, rank) for rank, partner in enumerate(top_items, start=1)
        ]
    result_df = top_partners(table(members, "basket int, item int"), 3, 2, giant_size)
    assert_same_rows(result_df, expected)


def test_top_partners_avoids_pair_explosion_with_many_large_baskets(spark):
    num_baskets, size = 100, 1100
    members_df = spark.range(num_baskets * size).selectExpr(
        f"id div {size} basket", f"id % {size} item"
    )
    with recorded_rows(spark) as row_metrics:
        actual = top_partners(materialize(members_df), 1).collect()
    assert_same_rows(
        actual, [(item, int(item == 0), num_baskets, 1) for item in range(size)]
    )
    assert row_metrics["shuffled"] < 2 * num_baskets * size < size**2 / 2


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "words", [0, 4, 1000], ids=["no filter", "crowded filter", "roomy filter"]
)
def test_selective_join_matches_plain_join(table, draw, monkeypatch, words):
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", words)
    keys = draw.choices([None, *range(-500, 500)], k=2000)
    df = table(zip(keys, range(2000)), "key int, a int")
    lookup_df = table(
        [(key, 1) for key in [None, *range(-500, 500, 10)]], "key int, b int"
    )
    assert_same_rows(
        joins.selective_join(df, lookup_df, ["key"]),
        collect_rows(df.join(lookup_df, "key")),
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
@pytest.mark.usefixtures("either_join")
def test_find_similar_sets(table, draw, threshold):
    sets = []
    for size in [1, 2, 3, 4, 5, 8, 9, 10, 12, 20, 36, 40, 44, 50, 55, 150]:
        base = draw.sample(range(200), size)
        for _ in range(14):
            change_limit = size // 5 + 2
            subset = draw.sample(base, max(1, size - draw.randrange(change_limit)))
            sets.append(
                {*subset, *draw.sample(range(200), draw.randrange(change_limit))}
            )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(enumerate(sets), 2)
        if len(x & y) >= threshold * len(x | y)
    ]
    sets_df = table(enumerate(map(sorted, sets)), "id int, members array<int>")
    assert_same_rows(find_similar_sets(sets_df, threshold), expected)


@pytest.mark.usefixtures("either_join")
def test_find_closest_spellings(table, draw):
    def generate_words(count):
        return {
            "".join(draw.choices("abé😀 ", k=draw.randrange(1, 10)))
            for _ in range(count)
        }

    input_words = generate_words(1200)
    vocabulary = generate_words(60)
    nearest = {
        word: min((edit_distance(word, other), other) for other in vocabulary)
        for word in input_words
    }
    result_df = find_closest_spellings(
        table(
            [(1, word) for word in input_words] + [(2, min(vocabulary))],
            "state int, typed string",
        ),
        table([(1, word) for word in vocabulary], "state int, known string"),
        ["state"],
        max_edits=2,
    )
    expected = [
        (1, word, best_match, edits)
        for word, (edits, best_match) in nearest.items()
        if edits <= 2
    ]
    assert_same_rows(result_df, expected)
