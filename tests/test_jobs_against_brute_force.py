"""Compare exact jobs that have no SQL equivalent against brute-force Python implementations."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from ladlework.plans import activity, customers, delivery, menu
from ladlework.plans.activity.sql import TIMESTAMPED_SESSION_EVENTS
from ladlework.plans.delivery.sql import (
    DISTANCE_MATRIX,
    GEOCODE_FACILITIES,
    LOCATED_CUSTOMERS,
    NORMALIZE_PLACES,
)
from ladlework.plans.lookups.sql import ADDRESSES_WITH_MATCH_KEYS
from ladlework.plans.menu.sql import RECIPE_INGREDIENTS
from tests.support.brute_force import (
    edit_distance,
    find_connected_components,
    distance_matrix_metres,
    collect_sets_by_key,
)
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.plans import only_scalable_steps


@pytest.fixture(autouse=True)
def scalable(spark):
    with only_scalable_steps(spark):
        yield


def homes(data_dir):
    rows = fetch_sql_rows(data_dir, LOCATED_CUSTOMERS)
    return [row[0] for row in rows], [row[1:] for row in rows]


def test_address_repair_suggestions(spark, data_dir):
    non_empty_sql = "SELECT state_abbr, city_name FROM ({}) WHERE state_abbr <> '' AND city_name <> ''"
    cities_by_state = collect_sets_by_key(
        fetch_sql_rows(data_dir, non_empty_sql.format(NORMALIZE_PLACES))
    )
    address_counts = Counter(
        fetch_sql_rows(data_dir, non_empty_sql.format(ADDRESSES_WITH_MATCH_KEYS))
    )
    expected = []
    for (state, city), row_count in address_counts.items():
        if city not in cities_by_state[state]:
            candidates = [
                name
                for name in cities_by_state[state]
                if abs(len(name) - len(city)) <= 2
            ]
            edits, best_match = min(
                ((edit_distance(city, name), name) for name in candidates),
                default=(3, ""),
            )
            expected.append(
                (
                    city,
                    state,
                    row_count,
                    *((best_match, edits) if edits <= 2 else (None, None)),
                )
            )
    assert_same_rows(delivery.address_repair_suggestions(spark, data_dir), expected)


def test_delivery_zones(spark, data_dir):
    ids, points = homes(data_dir)
    edges = np.argwhere(distance_matrix_metres(points, points) <= 15 * 1609)
    expected = find_connected_components(ids, [(ids[a], ids[b]) for a, b in edges])
    assert_same_rows(delivery.delivery_zones(spark, data_dir), expected)


def test_new_supplier_sites(spark, data_dir):
    _, points = homes(data_dir)
    facilities = fetch_sql_rows(
        data_dir, f"SELECT lat, lon FROM ({GEOCODE_FACILITIES})"
    )
    uncovered = ~(distance_matrix_metres(points, facilities) <= 100 * 1609).any(axis=1)
    candidates = sorted(set(points))
    coverage = distance_matrix_metres(candidates, points) <= 100 * 1609
    expected = []
    while uncovered.any() and len(expected) < 5:
        gains = (coverage & uncovered).sum(axis=1)
        best_index = gains.argmax()
        expected.append((len(expected) + 1, *candidates[best_index], gains[best_index]))
        uncovered &= ~coverage[best_index]
    assert_same_rows(delivery.new_supplier_sites(spark, data_dir), expected)


def test_capacitated_supplier_assignment(spark, data_dir):
    pairs = fetch_sql_rows(
        data_dir,
        f"""SELECT round(distance_metres / 1609)::BIGINT, supplier_id, customer_id
            FROM ({DISTANCE_MATRIX}) WHERE distance_metres IS NOT NULL ORDER BY ALL""",
    )
    supplier_count = len({supplier for _, supplier, _ in pairs})
    customer_count = len({customer for _, _, customer in pairs})
    assignments, supplier_load = {}, Counter()
    for miles, supplier, customer in pairs:
        has_capacity = supplier_load[supplier] < math.ceil(
            6 * customer_count / (5 * supplier_count)
        )
        if has_capacity and customer not in assignments:
            assignments[customer] = (customer, supplier, miles)
            supplier_load[supplier] += 1
    assert_same_rows(
        delivery.capacitated_supplier_assignment(spark, data_dir), assignments.values()
    )


def test_linked_accounts(spark, data_dir):
    emails = dict(
        fetch_sql_rows(data_dir, "SELECT customer_id, email FROM customer_data")
    )
    ids_by_email = collect_sets_by_key(
        ((email or "").strip(" ").lower(), key) for key, email in emails.items()
    )
    ids_by_session = collect_sets_by_key(
        fetch_sql_rows(data_dir, "SELECT session_id, user_id FROM website_activity")
    )
    ids_by_email.pop("", None)
    ids_by_session.pop(None, None)
    edges = [
        pair
        for linked_ids in [*ids_by_email.values(), *ids_by_session.values()]
        for pair in itertools.combinations(linked_ids & emails.keys(), 2)
    ]
    assert_same_rows(
        customers.linked_accounts(spark, data_dir),
        find_connected_components(emails, edges),
    )


def test_frequent_ingredient_sets(spark, data_dir):
    rows = fetch_sql_rows(
        data_dir, f"SELECT ingredient, recipe_id FROM ({RECIPE_INGREDIENTS})"
    )
    min_support = max(5, len({recipe for _, recipe in rows}) / 200)
    frequent_items = {
        item: recipes
        for item, recipes in collect_sets_by_key(rows).items()
        if len(recipes) >= min_support
    }
    itemsets, expected = {
        (item,): recipes for item, recipes in frequent_items.items()
    }, []
    while itemsets:
        itemsets = {
            (*itemset, item): recipes & frequent_items[item]
            for itemset, recipes in itemsets.items()
            for item in frequent_items
            if item > itemset[-1] and len(recipes & frequent_items[item]) >= min_support
        }
        for itemset, recipes in itemsets.items():
            expected.append(
                (",".join(f'"{item}"' for item in itemset), len(itemset), len(recipes))
            )
    assert_same_rows(menu.frequent_ingredient_sets(spark, data_dir), expected)


def test_recipe_navigation_rank(spark, data_dir):
    views = fetch_sql_rows(
        data_dir,
        f"""SELECT DISTINCT session_id, event_timestamp, event_id, recipe_id
            FROM ({TIMESTAMPED_SESSION_EVENTS}) WHERE recipe_id IS NOT NULL ORDER BY ALL""",
    )
    recipe_index = {recipe: i for i, recipe in enumerate({view[3] for view in views})}
    num_recipes = len(recipe_index)
    adjacency = np.zeros((num_recipes, num_recipes))
    for view, next_view in itertools.pairwise(views):
        if view[0] == next_view[0] and view[3] != next_view[3]:
            adjacency[recipe_index[view[3]], recipe_index[next_view[3]]] += 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_recipes) - 0.85 * transition_matrix.T,
        np.full(num_recipes, 0.15) / num_recipes,
    )
    assert_same_rows(
        activity.recipe_navigation_rank(spark, data_dir), zip(recipe_index, scores)
    )
