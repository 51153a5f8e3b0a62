"""Test the correctness and shuffle volume of matching search terms against the catalog."""

import random

import pytest

from ladlework.plans.menu import search_catalog_coverage
from ladlework.plans.menu.sql import SEARCH_CATALOG_COVERAGE
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plans import recorded_rows
from tests.support.tables import event, write_tables


def searches(*queries):
    return [
        event(key, "s", "2024-01-01", "search", query=q)
        for key, q in enumerate(queries)
    ]


def count_shuffled_rows(spark, base_dir, recipes, queries):
    data_dir = write_tables(
        base_dir, recipe=recipes, website_activity=searches(*queries)
    )
    with recorded_rows(spark) as row_metrics:
        coverage_df = search_catalog_coverage(spark, data_dir)
        assert_matches_sql(coverage_df, data_dir, SEARCH_CATALOG_COVERAGE)
    return row_metrics


def generate_words_and_recipes():
    rng = random.Random(0)
    words = [f"{rng.getrandbits(64):x}" for _ in range(500)]
    return words, [
        (f"r{key}", "soup", rng.sample(words, 60), ["hot"]) for key in range(2000)
    ]


def test_unsearched_words_are_not_shuffled_with_recipes(spark, tmp_path):
    words, recipes = generate_words_and_recipes()
    row_metrics = count_shuffled_rows(
        spark, tmp_path, recipes, ["hot soup", "soup", *words[:100]]
    )
    catalog_bytes = sum(len(word) for recipe in recipes for word in recipe[2])
    assert (
        row_metrics["shuffled"] < 20 * len(recipes)
        and row_metrics["shuffled_bytes"] < catalog_bytes
    )


def test_recipe_is_shuffled_once_regardless_of_matched_word_count(spark, tmp_path):
    words, recipes = generate_words_and_recipes()
    assert count_shuffled_rows(spark, tmp_path, recipes, words)["shuffled"] < 6 * len(
        recipes
    )


# These thresholds broadcast no lookups, only the search word list, and all lookups, respectively.
@pytest.mark.parametrize("lookup_bytes", [0, 5000, 2**20])
def test_matches_edge_case_terms_and_recipes(
    spark, tmp_path, monkeypatch, lookup_bytes
):
    monkeypatch.setattr("ladlework.operators.joins.MAX_BROADCAST_BYTES", lookup_bytes)
    recipes = [
        ("a", None, ["pea", None, "Mint"], None),
        ("b", "Pea soup", None, ["mint", "mint"]),
        ("c", "Mint pea", [], ["soup"]),
        ("d", None, None, None),
        ("e", "soup", ["leek"], []),
    ]
    long_term = "pea" + "!" * 6000
    terms = [
        "pea",
        " PEA",
        "mint pea",
        "pea, pea soup",
        "leek pea",
        "pea okra",
        "?",
        "",
        None,
    ]
    search_events = searches(*terms, long_term)
    data_dir = write_tables(
        tmp_path, recipe=recipes, website_activity=search_events * 2
    )
    expected = [
        ("pea", 2, 3, "b"),
        ("mint pea", 1, 3, "c"),
        ("pea, pea soup", 1, 2, "b"),
        ("leek pea", 1, 0, None),
        ("pea okra", 1, 0, None),
        ("?", 1, 0, None),
        (long_term, 1, 3, "b"),
    ]
    assert_same_rows(search_catalog_coverage(spark, data_dir), expected)
