"""Menu analytics: the recipe catalog, food preferences, and how well the catalog meets demand."""

from ladlework.plans.menu.catalog import (
    frequent_ingredient_sets,
    ingredient_index,
    similar_recipes,
    tag_index,
    weekly_ingredient_demand,
)
from ladlework.plans.menu.coverage import search_catalog_coverage
from ladlework.plans.menu.ingest import load_recipe_export
from ladlework.plans.menu.preferences import active_preference_count
from ladlework.plans.menu.tags import (
    approx_tag_audience_overlap,
    preference_affinity,
    tag_supply_demand,
)

__all__ = [
    "active_preference_count",
    "approx_tag_audience_overlap",
    "frequent_ingredient_sets",
    "ingredient_index",
    "load_recipe_export",
    "preference_affinity",
    "search_catalog_coverage",
    "similar_recipes",
    "tag_index",
    "tag_supply_demand",
    "weekly_ingredient_demand",
]
