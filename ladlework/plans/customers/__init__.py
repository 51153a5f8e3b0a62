"""Jobs that combine customer addresses, preferences and site activity."""

from ladlework.plans.customers.profiles import (
    customer_profile,
    linked_accounts,
    missing_ingredient_recall,
)
from ladlework.plans.customers.recommendations import (
    best_matching_recipes,
    match_by_tag,
    preference_slots,
    recipe_recommendations,
    top_preferences,
)
from ladlework.plans.customers.tastes import (
    preference_view_match,
    state_top_recipes,
    supplier_preference_demand,
)

__all__ = [
    "best_matching_recipes",
    "customer_profile",
    "linked_accounts",
    "match_by_tag",
    "missing_ingredient_recall",
    "preference_slots",
    "preference_view_match",
    "recipe_recommendations",
    "state_top_recipes",
    "supplier_preference_demand",
    "top_preferences",
]
