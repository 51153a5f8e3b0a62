"""Machine learning models. Those with a measurable target also report evaluation metrics."""

from ladlework.plans.models.forecast import recipe_view_forecast
from ladlework.plans.models.propensity import session_order_propensity
from ladlework.plans.models.recommender import learned_recipe_recommendations
from ladlework.plans.models.returning import user_return_prediction
from ladlework.plans.models.segments import customer_taste_segments
from ladlework.plans.models.substitutes import ingredient_substitutes, swap_substitutes
from ladlework.plans.models.tagging import recipe_tag_suggestions

__all__ = [
    "customer_taste_segments",
    "ingredient_substitutes",
    "learned_recipe_recommendations",
    "recipe_tag_suggestions",
    "recipe_view_forecast",
    "session_order_propensity",
    "swap_substitutes",
    "user_return_prediction",
]
