"""General-purpose DataFrame transformations, independent of the meal-kit domain."""
