"""Lookups: simple queries for common questions, also usable as templates for custom queries."""

from ladlework.plans.lookups.accounts import (
    account_addresses,
    account_full_names,
    account_list,
    account_search_keys,
    accounts_by_name,
    address_owners,
    addresses_per_state,
    addresses_with_match_keys,
    city_padding,
    customer_table_sizes,
    distinct_addresses,
    email_channel_list,
    most_common_place,
)
from ladlework.plans.lookups.distances import (
    address_candidates,
    address_map_points,
    customers_by_miles_to_chicago,
    longest_delivery_routes,
    metres_to_chicago,
    miles_to_chicago,
    supplier_reach,
)
from ladlework.plans.lookups.recipes import (
    active_answers_per_tag,
    distinct_answers,
    example_recipe_per_tag,
    noodle_recipes,
    preference_lists,
    preferences_by_email,
    raw_recipe_tags,
    recipes_ever_seen,
    short_recipes,
    standing_answers,
    unquoted_recipe_names,
)
from ladlework.plans.lookups.sales import (
    automobile_customers,
    dearest_lines_per_part,
    largest_order_details,
    largest_order_prices,
    latest_orders,
    mean_quantity_per_part,
    order_book_totals,
    order_frequency_distribution,
    order_frequency_labels,
    order_ledger,
    orders_above_their_priority_mean,
    orders_to_double_check,
    revenue_per_priority,
    rounded_order_prices,
    urgently_ordered_parts,
)
from ladlework.plans.lookups.traffic import (
    busiest_session_per_day,
    load_delays,
    numbered_user_days,
    row_days,
    row_devices,
    row_timeliness,
    rows_per_day_and_event,
    rows_per_session_by_day,
    session_event_view_pairings,
    session_opening_rows,
    signed_in_rows,
    signed_in_rows_per_day,
    user_activity_ranges,
)

__all__ = [
    "account_addresses",
    "account_full_names",
    "account_list",
    "account_search_keys",
    "accounts_by_name",
    "active_answers_per_tag",
    "address_candidates",
    "address_map_points",
    "address_owners",
    "addresses_per_state",
    "addresses_with_match_keys",
    "automobile_customers",
    "busiest_session_per_day",
    "city_padding",
    "customer_table_sizes",
    "customers_by_miles_to_chicago",
    "dearest_lines_per_part",
    "distinct_addresses",
    "distinct_answers",
    "email_channel_list",
    "example_recipe_per_tag",
    "largest_order_details",
    "largest_order_prices",
    "latest_orders",
    "load_delays",
    "longest_delivery_routes",
    "mean_quantity_per_part",
    "metres_to_chicago",
    "miles_to_chicago",
    "most_common_place",
    "noodle_recipes",
    "numbered_user_days",
    "order_book_totals",
    "order_frequency_distribution",
    "order_frequency_labels",
    "order_ledger",
    "orders_above_their_priority_mean",
    "orders_to_double_check",
    "preference_lists",
    "preferences_by_email",
    "raw_recipe_tags",
    "recipes_ever_seen",
    "revenue_per_priority",
    "rounded_order_prices",
    "row_days",
    "row_devices",
    "row_timeliness",
    "rows_per_day_and_event",
    "rows_per_session_by_day",
    "session_event_view_pairings",
    "session_opening_rows",
    "short_recipes",
    "signed_in_rows",
    "signed_in_rows_per_day",
    "standing_answers",
    "supplier_reach",
    "unquoted_recipe_names",
    "urgently_ordered_parts",
    "user_activity_ranges",
]
