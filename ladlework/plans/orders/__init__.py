"""Order jobs: top orders and parts by customer cohort, and consistency checks."""

from ladlework.plans.orders.cohorts import (
    cohort_orders,
    last_order_date,
    top_orders_all_cohorts,
    top_orders_rollup,
)
from ladlework.plans.orders.dispatch import kit_order_dispatch
from ladlework.plans.orders.parts import (
    top_lines_wide,
    top_parts_by_spend,
    urgent_part_spend_ranking,
)
from ladlework.plans.orders.reconciliation import order_line_reconciliation
from ladlework.plans.orders.report import urgent_order_report

__all__ = [
    "cohort_orders",
    "kit_order_dispatch",
    "last_order_date",
    "order_line_reconciliation",
    "top_lines_wide",
    "top_orders_all_cohorts",
    "top_orders_rollup",
    "top_parts_by_spend",
    "urgent_order_report",
    "urgent_part_spend_ranking",
]
