"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from ladlework.plans import activity, customers, delivery, orders
from ladlework.plans.activity import audience
from ladlework.plans.activity.sql import TRAFFIC_CUBE
from ladlework.plans.orders.sql import TOP_PARTS_BY_SPEND
from ladlework.sources.tables import Tables
from tests.support.compare import assert_matches_sql
from tests.support.plans import get_final_plan, recorded_rows, recorded_steps


@pytest.mark.parametrize(
    "job",
    [
        activity.daily_session_report,
        activity.site_kpi_summary,
        activity.searches_before_first_view,
        activity.event_transitions,
        activity.search_term_attribution,
        activity.search_to_order_funnel,
        activity.recipe_coviews,
        activity.traffic_cube,
        customers.customer_profile,
    ],
)
def test_activity_log_is_scanned_and_parsed_once(spark, awkward_dir, job):
    with recorded_steps(spark) as steps:
        job(spark, awkward_dir).collect()
    assert sum("website_activity" in step for step in steps) == 1
    assert sum(step.count("from_json") for step in steps) == 1


@pytest.mark.parametrize(
    "job",
    [
        activity.rolling_active_users,
        activity.peak_concurrent_sessions,
        activity.robot_sessions,
    ],
)
def test_activity_log_is_scanned_once_with_unused_payload_pruned(
    spark, awkward_dir, job
):
    with recorded_steps(spark) as steps:
        job(spark, awkward_dir).collect()
    (scan,) = [step for step in steps if "website_activity" in step]
    assert "event_details" not in scan


def test_cohort_filters_are_pushed_down(spark, awkward_dir):
    plan = get_final_plan(orders.cohort_orders(spark, awkward_dir))
    assert "EqualTo(o_orderpriority,1-URGENT)" in plan
    assert "EqualTo(c_mktsegment,AUTOMOBILE)" in plan


@pytest.mark.parametrize(
    "job", [orders.top_orders_all_cohorts, delivery.geocode_addresses]
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(job(spark, awkward_dir))
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_lineitem_is_scanned_once_and_filtered_before_shuffle(spark, sample_dir):
    with recorded_steps(spark) as steps, recorded_rows(spark) as row_metrics:
        result_df = orders.top_parts_by_spend(spark, sample_dir)
        assert_matches_sql(result_df, sample_dir, TOP_PARTS_BY_SPEND)
    assert sum("lineitem" in step for step in steps) == 1
    assert row_metrics["shuffled"] < Tables(spark, sample_dir).lineitem.count() / 4


def test_traffic_cube_partition_count_scales_with_input_size(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(audience, "_CUBE_ROWS_PER_TASK", 1000, raising=False)
    with recorded_steps(spark) as steps:
        assert_matches_sql(
            activity.traffic_cube(spark, sample_dir), sample_dir, TRAFFIC_CUBE
        )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(measure#\d+, id#\d+, (\d+)\)", " ".join(steps)
    )
    timestamped_df = Tables(spark, sample_dir).website_activity.dropna(
        subset="event_timestamp"
    )
    assert timestamped_df.count() / int(num_partitions) <= 1000
