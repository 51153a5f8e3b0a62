"""Small hand-computed test cases covering intended behavior that could be mistaken for bugs.

All customer names and emails are synthetic.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ladlework.plans import activity, customers, delivery, orders
from ladlework.plans.delivery.suppliers import build_nearest_supplier_report
from ladlework.plans.orders.report import build_recent_customer_report
from ladlework.sources.tables import Tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_city, event, write_tables

ACCOUNTS = [
    (1, "Ann", "Zed", "z@example.com"),
    (2, "Bo", "Ash", "a@example.com"),
    (3, "Cy", "Elm", "e@example.com"),
    (4, "Di", "Fir", "f@example.com"),
]


def test_southernmost_point_strict_supplier_match_and_ties(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customer_data=ACCOUNTS,
        us_cities=[
            make_city("ALPHA", "KY", 0, 0),
            make_city("ALPHA", "KY", 5, 0),
            make_city("BETA", "KY", 0, 4),
            make_city("DELTA", "KY", 0, -4),
            make_city("GAMMA", "KY", 0, 10),
        ],
        supplier_info=[
            (1, "B", "beta", "KY"),
            (2, "D", "delta", "KY"),
            (3, "A", " alpha", "KY"),
        ],
        customer_address=[
            (1, " alpha ", "ky"),
            (2, "Gamma", "KY"),
            (3, "Nowhere", "KY"),
        ],
    )
    assert collect_rows(delivery.nearest_supplier(spark, data_dir)) == [
        (*ACCOUNTS[1], 1, "B", 415),
        (*ACCOUNTS[0], 1, "B", 276),
    ]
    assert collect_rows(delivery.served_customer_count(spark, data_dir)) == [(2,)]


def test_nearest_supplier_supports_string_ids(spark, awkward_dir):
    def with_string_ids(df):
        id_columns = {"customer_id", "supplier_id"} & set(df.columns)
        return df.withColumns({name: F.lpad(name, 12, "0") for name in id_columns})

    tables = Tables(spark, awkward_dir)
    inputs = [
        tables.customer_data,
        tables.customer_address,
        tables.us_cities,
        tables.supplier_info,
    ]
    expected = collect_rows(with_string_ids(build_nearest_supplier_report(*inputs)))
    assert (
        collect_rows(build_nearest_supplier_report(*map(with_string_ids, inputs)))
        == expected
    )


def test_no_customers_are_served_without_matched_supplier(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customer_data=ACCOUNTS,
        us_cities=[make_city("ALPHA", "KY", 0, 0)],
        supplier_info=[(1, "A", "Alpha", "ky")],
        customer_address=[(1, "Alpha", "KY")],
    )
    assert collect_rows(delivery.nearest_supplier(spark, data_dir)) == []
    assert collect_rows(delivery.served_customer_count(spark, data_dir)) == [(0,)]
    assert collect_rows(delivery.supplier_outage_fallback(spark, data_dir)) == [
        (1, None, None, None)
    ]
    assert collect_rows(delivery.capacitated_supplier_assignment(spark, data_dir)) == []


def test_preferences_rank_by_raw_text_and_keep_duplicates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customer_data=ACCOUNTS,
        us_cities=[make_city("ALPHA", "KY", 0, 0)],
        customer_address=[(key, "Alpha", "KY") for key in (1, 2, 3)],
        recipe_tags=[(1, " zesty"), (2, "apple"), (3, "bean"), (4, "corn")],
        customer_survey=[
            *[(1, tag, True) for tag in (1, 2, 3, 4)],
            *[(2, 3, True), (2, 3, True), (2, 2, False), (3, 2, False)],
        ],
        recipe=[
            ("a", "Soup", [], [" zesty"]),
            ("b", "Pie", [], ['"zesty"', "apple"]),
            ("c", "Toast", [], []),
        ],
    )
    assert collect_rows(customers.recipe_recommendations(spark, data_dir)) == [
        (2, "Bo", "a@example.com", "bean", "bean", None, None),
        (1, "Ann", "z@example.com", "zesty", "apple", "bean", "Pie"),
    ]


@pytest.mark.parametrize("gary_is_listed", [True, False])
def test_affected_customers_keeps_duplicates_from_join_fanout(
    spark, tmp_path, gary_is_listed
):
    data_dir = write_tables(
        tmp_path,
        customer_data=ACCOUNTS,
        us_cities=[
            make_city("CHICAGO", "IL", 0, 0),
            make_city("GARY" if gary_is_listed else "Gary", "IN", 0, 3),
            make_city("CONCORD", "KY", 0, 7),
            make_city("CONCORD", "KY", 0, 9),
            make_city("CONCORD", "CA", 0, 1),
        ],
        customer_address=[
            (key, "Concord", state)
            for key, state in enumerate(["KY", "ky", "CA", "KY"], start=1)
        ],
        customer_survey=[(1, 1, True), (1, None, True), (2, 1, True), (3, 1, True)],
    )
    joined_rows = [
        ("Ann Zed", "Concord", "KY", 2, *miles) for miles in [(484, 276), (622, 415)]
    ]
    expected = joined_rows * 2 if gary_is_listed else []
    assert_same_rows(delivery.affected_customers(spark, data_dir), expected)

    nearest_store = ("GARY", 276) if gary_is_listed else ("CHICAGO", 484)
    contacts = [(key, ACCOUNTS[key - 1][3], *nearest_store) for key in (1, 2, 4)]
    assert_same_rows(delivery.affected_customer_contacts(spark, data_dir), contacts)


def test_search_count_definitions_differ_across_reports(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        website_activity=[
            event(1, "a", "2024-01-01 10:00:00.900", "search"),
            event(1, "a", "2024-01-01 10:00:00.900", "search", retry=1),
            event(2, "a", "2024-01-01 10:00:10", "view_recipe", recipe_id="r1"),
            event(3, "a", "2024-01-01 10:00:20", "search"),
            event(4, "a", "2024-01-01 10:00:30.100", "view_recipe", recipe_id="r2"),
            event(5, "b", "2024-01-01 23:59:50", "share", recipe_id="r2"),
            event(6, "b", "2024-01-02 00:00:10", "search"),
            event(7, "c", "2024-01-01 12:00:00", "search"),
        ],
    )
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    assert collect_rows(activity.daily_session_report(spark, data_dir)) == [
        (day1, 3, 10.0, "r2", 2.0)
    ]
    assert dict(collect_rows(activity.site_kpi_summary(spark, data_dir))) == {
        "unique_sessions": "3",
        "avg_session_length_in_seconds": "16.666667",
        "avg_number_of_search_events": "2.500000",
        "most_viewed_recipe": "r2",
    }
    weighted_counts = [(day1, "a", 4), (day1, "b", 0), (day2, "b", 1)]
    assert_same_rows(activity.weighted_search_counts(spark, data_dir), weighted_counts)
    assert_same_rows(
        activity.converting_session_searches(spark, data_dir), [("a", 2), ("b", 1)]
    )
    searches_before_view = activity.searches_before_first_view(spark, data_dir).drop(
        "first_view_at"
    )
    assert_same_rows(searches_before_view, [("a", 1), ("b", 0)])


def test_line_items_and_last_order_date_use_all_cohort_orders(spark, tmp_path):
    order_headers = [
        (1, 300, "1-URGENT"),
        (1, 400, "1-URGENT"),
        (1, 200, "1-URGENT"),
        (1, 200, "1-URGENT"),
        (1, 900, "5-LOW"),
        (2, 50, "1-URGENT"),
        (3, 70, "1-URGENT"),
    ]
    data_dir = write_tables(
        tmp_path,
        customer=[(1, "AUTOMOBILE"), (2, "AUTOMOBILE"), (3, "BUILDING")],
        orders=[
            (key, customer_key, price, datetime(1995, key, 1), priority)
            for key, (customer_key, price, priority) in enumerate(
                order_headers, start=1
            )
        ],
        lineitem=[
            (1, 10, 1, 2, 80),
            (4, 10, 1, 1, 90),
            (5, 11, 1, 3, 999),
            (7, 12, 1, 1, 10),
        ],
    )
    null_part = (None, None, None)
    assert collect_rows(orders.urgent_order_report(spark, data_dir)) == [
        (1, date(1995, 4, 1), "2,1,3", 900, 10, 1, 90, 10, 2, 80, *null_part)
    ]
    assert collect_rows(orders.top_parts_by_spend(spark, data_dir)) == [
        (1, 10, 3, 170, *null_part * 2)
    ]


def test_order_report_skips_many_recent_customers_without_line_items(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customer=[(key, "AUTOMOBILE") for key in range(1, 21)],
        orders=[
            (key, key, 1, datetime(1995, 1, key), "1-URGENT") for key in range(1, 21)
        ],
        lineitem=[(key, 1, 1, 1, 1) for key in (1, 2, 20)],
    )
    tables = Tables(spark, data_dir)
    report = build_recent_customer_report(
        tables.customer, tables.orders, tables.lineitem, limit=2
    )
    assert [row.customer_key for row in report.collect()] == [20, 2]


def test_concurrent_sessions_include_endpoints_and_span_midnight(spark, tmp_path):
    timestamps = {
        "a": ["2024-01-01 10:00", "2024-01-01 11:00"],
        "b": ["2024-01-01 11:00", "2024-01-03 08:00"],
    }
    rows = [
        event(1, session, ts, "page_view")
        for session in timestamps
        for ts in timestamps[session]
    ]
    peaks = activity.peak_concurrent_sessions(
        spark, write_tables(tmp_path, website_activity=rows)
    )
    assert_same_rows(
        peaks,
        [
            (date(2024, 1, 1), 2, datetime(2024, 1, 1, 11)),
            (date(2024, 1, 3), 1, datetime(2024, 1, 3)),
        ],
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (delivery.nearest_supplier, ["last_name", "first_name"]),
        (customers.recipe_recommendations, ["email"]),
        (delivery.affected_customers, ["customer_name"]),
    ],
)
def test_reports_are_sorted_with_nulls_last(spark, awkward_dir, job, columns):
    rows = job(spark, awkward_dir).collect()
    sort_keys = [[(row[name] is None, row[name]) for name in columns] for row in rows]
    assert len(sort_keys) > 10
    assert sort_keys == sorted(sort_keys)


def test_order_report_is_sorted_by_last_order_date_descending(spark, sample_dir):
    dates = [
        row.last_order_date
        for row in orders.urgent_order_report(spark, sample_dir).collect()
    ]
    assert len(dates) == 100
    assert dates == sorted(dates, reverse=True)
