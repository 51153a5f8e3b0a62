"""Check that approximate aggregations stay within their documented error bounds."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ladlework import streaming
from ladlework.plans import activity, menu
from ladlework.plans.activity.estimates import (
    daily_reach_sketches,
    estimate_frequent_terms,
    estimate_reach_by_period,
)
from ladlework.plans.activity.sql import PARSED_ROWS, SESSION_DAY_DURATIONS
from ladlework.plans.menu.sql import CUSTOMER_TAGS
from ladlework.plans.menu.tags import estimate_audience_overlaps
from tests.support.brute_force import collect_sets_by_key
from tests.support.compare import collect_rows, fetch_sql_rows


def approx_estimate(exact, scale=None):
    return pytest.approx(exact, abs=max(3, 0.05 * (exact if scale is None else scale)))


def test_site_reach(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT grain, date_trunc(grain, event_timestamp)::DATE,
                  count(DISTINCT session_id), count(DISTINCT user_id)
           FROM website_activity, unnest(['day', 'week', 'month']) AS grains(grain)
           WHERE event_timestamp IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    expected = [
        (*period, approx_estimate(sessions), approx_estimate(users))
        for *period, sessions, users in exact
    ]
    assert (
        sorted(collect_rows(streaming.approx_site_reach(spark, data_dir))) == expected
    )


def test_site_reach_at_high_cardinality(spark):
    events_df = spark.range(600_000).select(
        (F.col("id") % 400_000).cast("string").alias("session_id"),
        F.lit(None).cast("bigint").alias("user_id"),
        F.expr("make_timestamp_ntz(2024, 1, 1 + id div 300000, 0, 0, 0)").alias(
            "event_timestamp"
        ),
    )
    reach_df = estimate_reach_by_period(daily_reach_sketches(events_df)).drop(
        "period_start"
    )
    assert sorted(collect_rows(reach_df)) == [
        ("day", approx_estimate(300_000), 0),
        ("day", approx_estimate(300_000), 0),
        ("month", approx_estimate(400_000), 0),
        ("week", approx_estimate(400_000), 0),
    ]


def test_session_length_quantiles(spark, data_dir):
    lengths_by_day = dict(
        fetch_sql_rows(
            data_dir,
            f"""SELECT event_day, list_sort(list(session_length)) FROM ({SESSION_DAY_DURATIONS})
                WHERE session_id IS NOT NULL GROUP BY ALL""",
        )
    )
    rows = collect_rows(activity.approx_session_length_quantiles(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(lengths_by_day)
    for day, count, *estimates in rows:
        assert count == len(lengths_by_day[day])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                i
                for i, length in enumerate(lengths_by_day[day], start=1)
                if length == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_dominant_terms(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        term for term, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for term, estimate in estimates.items():
        assert exact_counts[term] >= 0.004 * total
        assert abs(estimate - exact_counts[term]) <= 0.001 * total


def test_frequent_searches(spark, data_dir):
    exact_counts = fetch_sql_rows(
        data_dir,
        f"""SELECT term, count(*) FROM ({PARSED_ROWS})
            WHERE event_name = 'search' AND term IS NOT NULL GROUP BY ALL""",
    )
    estimates = collect_rows(activity.approx_frequent_searches(spark, data_dir))
    assert_dominant_terms(dict(estimates), dict(exact_counts))


def test_frequent_searches_with_long_tail_distribution(spark):
    bucket = F.col("id") % 10_000
    term = (
        F.when(bucket < 50, "just in")
        .when(bucket < 89, "just out")
        .otherwise(F.hex("id"))
    )
    searches_df = spark.range(200_000).select(
        F.lit("search").alias("event"), term.alias("query")
    )
    events_df = searches_df.select(F.to_json(F.struct("*")).alias("event_details"))
    exact_counts = Counter(query.lower() for _, query in searches_df.collect())
    assert_dominant_terms(
        dict(collect_rows(estimate_frequent_terms(events_df))), exact_counts
    )


def test_tag_audience_overlap(spark, data_dir):
    customers_by_tag = collect_sets_by_key(
        fetch_sql_rows(data_dir, f"SELECT tag, customer_id FROM ({CUSTOMER_TAGS})")
    )
    expected = [
        (
            a,
            b,
            approx_estimate(union_size),
            approx_estimate(len(customers_by_tag[a] & customers_by_tag[b]), union_size),
        )
        for a, b in itertools.combinations(sorted(customers_by_tag), 2)
        for union_size in [len(customers_by_tag[a] | customers_by_tag[b])]
    ]
    assert (
        sorted(collect_rows(menu.approx_tag_audience_overlap(spark, data_dir)))
        == expected
    )


def test_tag_audience_overlap_at_high_cardinality(spark):
    def make_audience(tag, start, end):
        return spark.range(start, end).toDF("customer_id").withColumn("tag", F.lit(tag))

    customer_tags_df = make_audience("a", 0, 300_000).union(
        make_audience("b", 200_000, 400_000)
    )
    expected = ("a", "b", approx_estimate(400_000), approx_estimate(100_000, 400_000))
    assert collect_rows(estimate_audience_overlaps(customer_tags_df)) == [expected]
