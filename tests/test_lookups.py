"""Check lookup jobs against hand-computed results, with missing keys and duplicate city rows."""

import math
from datetime import datetime
from decimal import Decimal

import pytest

from ladlework.functions.geo import EARTH_RADIUS_METRES
from ladlework.plans import activity, delivery, lookups
from tests.support.compare import assert_same_rows
from tests.support.tables import make_city, event, write_tables

TWO_DEGREES_IN_MILES = math.radians(2) * EARTH_RADIUS_METRES / 1609
DAY = datetime(1995, 1, 1)
DATE = DAY.date()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    chicago_rows = [make_city("CHICAGO", "IL", lat, 0) for lat in (0, 0, 3, None)]
    other_cities = [
        make_city("GARY", "IN", 2, 0),
        make_city(None, "IN", 5, 0),
        make_city("NOWHERE", " ", 6, 0),
    ]
    incomplete_places = [(None, None), ("", " "), ("Gary", None)] * 3
    searches = [event(key, "a", "1995-01-01", "search") for key in (1, 2)]
    views = [
        event(key, "a", "1995-01-01", "view_recipe", recipe_id="r") for key in (3, 4, 5)
    ]
    return write_tables(
        tmp_path_factory.mktemp("lookups"),
        us_cities=chicago_rows + other_cities,
        supplier_info=[(1, "Depot", "Chicago", "IL")],
        customer_data=[(key, None, None, None) for key in (1, 2, 3)],
        customer_address=[(1, "Gary", "in"), (2, " gary", "IN"), (3, "Chicago", "IL")]
        + [(9, *place) for place in incomplete_places],
        orders=[
            (n, customer_id, 10.0 * n, DAY, None)
            for n, customer_id in enumerate([7, 7, None, None], 1)
        ],
        lineitem=[
            (n, part_id, 1, 1.0, 10.0 * n)
            for n, part_id in enumerate([5, 5, 5, 5, None], 1)
        ],
        website_activity=searches + views,
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (lookups.most_common_place, [("GARY", "IN", 2)]),
        (lookups.largest_order_prices, [(7, 20.0, 10.0, None)]),
        (
            lookups.largest_order_details,
            [(7, 2, DATE, 20.0, 1, DATE, 10.0, None, None, None)],
        ),
        (
            lookups.dearest_lines_per_part,
            [(5, 4, 40.0, 1), (5, 3, 30.0, 2), (5, 2, 20.0, 3)],
        ),
        (
            lookups.miles_to_chicago,
            [(1, TWO_DEGREES_IN_MILES), (2, TWO_DEGREES_IN_MILES), (3, 0.0)],
        ),
        (lookups.supplier_reach, [(1, 3, 3, 3)]),
        (delivery.nearest_facility, [("CHICAGO", "IL", 1, 0), ("GARY", "IN", 1, 69)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_lookup(spark, folder, job, expected):
    assert_same_rows(job(spark, folder), expected)


def test_weighted_search_counts_use_decimal_to_avoid_overflow(spark, folder):
    weighted_df = activity.weighted_search_counts(spark, folder)
    assert dict(weighted_df.dtypes)["num_search_events"] == "decimal(38,0)"
    assert_same_rows(weighted_df, [(DATE, "a", Decimal(6))])
