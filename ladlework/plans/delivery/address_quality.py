"""Address quality checks: validation status, spelling corrections and ambiguous matches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.geo import has_coordinates, miles, point
from ladlework.operators.joins import lookup_join
from ladlework.operators.spatial import diameters
from ladlework.operators.spelling import find_closest_spellings
from ladlework.plans.delivery.places import (
    PLACE_COLUMNS,
    normalize_gazetteer,
    with_place_keys,
)
from ladlework.sources.files import Folder
from ladlework.sources.scratch import materialize, new_scratch_path
from ladlework.sources.tables import Tables

ACCEPTED_TABLE = "accepted_addresses"
QUARANTINE_TABLE = "rejected_addresses"


def with_address_status(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a validation `status` and the matched place's `point_count` to every address.

    The status is the first that applies of `missing`, `unknown_state`, `unknown_city`,
    `ambiguous` (the place has several points) and `valid`.
    """
    gazetteer = normalize_gazetteer(cities)
    states = gazetteer.select("state_abbr", F.lit(True).alias("known_state")).distinct()
    places = gazetteer.groupBy(*PLACE_COLUMNS).agg(
        F.count_distinct("lat", "lon").alias("points")
    )
    joined = lookup_join(with_place_keys(addresses), states, ["state_abbr"], "left")
    joined = lookup_join(
        joined, places.filter(_has_city_and_state()), PLACE_COLUMNS, "left"
    )
    status = (
        F.when(~_has_city_and_state(), "missing")
        .when(F.col("known_state").isNull(), "unknown_state")
        .when(F.col("points").isNull(), "unknown_city")
        .when(F.col("points") > 1, "ambiguous")
        .otherwise("valid")
    )
    return joined.select(
        *addresses.columns,
        status.alias("status"),
        F.zeroifnull("points").alias("point_count"),
    )


def suggest_city_corrections(
    addresses: DataFrame, cities: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmatched place with the closest city spelling in the same state, if any."""
    known_places = (
        normalize_gazetteer(cities)
        .select(*PLACE_COLUMNS)
        .filter(_has_city_and_state())
        .distinct()
    )
    unmatched = materialize(
        lookup_join(
            with_place_keys(addresses).filter(_has_city_and_state()),
            known_places,
            PLACE_COLUMNS,
            "left_anti",
        )
        .groupBy(F.col("city_name").alias("typed"), "state_abbr")
        .agg(F.count("*").alias("address_rows"))
    )
    corrections = find_closest_spellings(
        unmatched,
        known_places.withColumnRenamed("city_name", "known"),
        ["state_abbr"],
        max_edits,
    )
    return unmatched.join(corrections, ["typed", "state_abbr"], "left").select(
        F.col("typed").alias("typed_city"),
        F.col("state_abbr").alias("typed_state"),
        "address_rows",
        F.col("known").alias("suggested_city"),
        F.col("edits").cast("bigint").alias("edit_distance"),
    )


def find_ambiguous_places(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return places with multiple points, with their maximum spread in miles and customer count."""
    points = (
        normalize_gazetteer(cities)
        .dropna(subset=PLACE_COLUMNS)
        .filter(has_coordinates(point()))
        .distinct()
    )
    places = materialize(diameters(points, PLACE_COLUMNS))
    customer_counts = (
        lookup_join(with_place_keys(addresses), places, PLACE_COLUMNS, "left_semi")
        .groupBy(*PLACE_COLUMNS)
        .agg(F.count_distinct("customer_id").alias("customer_count"))
    )
    return places.join(customer_counts, PLACE_COLUMNS, "left").select(
        *PLACE_COLUMNS,
        "point_count",
        miles("metres").alias("spread_miles"),
        F.zeroifnull("customer_count").alias("customer_count"),
    )


def address_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted addresses to one table and quarantine the rest with a rejection reason."""
    tables = Tables(spark, data_dir)
    output = Folder(spark, output_dir or new_scratch_path(spark, "addresses"))
    validated = with_address_status(tables.customer_address, tables.us_cities)
    is_accepted = F.col("status").isin("valid", "ambiguous")
    for table_name, condition in (
        (ACCEPTED_TABLE, is_accepted),
        (QUARANTINE_TABLE, ~is_accepted),
    ):
        if not output.holds(table_name):
            output.publish_table(table_name, validated.filter(condition))
    return output.read_table(ACCEPTED_TABLE).unionByName(
        output.read_table(QUARANTINE_TABLE)
    )


def address_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended city for misspelled addresses, to recover rejected customers."""
    tables = Tables(spark, data_dir)
    return suggest_city_corrections(tables.customer_address, tables.us_cities)


def ambiguous_place_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ambiguous places, their spread and how many customers may be geocoded incorrectly."""
    tables = Tables(spark, data_dir)
    return find_ambiguous_places(tables.customer_address, tables.us_cities)


def _has_city_and_state() -> Column:
    return F.coalesce(
        (F.col("city_name") != "") & (F.col("state_abbr") != ""), F.lit(False)
    )
