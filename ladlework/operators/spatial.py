"""Exact geospatial searches that avoid comparing all pairs of points."""

import functools
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlework.functions.geo import (
    EARTH_RADIUS_METRES,
    distance_metres,
    has_coordinates,
    point,
    unit_vector,
)
from ladlework.operators.columns import with_computed_once
from ladlework.operators.joins import as_small_array, expanding_join, lookup_join
from ladlework.operators.ranking import top_n_per_group
from ladlework.sources.scratch import materialize

_HALF_CIRCUMFERENCE_METRES = math.pi * EARTH_RADIUS_METRES
_SEARCH_RADII_METRES = (20_000, 80_000, 320_000, 1_280_000, _HALF_CIRCUMFERENCE_METRES)
_CHORD_MARGIN = 1e-9
_RADIUS_MARGIN_METRES = 1.0
_POINTS_PER_TASK = 500
_CELL_COLUMNS = ["_cell_x", "_cell_y", "_cell_z"]
_POINT_VECTOR_COLUMNS = ["_x", "_y", "_z"]
_SITE_VECTOR_COLUMNS = ["_site_x", "_site_y", "_site_z"]


def join_within_radius(
    df: DataFrame, sites: DataFrame, radius_metres: float
) -> DataFrame:
    """Join rows (`lat`, `lon`) to the sites (`site_lat`, `site_lon`) within the radius.

    The result has the columns of both sides and `metres`. Points are bucketed into a 3D grid,
    which has no discontinuity at the poles or the antimeridian. The cell width equals the search
    diameter, so each site is replicated to only the eight cells its radius can overlap. Skewed
    cells are split across several tasks.
    """
    chord = 2 * math.sin(
        min(radius_metres, _HALF_CIRCUMFERENCE_METRES) / EARTH_RADIUS_METRES / 2
    )
    max_chord = chord + _CHORD_MARGIN
    cell_width = 2 * max_chord

    point_cells = _with_unit_vector(df, point(), _POINT_VECTOR_COLUMNS).withColumns(
        {
            cell: F.floor(F.col(axis) / cell_width)
            for cell, axis in zip(_CELL_COLUMNS, _POINT_VECTOR_COLUMNS)
        }
    )
    min_cell = [
        F.floor((F.col(axis) - max_chord) / cell_width) for axis in _SITE_VECTOR_COLUMNS
    ]
    candidate_cells = [
        F.struct(
            *[
                (base + offset).alias(cell)
                for base, offset, cell in zip(min_cell, offsets, _CELL_COLUMNS)
            ]
        )
        for offsets in itertools.product((0, 1), repeat=3)
    ]
    site = point("site_lon", "site_lat")
    site_cells = _with_unit_vector(sites, site, _SITE_VECTOR_COLUMNS).select(
        "*", F.inline(F.array(*candidate_cells))
    )

    deltas = [
        F.col(axis) - F.col(site_axis)
        for axis, site_axis in zip(_POINT_VECTOR_COLUMNS, _SITE_VECTOR_COLUMNS)
    ]
    chord_distance = F.sqrt(sum(delta * delta for delta in deltas))
    metres = distance_metres(point(), site)
    # Chord distance needs no trigonometry, so only borderline pairs need the great-circle check.
    is_within_radius = (chord_distance < chord - _CHORD_MARGIN) | (
        (chord_distance <= max_chord) & (metres <= radius_metres)
    )
    pairs = expanding_join(
        point_cells, site_cells, _CELL_COLUMNS, rows_per_task=_POINTS_PER_TASK
    ).filter(is_within_radius)
    return pairs.select(*df.columns, *sites.columns, metres.alias("metres"))


def with_nearest_sites(df: DataFrame, sites: DataFrame, k: int = 1) -> DataFrame:
    """Add `nearest`: an array of (`metres`, `site_id`) for the `k` sites closest to each row.

    `df` has `lat` and `lon`; `sites` has `site_id`, `site_lat` and `site_lon`. A site with several
    points counts once, at its closest point. Ties are broken by lowest id. The array is shorter if
    there are fewer than `k` sites with coordinates, and null for a row without coordinates.

    Small site tables are searched by brute force, with no shuffle. Larger ones use a grid index.
    """
    sites = sites.select("site_id", "site_lat", "site_lon").dropna()
    sites_array = as_small_array(sites)
    if sites_array is None:
        nearest_by_point = _nearest_by_expanding_radius(
            df.select("lat", "lon").dropna().distinct(), sites, k
        )
        matched = lookup_join(df, nearest_by_point, ["lat", "lon"], "left")
    else:
        matched = _nearest_by_brute_force(df, sites_array, k)
    nearest = F.when(has_coordinates(point()), F.col("nearest"))
    return matched.select(*df.columns, nearest.alias("nearest"))


def diameters(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `point_count` and maximum pairwise distance in `metres` per multi-point group.

    `points` holds distinct rows of the keys, `lat` and `lon`. The maximum distance from a group's
    outermost point to any other is a lower bound on its diameter. By the triangle inequality, only
    points near the group's boundary can be farther apart, so only those are compared.
    """
    keys = list(keys)
    centroids = points.groupBy(*keys).agg(
        F.count("*").alias("point_count"),
        point(F.avg("lon"), F.avg("lat")).alias("centre"),
    )
    group_points = materialize(
        points.join(centroids.filter(F.col("point_count") > 1), keys).select(
            *keys,
            "point_count",
            point().alias("here"),
            distance_metres(point(), F.col("centre")).alias("offset"),
        )
    )
    outermost_points = group_points.groupBy(*keys).agg(
        F.max(F.struct("offset", "here")).alias("outlier")
    )
    distance_to_outermost = distance_metres(F.col("here"), F.col("outlier.here"))
    thresholds = (
        group_points.join(outermost_points, keys)
        .groupBy(*keys)
        .agg(
            F.max(
                distance_to_outermost - F.col("outlier.offset") - _RADIUS_MARGIN_METRES
            ).alias("rim_offset")
        )
    )
    candidates = materialize(
        group_points.join(thresholds, keys).filter(
            F.col("offset") >= F.col("rim_offset")
        )
    )
    right_candidates = candidates.select(*keys, F.col("here").alias("there"))
    return (
        expanding_join(
            candidates, right_candidates, keys, rows_per_task=_POINTS_PER_TASK
        )
        .groupBy(*keys, "point_count")
        .agg(F.max(distance_metres(F.col("here"), F.col("there"))).alias("metres"))
    )


def _nearest_by_brute_force(df: DataFrame, sites_array: Column, k: int) -> DataFrame:
    def compute_site_distance(site: Column) -> Column:
        metres = distance_metres(point(), point(site["site_lon"], site["site_lat"]))
        return F.struct(metres.alias("metres"), site["site_id"].alias("site_id"))

    def take_k_distinct_sites(sorted_sites: Column) -> Column:
        site_ids = sorted_sites["site_id"]
        return F.transform(
            F.slice(F.array_distinct(site_ids), 1, k),
            lambda site_id: F.element_at(
                sorted_sites, F.array_position(site_ids, site_id).cast("int")
            ),
        )

    sorted_sites = F.sort_array(F.transform(sites_array, compute_site_distance))
    if k == 1:
        return with_computed_once(df, "nearest", F.slice(sorted_sites, 1, 1))
    ranked = with_computed_once(df, "nearest", sorted_sites)
    return with_computed_once(
        ranked, "nearest", take_k_distinct_sites(F.col("nearest"))
    )


def _nearest_by_expanding_radius(
    points: DataFrame, sites: DataFrame, k: int
) -> DataFrame:
    """Find the `k` nearest sites, expanding the radius for points with fewer than `k` matches."""
    sites = materialize(sites.distinct())
    results = []
    for radius in _SEARCH_RADII_METRES:
        points = materialize(points)
        candidates = (
            join_within_radius(points, sites, radius)
            .groupBy("lat", "lon", "site_id")
            .agg(F.min("metres").alias("metres"))
        )
        nearest = (
            top_n_per_group(candidates, ["lat", "lon"], ["metres", "site_id"], k)
            .groupBy("lat", "lon")
            .agg(
                F.sort_array(F.collect_list(F.struct("metres", "site_id"))).alias(
                    "nearest"
                )
            )
        )
        if radius < _HALF_CIRCUMFERENCE_METRES:
            nearest = nearest.filter(F.size("nearest") == k)
        results.append(materialize(nearest))
        points = points.join(results[-1], ["lat", "lon"], "left_anti")
        if points.isEmpty():
            break
    return functools.reduce(DataFrame.unionByName, results)


def _with_unit_vector(
    df: DataFrame, location: Column, output_columns: list[str]
) -> DataFrame:
    return df.filter(has_coordinates(location)).withColumns(
        dict(zip(output_columns, unit_vector(location)))
    )
