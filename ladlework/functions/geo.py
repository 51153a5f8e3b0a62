"""Points and great-circle distances. A point is a struct of `lon` and `lat` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName, as_column
from ladlework.functions.numbers import round_to_bigint

# Mean Earth radius and the rounded mile conversion factor used in reports.
EARTH_RADIUS_METRES = 6_371_008.8
METRES_PER_MILE = 1609


def point(lon: ColumnOrName = "lon", lat: ColumnOrName = "lat") -> Column:
    """Build a point struct from longitude and latitude."""
    return F.struct(as_column(lon).alias("lon"), as_column(lat).alias("lat"))


def has_coordinates(location: Column) -> Column:
    """Check that neither coordinate is null or NaN."""
    return F.nanvl(location["lat"] + location["lon"], F.lit(None)).isNotNull()


def distance_metres(a: Column, b: Column) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is missing."""
    sin_half_dlat = F.sin(F.radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["lon"] - a["lon"]) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * sin_half_dlon**2
    )
    # Clamp to 1: floating-point error can push antipodal points just outside the domain of asin.
    central_angle = 2 * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0))))
    return F.when(
        has_coordinates(a) & has_coordinates(b), central_angle * EARTH_RADIUS_METRES
    )


def miles(metres: ColumnOrName) -> Column:
    """Convert metres to miles without rounding."""
    return as_column(metres) / METRES_PER_MILE


def to_rounded_miles(metres: ColumnOrName) -> Column:
    """Convert metres to whole miles, rounding half up."""
    return round_to_bigint(miles(metres))


def unit_vector(location: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Cartesian (x, y, z) coordinates on the unit sphere."""
    lat = F.radians(location["lat"])
    lon = F.radians(location["lon"])
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
