"""Spherical geometry with geographic coordinates represented as unit vectors.

Chord length between unit vectors gives the same ordering as great-circle distance, needs no
trigonometry per pair, and has no special cases at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_coordinate(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether both coordinates are in range; never true for null or NaN."""
    return as_column(latitude).between(-90.0, 90.0) & as_column(longitude).between(
        -180.0, 180.0
    )


def unit_vector(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Convert a latitude and longitude to a unit vector, as a struct of x, y and z."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        F.sin(lat_rad).alias("z"),
    )


def squared_chord(left: ColumnOrName, right: ColumnOrName) -> Column:
    left, right = as_column(left), as_column(right)
    dx, dy, dz = (left[axis] - right[axis] for axis in AXES)
    return dx * dx + dy * dy + dz * dz


def squared_chord_to_metres(squared_chord_length: ColumnOrName) -> Column:
    """Convert a squared chord length on the unit sphere to a great-circle distance in metres."""
    half_chord = F.sqrt(squared_chord_length) / 2
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_METRES
    )


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / EARTH_RADIUS_METRES, math.pi) / 2)
