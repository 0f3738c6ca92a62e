"""Hexagonal grid index shared by all geospatial jobs.

Points are projected onto a plane that is true to scale at latitude 45 and tiled with pointy-top
hexagons. Cell ids are 'resolution:q:r' in axial coordinates, so neighbours, centre and boundary can be
computed from the id alone. Edge length is 25 m at resolution 11 and scales by sqrt(7) per coarser level.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.functions.sphere import is_valid_coordinate

REGIONAL, LOCAL, FINE = 7, 9, 11
NEIGHBOUR_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1))

_METRES_PER_LATITUDE = 111_320.0
_METRES_PER_LONGITUDE = 111_320.0 * math.cos(math.radians(45))
_FINE_EDGE_METRES = 25.0


def _edge_length_metres(resolution: Column) -> Column:
    return F.pow(F.lit(math.sqrt(7)), FINE - resolution) * _FINE_EDGE_METRES


def format_cell(resolution: Column, q: Column, r: Column) -> Column:
    return F.concat_ws(":", resolution, q, r)


def parse_cell(cell: ColumnOrName) -> tuple[Column, Column, Column]:
    """Parse a cell id into (resolution, q, r)."""
    parts = F.split(cell, ":").cast("array<int>")
    return parts[0], parts[1], parts[2]


def point_to_cell(
    resolution: int | Column,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> Column:
    """Return the id of the cell with the nearest centre (ties go west), or null for invalid coordinates."""
    resolution = F.lit(resolution)
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    edge_length = _edge_length_metres(resolution)
    x = longitude * _METRES_PER_LONGITUDE / (edge_length * math.sqrt(3))
    y = latitude * _METRES_PER_LATITUDE / edge_length
    # Hexagon edges lie on three families of parallel lines; the three strip indices identify the cell.
    diff_strip = F.ceil(x - y)
    sum_strip = F.ceil(x + y)
    vertical_strip = 1 - F.ceil(x * 2)
    q = F.rint((diff_strip - vertical_strip) / 3).cast("long")
    r = F.rint((sum_strip - diff_strip) / 3).cast("long")
    return F.when(
        is_valid_coordinate(latitude, longitude), format_cell(resolution, q, r)
    )


def cell_ring(cell: ColumnOrName, k: int = 1) -> Column:
    """Return the ids of all cells within ``k`` steps (the k-ring), including ``cell``; empty for a null cell."""
    resolution, q, r = parse_cell(cell)
    offsets = range(-k, k + 1)
    ring = [
        format_cell(resolution, q + dq, r + dr)
        for dq in offsets
        for dr in offsets
        if abs(dq + dr) <= k
    ]
    return F.array_remove(F.array(*ring), "")


def _point(
    cell: ColumnOrName, dx: Column | float, dy: Column | float
) -> tuple[Column, Column]:
    """Return the latitude and longitude at an offset from the cell centre, measured in edge lengths."""
    resolution, q, r = parse_cell(cell)
    edge_length = _edge_length_metres(resolution)
    x = ((q + r / 2) * math.sqrt(3) + dx) * edge_length
    y = (r * 1.5 + dy) * edge_length
    return y / _METRES_PER_LATITUDE, x / _METRES_PER_LONGITUDE


def cell_centre(cell: ColumnOrName) -> tuple[Column, Column]:
    """Return the latitude and longitude of the cell centre."""
    return _point(cell, 0.0, 0.0)


def cell_boundary(cell: ColumnOrName) -> Column:
    """Return the six vertices as 'latitude,longitude', anticlockwise from 30 degrees; empty for a null cell."""

    def format_vertex(angle: Column) -> Column:
        coordinates = _point(cell, F.cos(angle), F.sin(angle))
        return F.concat_ws(",", *[value.cast("decimal(12,6)") for value in coordinates])

    angles = F.lit([math.radians(degrees) for degrees in range(30, 360, 60)])
    return F.array_remove(F.transform(angles, format_vertex), "")
