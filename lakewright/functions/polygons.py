"""Planar polygons, represented as arrays of rings, each an array of edges. The first ring is the exterior."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_POINT = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_RING = rf"\s*+\({_POINT}(?:,{_POINT}){{3,}}+\)\s*+"
_POLYGON = rf"(?i)\A\s*+POLYGON\s*+\({_RING}(?:,{_RING})*+\)\s*+\z"
_PART = rf"\s*+\({_RING}(?:,{_RING})*+\)\s*+"
_MULTIPOLYGON = rf"(?i)\A\s*+MULTIPOLYGON\s*+\({_PART}(?:,{_PART})*+\)\s*+\z"


def split_multipolygon(wkt: ColumnOrName) -> Column:
    """Split a well-formed WKT MULTIPOLYGON into POLYGON strings; wrap any other input in a one-element array."""
    parts = F.transform(
        F.regexp_extract_all(wkt, F.lit(f"({_PART})")),
        lambda part: F.concat(F.lit("POLYGON"), part),
    )
    return F.when(as_column(wkt).rlike(_MULTIPOLYGON), parts).otherwise(F.array(wkt))


def parse_polygon_vertices(wkt: ColumnOrName) -> Column:
    """Parse a WKT POLYGON into [x, y] vertices per ring; null if malformed or a ring has fewer than four points."""
    rings = F.regexp_extract_all(
        F.regexp_substr(wkt, F.lit(_POLYGON)), F.lit(r"\(([^()]+)\)")
    )

    def parse_vertex(point: Column) -> Column:
        return F.regexp_extract_all(point, F.lit(r"(\S+)")).cast("array<double>")

    return F.transform(
        rings, lambda ring: F.transform(F.split(ring, ","), parse_vertex)
    )


def is_closed(vertices: ColumnOrName) -> Column:
    """Check whether the first and last vertices of every ring are equal."""
    return F.forall(vertices, lambda ring: ring[0] == F.element_at(ring, -1))


def bounding_box(vertices: ColumnOrName) -> dict[str, Column]:
    """Return the west, east, south and north bounds of the exterior ring."""
    exterior = as_column(vertices)[0]
    xs = F.transform(exterior, lambda vertex: vertex[0])
    ys = F.transform(exterior, lambda vertex: vertex[1])
    return {
        "west": F.array_min(xs),
        "east": F.array_max(xs),
        "south": F.array_min(ys),
        "north": F.array_max(ys),
    }


def polygon_edges(vertices: ColumnOrName) -> Column:
    """Convert each ring to edges from (x1, y1) to (x2, y2), the format ``strictly_contains`` expects."""

    def make_edge(start: Column, end: Column) -> Column:
        return F.struct(
            start[0].alias("x1"),
            start[1].alias("y1"),
            end[0].alias("x2"),
            end[1].alias("y2"),
        )

    def ring_to_edges(ring: Column) -> Column:
        num_edges = F.size(ring) - 1
        return F.zip_with(
            F.slice(ring, 1, num_edges), F.slice(ring, 2, num_edges), make_edge
        )

    return F.transform(vertices, ring_to_edges)


def strictly_contains(rings: ColumnOrName, x: ColumnOrName, y: ColumnOrName) -> Column:
    """Check by ray casting whether a point is inside the exterior ring, outside all holes and not on a boundary."""
    x, y = as_column(x), as_column(y)

    def update_side(side: Column, edge: Column) -> Column:
        """Update ``side`` (1 outside, -1 inside, 0 on the boundary), flipping it if the edge is east of the point."""
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return (
            F.when((y - y1) * (y - y2) > 0, side)
            .when((cross_product == 0) & ((x - x1) * (x - x2) <= 0), 0)
            .when(((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1)), -side)
            .otherwise(side)
        )

    def is_on_expected_side(ring: Column, ring_index: Column) -> Column:
        return F.aggregate(ring, F.lit(1), update_side) == F.when(
            ring_index == 0, -1
        ).otherwise(1)

    return ~F.array_contains(F.transform(rings, is_on_expected_side), False)
