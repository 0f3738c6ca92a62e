"""An exact point-in-polygon join, implemented as an equi-join on grid cells.

Each polygon is indexed at a grid resolution that matches its size, and a point probes the few resolutions in use,
so large and small polygons cost the same and only those whose bounding box contains the point are tested.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions import polygons
from lakewright.operators.joins import join_dimension
from lakewright.operators.rows import computed_once
from lakewright.runtime.scratch import materialize

# Polygons smaller than this extent in degrees share the finest grid, so at most ten resolutions cover the Earth.
_MIN_EXTENT = 1e-3


def _build_grid_index(areas: DataFrame) -> DataFrame:
    """Return one row per valid polygon and grid cell that its bounding box touches, at most 25 per polygon.

    The cell size ``_side`` is the smallest power of four that is at least a quarter of the polygon's extent.
    """
    parsed = computed_once(
        areas, "_corners", polygons.parse_polygon_vertices("wkt")
    ).filter(polygons.is_closed("_corners"))
    geometries = parsed.withColumns(
        {
            **polygons.bounding_box("_corners"),
            "_rings": polygons.polygon_edges("_corners"),
        }
    )
    west = F.greatest("west", F.lit(-180.0))
    east = F.least("east", F.lit(180.0))
    south = F.greatest("south", F.lit(-90.0))
    north = F.least("north", F.lit(90.0))
    extent = F.greatest(east - west, north - south, F.lit(_MIN_EXTENT))

    def explode_cell_indices(low: Column, high: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(low / F.col("_side")), F.floor(high / F.col("_side")))
        )

    return (
        geometries.filter((west < east) & (south < north))
        .withColumn("_side", F.pow(F.lit(4.0), F.ceil(F.log(4.0, extent)) - 1))
        .withColumn("_column", explode_cell_indices(west, east))
        .withColumn("_row", explode_cell_indices(south, north))
        .drop("wkt", "_corners")
    )


def aggregate_containing_areas(
    points: DataFrame, keys: Sequence[str], areas: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each point's keys with aggregates over the areas that strictly contain it, or over nulls if none does.

    Points must have valid geographic coordinates. ``areas.wkt`` is a WKT POLYGON with longitude as x, possibly
    concave or with holes; any other text matches no points. The aggregates may also use each area's bounding box
    columns: ``west``, ``east``, ``south`` and ``north``.
    """
    grid_index = materialize(_build_grid_index(areas))
    cell_sizes = [row[0] for row in grid_index.select("_side").distinct().collect()]
    probes = points.withColumn(
        "_side", F.explode_outer(F.lit(cell_sizes).cast("array<double>"))
    ).selectExpr(
        "*", "floor(longitude / _side) AS _column", "floor(latitude / _side) AS _row"
    )
    in_bbox = F.expr(
        "longitude > west AND longitude < east AND latitude > south AND latitude < north"
    )
    contains_point = F.when(
        in_bbox, polygons.strictly_contains("_rings", "longitude", "latitude")
    )
    matches = join_dimension(
        probes, grid_index, ["_side", "_column", "_row"], keys, condition=contains_point
    )
    # One unmatched probe is enough to keep a point in the result.
    should_keep = F.isnotnull("west") | F.col("_side").eqNullSafe(
        F.lit(min(cell_sizes, default=None))
    )
    return matches.filter(should_keep).groupBy(*keys).agg(*aggregates)
