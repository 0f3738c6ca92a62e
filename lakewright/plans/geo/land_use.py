"""Tag cells with land use from map perimeters and infer each device's home and work cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.hexgrid import cell_centre
from lakewright.functions.polygons import split_multipolygon
from lakewright.operators.containment import aggregate_containing_areas
from lakewright.operators.joins import join_dimension
from lakewright.runtime.scratch import materialize

# SQL predicates that define home and work hours by local hour and weekday (0 is Monday).
PRESENCE_CONDITIONS = {
    "home": "hour >= 20 OR hour < 7",
    "work": "weekday < 5 AND hour >= 9 AND hour < 17",
}
# Minimum number of days a cell must be visited during those hours to qualify as home or work.
MIN_PRESENCE_DAYS = 2


def extract_perimeters(areas: DataFrame) -> DataFrame:
    """Trim and lowercase land_use, drop areas without one, and explode multipolygons into one row per polygon."""
    land_use = F.lower(F.trim("land_use")).alias("land_use")
    labelled_areas = areas.select(
        F.col("area_id").alias("perimeter_id"), land_use, "perimeter_wkt"
    ).filter("land_use != ''")
    return labelled_areas.withColumn(
        "wkt", F.explode(split_multipolygon("perimeter_wkt"))
    ).drop("perimeter_wkt")


def tag_cells(cells: DataFrame, perimeters: DataFrame) -> DataFrame:
    """Tag each cell with the perimeter_id and land_use of the most specific perimeter containing its centre.

    Perimeters have a ``wkt`` polygon and may be nested; the one with the smallest bounding box takes precedence.
    Cells outside every perimeter are tagged 'unmapped'.
    """
    latitude, longitude = cell_centre("cell_id")
    centres = cells.select(
        "cell_id", latitude.alias("latitude"), longitude.alias("longitude")
    )
    smallest_area_sql = "min(struct((east - west) * (north - south), perimeter_id, land_use)) FILTER (WHERE west IS NOT NULL)"
    tagged = aggregate_containing_areas(
        centres, ["cell_id"], perimeters, F.expr(smallest_area_sql).alias("area")
    )
    return tagged.selectExpr(
        "cell_id",
        "area.perimeter_id",
        "coalesce(area.land_use, 'unmapped') AS land_use",
    )


def _aggregate_visits(events: DataFrame) -> DataFrame:
    """Count events, days active during home hours and days active during work hours per device and cell.

    Local time is mean solar time (four minutes per degree of longitude), which avoids a time zone lookup.
    """
    local_epoch_hours = F.floor(
        (F.unix_seconds("event_ts") + F.col("longitude") * 240) / 3600
    )
    with_local_time = events.select(
        "device_id",
        "cell_id",
        F.floor(local_epoch_hours / 24).alias("day"),
        F.pmod(local_epoch_hours, F.lit(24)).alias("hour"),
    )
    return (
        with_local_time.withColumn("weekday", F.expr("pmod(day + 3, 7)"))
        .groupBy("device_id", "cell_id", "day")
        .agg(
            F.count("*").alias("events"),
            *[
                F.bool_or(F.expr(condition)).alias(location_type)
                for location_type, condition in PRESENCE_CONDITIONS.items()
            ],
        )
        .groupBy("device_id", "cell_id")
        .agg(
            F.sum("events").alias("event_count"),
            *[
                F.count_if(location_type).alias(f"{location_type}_days")
                for location_type in PRESENCE_CONDITIONS
            ],
        )
    )


def build_location_segments(events: DataFrame, perimeters: DataFrame) -> DataFrame:
    """Return one row per device and visited cell, with its land use and segments such as 'home_residential'.

    A device's home and work cells are those visited on the most days during home and work hours respectively.
    Ties are broken by highest event count, then highest cell_id.
    """
    visits = materialize(_aggregate_visits(events))
    top_cell_template = "max_by(cell_id, struct({0}_days, event_count, cell_id)) FILTER (WHERE {0}_days >= {1}) AS {0}"
    home_work_cells = visits.groupBy("device_id").agg(
        *[
            F.expr(top_cell_template.format(location_type, MIN_PRESENCE_DAYS))
            for location_type in PRESENCE_CONDITIONS
        ]
    )
    cell_land_use = materialize(
        tag_cells(visits.select("cell_id").distinct(), perimeters)
    )
    enriched = join_dimension(
        join_dimension(visits, cell_land_use, ["cell_id"], ["device_id"]),
        home_work_cells,
        ["device_id"],
        ["cell_id"],
    )
    segments = [
        F.when(
            F.col("cell_id") == F.col(location_type),
            F.concat(F.lit(f"{location_type}_"), "land_use"),
        )
        for location_type in PRESENCE_CONDITIONS
    ]
    return enriched.withColumn("segments", F.array_compact(F.array(*segments))).drop(
        *PRESENCE_CONDITIONS
    )
