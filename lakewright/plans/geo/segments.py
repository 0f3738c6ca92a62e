"""Assign audience segments to events based on the points of interest (POIs) near their grid cell.

POI features are aggregated once per cell and then joined to the events. Events are never exploded to
neighbouring cells or joined to individual POIs, so the lookup cost does not grow with POI density.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import matching_labels
from lakewright.functions.hexgrid import FINE, point_to_cell, cell_ring
from lakewright.functions.money import finite
from lakewright.functions.text import concat_md5
from lakewright.functions.times import DAY, floor_time
from lakewright.operators.history import ChangeRules
from lakewright.operators.joins import join_on, join_dimension
from lakewright.operators.rows import spread
from lakewright.operators.zones import with_zone_id
from lakewright.runtime.scratch import materialize
from lakewright.storage.lake import Lake
from lakewright.storage.merges import ChangeTarget
from lakewright.storage.tables import SnapshotTable

# Nearby POI counts above which an area is classified as urban or suburban.
URBAN_POIS, SUBURBAN_POIS = 20, 5
# SQL predicate for each audience segment, in output order.
SEGMENT_RULES = {
    "retail_visitor": "array_contains(nearby_poi_categories, 'retail')",
    "transit_commuter": "array_contains(nearby_poi_categories, 'transit')",
    "urban_dweller": "area_type = 'urban'",
    "suburban_dweller": "area_type = 'suburban'",
}

SITE_ATTRIBUTES = ("site_type", "technology_band")
OBSERVATION_COLUMNS = (
    "segments",
    "area_type",
    "nearby_poi_count",
    "primary_poi_category",
)
AUDIENCE_RULES = ChangeRules(
    keys=["device_id", "cell_id"],
    tracked=["segments"],
    tiebreak=OBSERVATION_COLUMNS,
    period=DAY,
)


def _count_pois_by_cell(pois: DataFrame, *group_cols: str) -> DataFrame:
    return pois.groupBy(point_to_cell(FINE).alias("cell_id"), *group_cols).count()


def _sum_neighbourhood_counts(cell_counts: DataFrame) -> DataFrame:
    """Sum the counts over each cell and its six neighbours."""
    with_rings = spread(cell_counts, "cell_id").withColumn(
        "cell_id", cell_ring("cell_id")
    )
    exploded = with_rings.withColumn("cell_id", F.explode_outer("cell_id")).filter(
        "cell_id IS NOT NULL"
    )
    return exploded.groupBy(*exploded.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def _aggregate_nearby_pois(
    category_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    category = F.col("poi_category")
    most_frequent = F.min(
        F.when(category.isNotNull(), F.struct(-F.col("count"), category))
    )
    return category_counts.groupBy(*keys).agg(
        F.sum("count").alias("nearby_poi_count"),
        F.sort_array(F.collect_list(category)).alias("nearby_poi_categories"),
        most_frequent["poi_category"].alias("primary_poi_category"),
    )


def _with_segments(df: DataFrame) -> DataFrame:
    count = F.coalesce("nearby_poi_count", F.lit(0))
    return df.withColumns(
        {
            "nearby_poi_count": count,
            "nearby_poi_categories": F.coalesce("nearby_poi_categories", F.array()),
            "area_type": F.when(count > URBAN_POIS, "urban")
            .when(count > SUBURBAN_POIS, "suburban")
            .otherwise("rural"),
        }
    ).withColumn(
        "segments",
        matching_labels(
            {segment: F.expr(rule) for segment, rule in SEGMENT_RULES.items()}
        ),
    )


def segment_events(
    events: DataFrame, pois: DataFrame, spread_by: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Add nearby POI features (count, categories and primary category), area type and segments to each event."""
    poi_features = materialize(
        _aggregate_nearby_pois(
            _sum_neighbourhood_counts(_count_pois_by_cell(pois, "poi_category")),
            ["cell_id"],
        )
    )
    return _with_segments(join_dimension(events, poi_features, ["cell_id"], spread_by))


def segment_events_as_of(
    events: DataFrame, poi_history: DataFrame, spread_by: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Segment events like ``segment_events``, using a point-in-time join to the POI history on event_ts.

    A cell's POI features change only when a nearby POI version takes effect or expires, so each cell
    has at most one validity period per POI load.
    """
    versioned_counts = _sum_neighbourhood_counts(
        materialize(
            _count_pois_by_cell(poi_history, "poi_category", "eff_from", "eff_to")
        )
    )
    boundaries = versioned_counts.select(
        "cell_id", F.explode(F.array("eff_from", "eff_to")).alias("valid_from")
    ).distinct()
    next_boundary = F.lead("valid_from").over(
        Window.partitionBy("cell_id").orderBy("valid_from")
    )
    periods = boundaries.withColumn("valid_to", next_boundary)
    is_effective = F.expr("eff_from <= valid_from AND valid_from < eff_to")
    effective_counts = join_on(
        periods, versioned_counts, ["cell_id"], null_safe=False, condition=is_effective
    )
    counts = effective_counts.groupBy(*periods.columns, "poi_category").agg(
        F.sum("count").alias("count")
    )
    poi_features = materialize(_aggregate_nearby_pois(counts, periods.columns))

    in_period = F.expr("valid_from <= event_ts AND event_ts < valid_to")
    enriched = join_dimension(
        events, poi_features, ["cell_id"], spread_by, condition=in_period
    )
    return _with_segments(enriched.drop("valid_from", "valid_to"))


def with_mapped_site(
    events: DataFrame, sites: DataFrame, spread_by: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Add mapped_site_id, site_type and technology_band from the site with the lowest ID in each row's cell."""
    site = F.struct(F.col("cell_site_id").alias("mapped_site_id"), *SITE_ATTRIBUTES)
    site_lookup = sites.groupBy(point_to_cell(FINE).alias("cell_id")).agg(
        F.min(site).alias("site")
    )
    return join_dimension(
        events, site_lookup.select("cell_id", "site.*"), ["cell_id"], spread_by
    )


def join_by_cell(events: DataFrame, places: DataFrame, *columns: str) -> DataFrame:
    """Left join events to every place in the same cell, adding the given place columns."""
    return join_dimension(
        events,
        places.select(point_to_cell(FINE).alias("cell_id"), *columns),
        ["cell_id"],
        ["event_id"],
    )


def device_signal(
    events: DataFrame, pois: DataFrame, sites: DataFrame, today: date, days: int = 7
) -> DataFrame:
    """Return recent event counts and mean signal per device, cell and ingest date, with site and POI features."""
    grain = ["device_id", "cell_id", "ingest_date"]
    recent = events.filter(F.col("ingest_date") >= today - timedelta(days))
    signal_stats = recent.groupBy(*grain).agg(
        F.count("*").alias("event_count"),
        F.avg(finite("signal_strength")).alias("avg_signal"),
    )
    enriched = segment_events(with_mapped_site(signal_stats, sites, grain), pois, grain)
    return enriched.select(
        *grain,
        "mapped_site_id",
        "primary_poi_category",
        "area_type",
        "event_count",
        "avg_signal",
    )


def find_built_up_zones(pois: DataFrame) -> DataFrame:
    """Return each urban or suburban cell with the ID and size of its zone (connected component)."""
    built_up = _sum_neighbourhood_counts(_count_pois_by_cell(pois)).filter(
        F.col("count") > SUBURBAN_POIS
    )
    zoned = with_zone_id(
        materialize(built_up.withColumnRenamed("count", "nearby_poi_count"))
    )
    return join_dimension(
        zoned,
        zoned.groupBy("zone_id").agg(F.count("*").alias("zone_cells")),
        ["zone_id"],
        ["cell_id"],
    )


def gold_segments_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("gold.event_segments", "ingest_date")


def build_gold(
    lake: Lake, events: DataFrame, pois: DataFrame, sites: DataFrame
) -> None:
    """Overwrite the gold table with silver events enriched with their site, POI features and segments."""
    event_locations = events.select(
        "event_id",
        "device_id",
        "cell_id",
        "event_ts",
        "ingest_date",
        "latitude",
        "longitude",
    )
    segmented = segment_events(with_mapped_site(event_locations, sites), pois)
    row_hash = concat_md5(
        "device_id", "cell_id", F.array_join(F.sort_array("segments"), ",")
    )
    flags = {
        f"is_{segment}": F.array_contains("segments", segment)
        for segment in SEGMENT_RULES
    }
    gold_segments_table(lake).overwrite(
        segmented.withColumns({"row_hash": row_hash, **flags})
    )


def audience_history(lake: Lake) -> ChangeTarget:
    return ChangeTarget(lake, "gold.audience_history", AUDIENCE_RULES)


def update_audience_history(
    lake: Lake, events: DataFrame, poi_history: DataFrame
) -> None:
    """Merge one observation per device, cell and day into the history; only segment changes create a version.

    POI versions change at midnight, so events are deduplicated to a daily grain before segmentation.
    """
    daily_events = events.select(
        "device_id", "cell_id", floor_time("event_ts", DAY).alias("event_ts")
    ).distinct()
    observations = segment_events_as_of(
        daily_events, poi_history, spread_by=["device_id", "event_ts"]
    )
    audience_history(lake).merge(
        observations.select(
            *AUDIENCE_RULES.keys,
            *OBSERVATION_COLUMNS,
            F.col("event_ts").alias("eff_from"),
        )
    )
