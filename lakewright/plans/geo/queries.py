"""Location job and report entry points over a source data directory. Jobs run in a new scratch lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.hexgrid import (
    FINE,
    LOCAL,
    REGIONAL,
    point_to_cell,
    cell_boundary,
    cell_centre,
    cell_ring,
)
from lakewright.functions.times import DAY, HOUR, floor_time, start_of_day
from lakewright.operators.containment import aggregate_containing_areas
from lakewright.operators.global_grid import with_h3_cells
from lakewright.operators.history import (
    filter_changed_records,
    current_versions,
    select_validity_intervals,
)
from lakewright.operators.joins import join_dimension
from lakewright.operators.proximity import (
    COORDINATE_COLUMNS,
    find_nearest_site,
    aggregate_within_radius,
)
from lakewright.operators.quality import summarize_health
from lakewright.plans.calendar import REPORTING_DAY
from lakewright.plans.geo import campaigns, events, land_use, pois, segments, traffic
from lakewright.runtime.scratch import materialize
from lakewright.sources.tables import read_table, stream_table
from lakewright.storage.clustering import cluster_table
from lakewright.storage.lake import Lake

POI_SEARCH_RADIUS_METRES = 500.0


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.clean_events(read_table(spark, data_dir, "network_events"))


def current_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    return pois.get_latest_listings(read_table(spark, data_dir, "poi_staging"))


def _get_poi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pois.build_poi_history(read_table(spark, data_dir, "poi_staging"))


def _get_segmented_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_events(
        clean_events(spark, data_dir), current_pois(spark, data_dir)
    )


def events_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw events into bronze, using file modification time as the ingest time, and return the table."""
    lake = Lake.scratch(spark)
    raw_events = stream_table(spark, data_dir, "network_events")
    events.start_bronze_stream(
        lake, raw_events, drain=True, ingest_ts=F.col("source_modified")
    ).awaitTermination()
    return events.read_bronze(lake).select(
        *raw_events.columns, "ingest_date", "row_hash"
    )


def bronze_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for the raw events: null IDs, duplicates and freshness."""
    health = summarize_health(
        read_table(spark, data_dir, "network_events"), "event_id", "source_modified"
    )
    return health.withColumnRenamed("null_keys", "null_event_ids")


def declared_event_load(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DAY
) -> DataFrame:
    """Load raw events into a table with required columns and defaults, and return each row's validation result."""
    table = Lake.scratch(spark).append_table("bronze.declared_events", "ingest_date")
    validation_results = events.build_raw_event_schema(run_date).load(
        table, read_table(spark, data_dir, "network_events")
    )
    return validation_results.select(
        "source_file",
        "source_line",
        "event_id",
        "accepted",
        "missing_columns",
        "cell_resolution",
        "ingest_date",
    )


def events_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table of validated, deduplicated, cell-indexed events."""
    lake = Lake.scratch(spark)
    events.load_silver(lake, read_table(spark, data_dir, "network_events"))
    return (
        events.silver_events_table(lake)
        .read()
        .drop("cell_resolution", "cell_ring", *events.ARRIVAL_ORDER)
    )


def clustered_events(
    spark: SparkSession, data_dir: str, since: date = REPORTING_DAY.replace(day=1)
) -> DataFrame:
    """Append cleaned events in two batches, cluster the recent partitions and return each row with its data file."""
    table = events.silver_events_table(Lake.scratch(spark))
    columns = (
        "event_id",
        "device_id",
        *events.LOCATION_KEYS,
        "event_ts",
        "ingest_date",
    )
    silver_events = materialize(
        events.transform_to_silver(read_table(spark, data_dir, "network_events"))
    )
    is_morning = F.col("event_ts") < floor_time("event_ts", DAY) + 12 * HOUR
    table.append(silver_events.filter(is_morning))
    table.append(silver_events.filter(~is_morning))
    is_recent = F.col("ingest_date") >= since
    cluster_table(table, events.LOCATION_KEYS, is_recent)
    return table.read(with_files=True).select(
        *columns, is_recent.alias("rewritten"), "data_file"
    )


def site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw event stream into hourly event and device counts per reported site."""
    lake = Lake.scratch(spark)
    traffic.start_site_traffic_stream(
        lake, stream_table(spark, data_dir, "network_events"), drain=True
    ).awaitTermination()
    return traffic.hourly_traffic_table(lake).read().drop("event_date")


def event_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional, local and fine cell IDs for each raw event."""
    cell_columns = [
        point_to_cell(resolution).alias(f"cell_r{resolution}")
        for resolution in (REGIONAL, LOCAL, FINE)
    ]
    return read_table(spark, data_dir, "network_events").select(
        "event_id", "latitude", "longitude", *cell_columns
    )


def event_global_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned events with H3 cell IDs at regional, local and fine resolution, for use in mapping tools."""
    return with_h3_cells(_get_event_positions(spark, data_dir), REGIONAL, LOCAL, FINE)


def cell_shapes(
    spark: SparkSession, data_dir: str, resolution: int = LOCAL
) -> DataFrame:
    """Return the centroid, ring and boundary of each cell that contains a billed asset."""
    asset_cells = (
        read_table(spark, data_dir, "cost_feed")
        .select(point_to_cell(resolution).alias("cell_id"))
        .distinct()
        .dropna()
    )
    latitude, longitude = cell_centre("cell_id")
    return asset_cells.select(
        "cell_id",
        latitude.alias("centroid_lat"),
        longitude.alias("centroid_lng"),
        F.sort_array(cell_ring("cell_id")).alias("ring"),
        cell_boundary("cell_id").alias("boundary"),
    )


def events_with_cell_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join cleaned events to the current POIs in the same cell."""
    joined = segments.join_by_cell(
        clean_events(spark, data_dir),
        current_pois(spark, data_dir),
        "poi_id",
        "poi_category",
    )
    return joined.select("event_id", "poi_id", "device_id", "cell_id", "poi_category")


def _get_event_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(spark, data_dir).select("event_id", *COORDINATE_COLUMNS)


def containing_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest site ID whose polygon contains each cleaned event, separately for coverage and indoor polygons."""
    areas = read_table(spark, data_dir, "cell_sites").selectExpr(
        "cell_site_id",
        "stack(2, false, voronoi_polygon_wkt, true, sub_voronoi_polygon_wkt) AS (is_indoor, wkt)",
    )
    return aggregate_containing_areas(
        _get_event_positions(spark, data_dir),
        ["event_id"],
        areas,
        F.expr("min(cell_site_id) FILTER (WHERE NOT is_indoor) AS coverage_site_id"),
        F.expr("min(cell_site_id) FILTER (WHERE is_indoor) AS indoor_site_id"),
    )


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest site to each cleaned event, with its type, band and distance."""
    sites = read_table(spark, data_dir, "cell_sites").withColumnRenamed(
        "cell_site_id", "nearest_site_id"
    )
    nearest = find_nearest_site(
        materialize(_get_event_positions(spark, data_dir)),
        "event_id",
        sites,
        "nearest_site_id",
    )
    site_attributes = sites.select("nearest_site_id", *segments.SITE_ATTRIBUTES)
    enriched = join_dimension(
        nearest, site_attributes, ["nearest_site_id"], ["event_id"]
    )
    return enriched.select("event_id", *site_attributes.columns, "distance_m")


def pois_within_radius(
    spark: SparkSession, data_dir: str, radius_metres: float = POI_SEARCH_RADIUS_METRES
) -> DataFrame:
    """Return the count, categories and minimum distance of current POIs within the radius of each cleaned event."""
    positions = materialize(_get_event_positions(spark, data_dir))
    poi_stats = aggregate_within_radius(
        positions,
        "event_id",
        current_pois(spark, data_dir),
        radius_metres,
        "poi_category",
    )
    return poi_stats.toDF("event_id", "poi_count", "poi_categories", "nearest_poi_m")


def _get_latest_load_date(staging: DataFrame) -> date:
    return staging.agg(F.max("load_date")).first()[0] or REPORTING_DAY


def poi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the POI history from earlier loads, merge the latest load and return the history."""
    lake = Lake.scratch(spark)
    staging = read_table(spark, data_dir, "poi_staging")
    latest_load_date = _get_latest_load_date(staging)
    pois.backfill_pois(lake, staging.filter(F.col("load_date") < latest_load_date))
    pois.refresh_pois(lake, staging, latest_load_date)
    return select_validity_intervals(
        pois.poi_history(lake).read(), "poi_id", *pois.POI_ATTRIBUTES
    )


def latest_poi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and changed POIs in the latest load, which are the only rows its merge needs to write."""
    staging = read_table(spark, data_dir, "poi_staging")
    is_latest = F.col("load_date") == _get_latest_load_date(staging)
    latest_listings = pois.get_latest_listings(staging.filter(is_latest))
    history = pois.build_poi_history(staging.filter(~is_latest))
    return filter_changed_records(latest_listings, history, pois.POI_CHANGE_RULES)


def current_poi_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each POI's current version and effective timestamp, sorted by category and name."""
    current = current_versions(_get_poi_history(spark, data_dir))
    listings = current.select(
        "poi_id",
        "poi_name",
        "poi_category",
        "poi_type",
        "latitude",
        "longitude",
        "eff_from",
    )
    return listings.orderBy("poi_category", "poi_name", "poi_id")


def poi_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of current POIs per category."""
    return pois.compute_category_shares(current_pois(spark, data_dir))


def event_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of events enriched with site, nearby POI and audience segment data."""
    lake = Lake.scratch(spark)
    sites = read_table(spark, data_dir, "cell_sites")
    segments.build_gold(
        lake, clean_events(spark, data_dir), current_pois(spark, data_dir), sites
    )
    flag_columns = [f"is_{segment}" for segment in segments.SEGMENT_RULES]
    return (
        segments.gold_segments_table(lake)
        .read()
        .drop(*COORDINATE_COLUMNS, *segments.SITE_ATTRIBUTES, *flag_columns)
    )


def event_segments_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment cleaned events using the POI versions valid at event time."""
    event_locations = clean_events(spark, data_dir).select(
        "event_id", "device_id", "cell_id", "event_ts"
    )
    return segments.segment_events_as_of(
        event_locations, _get_poi_history(spark, data_dir)
    ).drop("nearby_poi_categories")


def audience_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cleaned events into the segment history per device and cell, and return the history."""
    lake = Lake.scratch(spark)
    segments.update_audience_history(
        lake, clean_events(spark, data_dir), _get_poi_history(spark, data_dir)
    )
    return select_validity_intervals(
        segments.audience_history(lake).read(),
        "device_id",
        "cell_id",
        *segments.OBSERVATION_COLUMNS,
    )


def device_signal(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = REPORTING_DAY,
    lookback_days: int = 7,
) -> DataFrame:
    """Return event counts and mean signal by device, cell and day over the lookback window.

    Deduplication keeps each event's latest arrival, so earlier arrivals can be filtered out in the scan.
    """
    is_recent = F.col("source_modified") >= start_of_day(
        as_of_date - lookback_days * DAY
    )
    recent_events = read_table(spark, data_dir, "network_events").filter(is_recent)
    sites = read_table(spark, data_dir, "cell_sites")
    return segments.device_signal(
        events.clean_events(recent_events),
        current_pois(spark, data_dir),
        sites,
        as_of_date,
        lookback_days,
    )


def land_use_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's visited cells with land use from the map perimeters and home and work segments."""
    perimeters = land_use.extract_perimeters(
        read_table(spark, data_dir, "land_use_areas")
    )
    return land_use.build_location_segments(clean_events(spark, data_dir), perimeters)


def built_up_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group urban and suburban cells into connected zones."""
    return segments.find_built_up_zones(current_pois(spark, data_dir))


def segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per segment by day, by month and overall."""
    return campaigns.estimate_segment_reach(_get_segmented_events(spark, data_dir))


def campaign_audiences(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DAY
) -> DataFrame:
    """Write and return the device audience for each campaign due on ``run_date``."""
    lake = Lake.scratch(spark)
    due_campaigns = campaigns.get_due_campaigns(
        read_table(spark, data_dir, "campaigns"), run_date
    )
    campaigns.write_audiences(
        lake, _get_segmented_events(spark, data_dir), due_campaigns
    )
    return campaigns.audience_table(lake).read()


def campaign_daily_reach(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DAY
) -> DataFrame:
    """Return daily, new and cumulative device reach for each campaign due on ``run_date``."""
    due_campaigns = campaigns.get_due_campaigns(
        read_table(spark, data_dir, "campaigns"), run_date
    )
    return campaigns.compute_daily_reach(
        campaigns.match_campaign_events(
            _get_segmented_events(spark, data_dir), due_campaigns
        )
    )


def campaign_outcomes(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DAY
) -> DataFrame:
    """Run the campaigns due on ``run_date`` and return each campaign's outcome with run-level metrics."""
    lake = Lake.scratch(spark)
    campaign_configs = read_table(spark, data_dir, "campaigns")
    summary = campaigns.run_campaigns(
        lake, _get_segmented_events(spark, data_dir), campaign_configs, run_date
    )
    return (
        campaigns.status_table(lake)
        .read()
        .select(
            "campaign_id",
            "status",
            "error_message",
            "audience_devices",
            "matched_events",
            F.lit(summary["run_total"]).cast("long").alias("run_total"),
            F.lit(summary["run_failed"]).cast("long").alias("run_failed"),
            F.lit(summary["run_status"]).alias("run_status"),
        )
    )
