"""Advertising campaigns. All due campaigns are processed in a single pass over the segmented events."""

import json
import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import concat_matching_labels, matching_labels
from lakewright.functions.hexgrid import FINE, REGIONAL, point_to_cell
from lakewright.functions.times import utc_date
from lakewright.operators.joins import join_dimension
from lakewright.plans.geo.segments import SEGMENT_RULES
from lakewright.storage.lake import Lake
from lakewright.storage.tables import AppendTable, SnapshotTable, build_partition_filter

log = logging.getLogger(__name__)

_VALIDATION_RULES = {
    "start_date and end_date must be set and in order": "start_date <= end_date",
    "target_segments must name a segment": "size(array_compact(target_segments)) > 0",
    f"cell_resolution must be {REGIONAL} to {FINE}": f"cell_resolution BETWEEN {REGIONAL} AND {FINE}",
}


def get_due_campaigns(campaigns: DataFrame, run_date: date) -> DataFrame:
    """Return active campaigns for ``run_date``, with validation errors in error_message ('' if valid)."""
    due_campaigns = campaigns.filter(
        F.col("is_active") & (F.col("run_date") == run_date)
    ).fillna({"cell_resolution": FINE})
    violations = {
        message: F.expr(f"({rule}) IS NOT TRUE")
        for message, rule in _VALIDATION_RULES.items()
    }
    return due_campaigns.withColumn(
        "error_message", concat_matching_labels(violations, "; ")
    )


def match_campaign_events(
    segmented_events: DataFrame, due_campaigns: DataFrame
) -> DataFrame:
    """Join events to valid campaigns on target segment and date range, returning one row per campaign and event."""
    targets = due_campaigns.filter("error_message = ''").select(
        "campaign_id",
        "cell_resolution",
        "target_segments",
        "start_date",
        "end_date",
        F.explode(
            F.array_intersect("target_segments", F.lit(list(SEGMENT_RULES)))
        ).alias("segment"),
    )
    exploded_events = segmented_events.withColumn(
        "event_date", utc_date("event_ts")
    ).withColumn("segment", F.explode("segments"))
    in_date_range = F.expr("event_date BETWEEN start_date AND end_date")
    matches = join_dimension(
        exploded_events,
        targets,
        ["segment"],
        ["event_id"],
        how="inner",
        condition=in_date_range,
    )
    matches = matches.withColumn(
        "matched", F.array_intersect("segments", "target_segments")
    )
    # Deduplicate events that match a campaign on several segments by keeping only the first matched segment.
    return matches.filter("segment = get(matched, 0)")


def build_audiences(matches: DataFrame) -> DataFrame:
    """Aggregate event count, distinct cells, matched segments and first/last seen times per campaign and device."""
    segment_flags = {
        segment: F.bool_or(F.array_contains("matched", segment))
        for segment in sorted(SEGMENT_RULES)
    }
    with_cells = matches.withColumn(
        "campaign_cell", point_to_cell(F.col("cell_resolution"))
    )
    return with_cells.groupBy("campaign_id", "device_id").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("campaign_cell").alias("cell_count"),
        matching_labels(segment_flags).alias("matched_segments"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )


def compute_daily_reach(matches: DataFrame) -> DataFrame:
    """Count events and distinct, new and cumulative devices per campaign and day.

    Both windows run over daily aggregates, so each window partition has at most one row per day.
    """
    device_days = matches.groupBy("campaign_id", "device_id", "event_date").count()
    first_seen_date = F.min("event_date").over(
        Window.partitionBy("campaign_id", "device_id")
    )
    daily_counts = (
        device_days.withColumn("is_new", F.col("event_date") == first_seen_date)
        .groupBy("campaign_id", "event_date")
        .agg(
            F.sum("count").alias("event_count"),
            F.count("*").alias("devices"),
            F.count_if("is_new").alias("new_devices"),
        )
    )
    cumulative_devices = F.sum("new_devices").over(
        Window.partitionBy("campaign_id").orderBy("event_date")
    )
    return daily_counts.withColumn("cumulative_devices", cumulative_devices)


def estimate_segment_reach(segmented_events: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct devices per segment by day, by month and overall ('all').

    Events are scanned once to build daily HyperLogLog sketches (0.8% standard error), which are merged
    for the longer periods.
    """
    exploded_events = segmented_events.select(
        "device_id",
        utc_date("event_ts").alias("day"),
        F.explode("segments").alias("segment"),
    )
    daily_sketches = exploded_events.groupBy("segment", "day").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(F.xxhash64("device_id"), 14).alias("devices"),
    )
    day = F.col("day").cast("string")
    periods = F.array(day, F.regexp_replace(day, r"-\d\d$", ""), F.lit("all"))
    return (
        daily_sketches.withColumn("reach_period", F.explode(periods))
        .groupBy("segment", "reach_period")
        .agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_devices"),
        )
    )


def audience_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("gold.campaign_audiences", "campaign_id")


def status_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("audit.campaign_status")


def run_summary_table(lake: Lake) -> AppendTable:
    return lake.append_table("audit.campaign_runs")


def write_audiences(
    lake: Lake, segmented_events: DataFrame, due_campaigns: DataFrame
) -> None:
    """Overwrite the audience partitions of the due campaigns, leaving other partitions unchanged."""
    audience_table(lake).replace_where(
        build_partition_filter(due_campaigns, "campaign_id"),
        build_audiences(match_campaign_events(segmented_events, due_campaigns)),
    )


def _record_status(
    lake: Lake, campaigns: DataFrame, status: Column | str, error: Column | str = ""
) -> None:
    metric_columns = [
        name
        for name in ("audience_devices", "matched_events")
        if name in campaigns.columns
    ]
    status_updates = campaigns.select(
        "campaign_id",
        F.lit(status).alias("status"),
        F.lit(error).alias("error_message"),
        "run_date",
        F.current_timestamp().alias("updated_at"),
        *metric_columns,
    )
    status_table(lake).replace_keys(campaigns.select("campaign_id"), status_updates)


def _summarise_run(statuses: DataFrame, run_date: date) -> DataFrame:
    failures = F.collect_list(
        F.when(F.col("status") == "FAILED", F.struct("campaign_id", "error_message"))
    )
    summary = statuses.agg(
        F.lit(run_date).alias("run_date"),
        F.count("*").alias("run_total"),
        F.expr("count_if(status = 'SUCCESS') AS run_succeeded"),
        F.expr("count_if(status = 'FAILED') AS run_failed"),
        F.to_json(F.map_from_entries(F.sort_array(failures))).alias("errors"),
    )
    run_status = """CASE WHEN run_total = 0 THEN 'NO_CAMPAIGNS' WHEN run_failed = 0 THEN 'SUCCESS'
        ELSE 'PARTIAL_FAILURE' END"""
    return summary.withColumns(
        {"run_status": F.expr(run_status), "run_ts": F.current_timestamp()}
    )


def run_campaigns(
    lake: Lake, segmented_events: DataFrame, campaigns: DataFrame, run_date: date
) -> dict[str, object]:
    """Build audiences for the campaigns due on ``run_date``, track their status and return the run summary.

    A campaign with an invalid configuration is marked FAILED without affecting the others.
    """
    due_campaigns = get_due_campaigns(campaigns, run_date)
    _record_status(lake, due_campaigns, "SUBMITTED")
    _record_status(lake, due_campaigns, "RUNNING")
    try:
        write_audiences(lake, segmented_events, due_campaigns)
    except Exception as exc:
        _record_status(lake, due_campaigns, "FAILED", str(exc) or type(exc).__name__)
        raise

    audiences = (
        audience_table(lake)
        .read()
        .filter(build_partition_filter(due_campaigns, "campaign_id"))
    )
    audience_metrics = audiences.groupBy("campaign_id").agg(
        F.count("*").alias("audience_devices"),
        F.sum("event_count").alias("matched_events"),
    )
    results = due_campaigns.join(audience_metrics, "campaign_id", "left").fillna(
        0, ["audience_devices", "matched_events"]
    )
    _record_status(
        lake,
        results,
        F.expr("IF(error_message = '', 'SUCCESS', 'FAILED')"),
        F.col("error_message"),
    )

    statuses = status_table(lake).read().join(due_campaigns, "campaign_id", "left_semi")
    summary_table = run_summary_table(lake)
    summary = (
        summary_table.read([summary_table.append(_summarise_run(statuses, run_date))])
        .first()
        .asDict()
    )
    log.info("Campaign run: %s", json.dumps(summary, default=str))
    return summary
