"""Hourly event and device counts per cell site that remain exact with late or duplicate events.

A watermark would drop late events, and distinct device counts are not additive across batches. Instead,
deduplicated events are stored in a date-partitioned table, and each batch recomputes only the affected hours.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.times import HOUR, floor_time, utc_date
from lakewright.operators.joins import join_dimension, semi_join
from lakewright.runtime.scratch import cached, materialize
from lakewright.storage.lake import Lake
from lakewright.storage.tables import (
    SnapshotTable,
    collect_distinct_values,
    null_safe_isin,
)
from lakewright.streaming.deduplication import append_new_rows, read_days
from lakewright.streaming.runner import start_foreach_batch

_EVENT_COLUMNS = ("event_id", "device_id", "cell_site_id", "event_ts")
_SITE_HOUR_KEYS = ("cell_site_id", "hour_start")


def hourly_traffic_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table(
        "gold.site_traffic", "event_date", keys=["hour_start", "cell_site_id"]
    )


def _aggregate_hourly_traffic(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", *_SITE_HOUR_KEYS).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("device_id").alias("device_count"),
    )


def count_traffic(lake: Lake, raw: DataFrame, batch: str) -> None:
    """Incrementally update the hourly traffic table from one batch of raw events."""
    events_table = lake.append_table("silver.site_events", "event_date")
    hourly_table = hourly_traffic_table(lake)
    events = (
        raw.select(*_EVENT_COLUMNS)
        .dropna(subset=["event_id", "device_id", "event_ts"])
        .distinct()
    )
    events = events.withColumns(
        {"hour_start": floor_time("event_ts", HOUR), "event_date": utc_date("event_ts")}
    )
    with cached(events):
        new_events = append_new_rows(
            events_table, events, _EVENT_COLUMNS, "event_date", batch
        )
    if not hourly_table.exists():
        hourly_table.overwrite(_aggregate_hourly_traffic(events_table.read()))
        return
    affected_keys = materialize(new_events.select(*_SITE_HOUR_KEYS).distinct())
    dates = collect_distinct_values(new_events, "event_date")
    affected_events = join_dimension(
        read_days(events_table, "event_date", dates),
        affected_keys,
        _SITE_HOUR_KEYS,
        _EVENT_COLUMNS,
        how="inner",
        null_safe=True,
    )
    stale_rows = semi_join(
        hourly_table.read(with_files=True).filter(null_safe_isin("event_date", dates)),
        affected_keys,
    )
    hourly_table.replace_keys(
        affected_keys, _aggregate_hourly_traffic(affected_events), found=stale_rows
    )


def start_site_traffic_stream(
    lake: Lake, raw: DataFrame, drain: bool = False
) -> StreamingQuery:
    """Start a streaming query that updates the hourly traffic table from raw events."""
    return start_foreach_batch(
        lake,
        "site_traffic",
        raw.select(*_EVENT_COLUMNS),
        partial(count_traffic, lake),
        "60 seconds",
        drain,
    )
