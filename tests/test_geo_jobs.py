"""Tests for the geo jobs across multiple runs and restarts. The malformed records are synthetic."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lakewright.operators.history import select_validity_intervals
from lakewright.plans.cross_checks import load_cross_check_sql
from lakewright.plans.geo import (
    campaigns,
    events,
    land_use,
    pois,
    queries,
    segments,
    traffic,
)
from lakewright.sources.tables import read_table, stream_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_source_file,
    fails_once,
    make_df,
    collect_rows,
    run_sql,
    set_age,
    settings,
    source,
    utc,
    values,
    write_file,
)

NOON = utc("2025-06-10T12:00")
MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
MAY = date(2025, 5, 1)
RUN_DATE = date(2025, 6, 15)


def make_event(event_id, line_number=1, **overrides) -> dict:
    defaults = {
        "device_id": "d",
        "latitude": 45.0,
        "longitude": 0.0,
        "event_ts": NOON,
        "source_modified": NOON,
    }
    return {
        "event_id": event_id,
        "source_file": "f",
        "source_line": line_number,
        **defaults,
        **overrides,
    }


def make_poi(poi_id, load_date, **overrides) -> dict:
    return {
        "poi_id": poi_id,
        "load_date": load_date,
        "latitude": 45.0,
        "longitude": 0.0,
        **overrides,
    }


def test_event_files_are_ingested_once_across_restarts(lake, tmp_path):
    landing_dir = tmp_path / "landed events"
    write_file(
        landing_dir / "day1/a.json",
        '{"event_id":"a","latitude":1,"event_ts":"2025-06-10T12:00:00Z"}\n{"event_id":\n',
    )
    write_file(landing_dir / "day1/b.json", '{"event_id":"b"}')
    write_file(landing_dir / "day1/c.tmp", '{"event_id":"ignored"}')
    query = events.ingest_event_files(
        lake, str(landing_dir), drain=True, files_per_batch=1
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    write_file(landing_dir / "day2/a.json", '\n{"event_id":"a"}')
    events.ingest_event_files(lake, str(landing_dir), drain=True).awaitTermination()

    bronze_df = events.read_bronze(lake)
    assert_rows(
        bronze_df.select(
            "source_file", "source_line", "event_id", "latitude", "event_ts"
        ),
        [
            ("day1/a.json", 1, "a", 1.0, NOON),
            ("day1/a.json", 2, None, None, None),
            ("day1/b.json", 1, "b", None, None),
            ("day2/a.json", 2, "a", None, None),
        ],
    )
    assert (
        bronze_df.filter(
            "source_modified <= ingest_ts AND ingest_date IS NOT NULL"
        ).count()
        == 4
    )


def test_bronze_preserves_corrupt_records_and_rescued_fields(lake, tmp_path):
    lines = [
        b'{"event_id":"a","probe":1.50,"latitude":"x"}',
        b'{"event_id":"\xff"}',
        b'{"event_id":"b"}',
    ]
    write_file(tmp_path / "in/a.json", b"\n".join(lines))
    write_file(tmp_path / "in/empty.json", "")
    events.ingest_event_files(lake, str(tmp_path / "in"), drain=True).awaitTermination()
    assert_rows(
        events.read_bronze(lake).select("event_id", "rescued_data", "raw_line"),
        [
            ("a", '{"latitude":"x","probe":1.50}', None),
            (None, None, '{"event_id":"\ufffd"}'),
            ("b", None, None),
        ],
    )


def test_event_parser_codegen_stays_within_jit_method_size_limit(capsys):
    files_df = source(
        "landing_files", {"file_path": "a.json", "modified_ts": NOON, "file_text": "{}"}
    )
    with settings({"spark.sql.adaptive.enabled": "false"}):
        events.parse_event_files(files_df).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_stream_ingests_file_with_old_modification_time(spark, lake, tmp_path):
    for file_index, age_days in enumerate((0, 10)):
        append_source_file(
            tmp_path, "network_events", make_event(f"{age_days} days old")
        )
        set_age(
            tmp_path / f"network_events.parquet/part-{file_index:04d}.parquet", age_days
        )
        events.start_bronze_stream(
            lake, stream_table(spark, str(tmp_path), "network_events"), drain=True
        ).awaitTermination()
    assert events.read_bronze(lake).count() == 2


def test_multipolygon_explodes_into_one_perimeter_per_polygon():
    ring = "(0 0, 4 0, 4 4, 0 0)"
    hole = "(2 1, 3 1, 3 2, 2 1)"
    areas_df = source(
        "land_use_areas",
        {
            "area_id": 1,
            "land_use": " Park",
            "perimeter_wkt": f"MULTIPOLYGON (({ring},{hole}),({hole}))",
        },
        {"area_id": 2, "land_use": "retail", "perimeter_wkt": f"POLYGON({ring})"},
        {"area_id": 3, "land_use": "", "perimeter_wkt": f"POLYGON({ring})"},
    )
    assert_rows(
        land_use.extract_perimeters(areas_df),
        [
            (1, "park", f"POLYGON({ring},{hole})"),
            (1, "park", f"POLYGON({hole})"),
            (2, "retail", f"POLYGON({ring})"),
        ],
    )


def test_silver_load_keeps_latest_valid_record_and_is_idempotent(lake):
    raw_df = source(
        "network_events",
        make_event("a", 1, technology="4G"),
        make_event("a", 2, technology="5G"),
        make_event("a", 3, latitude=float("nan")),
        make_event("b", 4, latitude=0.0),
        make_event("c", 5, device_id=None),
        make_event(None, 6),
    )
    for _ in range(2):
        events.load_silver(lake, raw_df)
        silver_df = (
            events.silver_events_table(lake)
            .read()
            .select("event_id", "technology", "cell_resolution", F.size("cell_ring"))
        )
        assert_rows(silver_df, [("a", "5G", 11, 7), ("b", None, 11, 7)])


def test_traffic_counts_are_exact_with_late_events_duplicates_and_crash_recovery(
    spark, lake, tmp_path
):
    def run_stream_to_completion() -> None:
        traffic.start_site_traffic_stream(
            lake, stream_table(spark, str(tmp_path), "network_events"), drain=True
        ).awaitTermination()

    late_event_ts = utc("1970-01-01T00:30")
    append_source_file(
        tmp_path,
        "network_events",
        make_event("a"),
        make_event("a"),
        make_event("b", cell_site_id="s"),
        make_event("x", device_id=None),
    )
    run_stream_to_completion()
    append_source_file(
        tmp_path,
        "network_events",
        make_event("a"),
        make_event("c"),
        make_event("d", device_id="e"),
        make_event("a", event_ts=late_event_ts),
    )
    with fails_once("lakewright.storage.tables.SnapshotTable.replace_partitions"):
        run_stream_to_completion()
    run_stream_to_completion()
    assert_rows(
        traffic.hourly_traffic_table(lake).read().drop("event_date"),
        [(None, NOON, 3, 2), ("s", NOON, 1, 1), (None, utc("1970-01-01"), 1, 1)],
    )


def test_incremental_poi_refresh_matches_full_rebuild(lake):
    staging_df = source(
        "poi_staging",
        *[
            make_poi("flips", load_date, poi_name=name)
            for load_date, name in (
                (MARCH, "A"),
                (APRIL, "B"),
                (APRIL, None),
                (MAY, "A"),
            )
        ],
        *[
            make_poi("skips", load_date, latitude=float("nan"))
            for load_date in (MARCH, MAY)
        ],
        make_poi(None, MARCH),
    )
    load_counts = [
        pois.refresh_pois(lake, staging_df, load_date)
        for load_date in (MARCH, APRIL, MAY)
    ]
    assert [counts["total"] for counts in load_counts] == [2, 3, 4] and load_counts[-1][
        "expired"
    ] == 2

    history_table = pois.poi_history(lake)
    batches_before_rerun = history_table.journal.batches()
    assert pois.refresh_pois(lake, staging_df, MAY) == load_counts[-1]
    assert history_table.journal.batches() == batches_before_rerun
    columns = ("poi_id", *pois.POI_ATTRIBUTES)
    assert_rows(
        select_validity_intervals(history_table.read(), *columns),
        select_validity_intervals(pois.build_poi_history(staging_df), *columns),
    )
    with pytest.raises(ValueError, match="later than"):
        pois.refresh_pois(lake, staging_df, APRIL)


def test_area_type_thresholds():
    poi_counts = (0, 5, 6, 20, 21)
    poi_rows = [
        make_poi(
            f"{count}-{n}",
            MAY,
            longitude=float(count),
            poi_category=("transit", "retail")[n % 2],
        )
        for count in poi_counts
        for n in range(count)
    ]
    events_df = events.clean_events(
        source(
            "network_events",
            *[make_event(str(n), longitude=float(n)) for n in poi_counts],
        )
    )
    segmented_df = segments.segment_events(
        events_df, source("poi_staging", *poi_rows)
    ).orderBy("nearby_poi_count")
    poi_segments = ["retail_visitor", "transit_commuter"]
    assert collect_rows(
        segmented_df, "area_type", "primary_poi_category", "segments"
    ) == [
        ("rural", None, []),
        ("rural", "transit", poi_segments),
        ("suburban", "retail", [*poi_segments, "suburban_dweller"]),
        ("suburban", "retail", [*poi_segments, "suburban_dweller"]),
        ("urban", "transit", [*poi_segments, "urban_dweller"]),
    ]


def test_audience_history_handles_out_of_order_and_replayed_batches(
    spark, lake, data_root
):
    data_dir = str(data_root / "sf0.01")
    events_df = queries.clean_events(spark, data_dir)
    poi_history_df = pois.build_poi_history(read_table(spark, data_dir, "poi_staging"))
    is_recent = F.col("ingest_date") >= date(2025, 5, 20)
    for batch_filter in (is_recent, ~is_recent, is_recent):
        segments.update_audience_history(
            lake, events_df.filter(batch_filter), poi_history_df
        )
    history_df = select_validity_intervals(
        segments.audience_history(lake).read(),
        "device_id",
        "cell_id",
        *segments.OBSERVATION_COLUMNS,
    )
    assert_matches_sql(history_df, load_cross_check_sql("audience_history"), data_dir)


def test_campaign_run_overwrites_only_due_campaigns(lake):
    def make_campaign(campaign_id: str, run_date: date, **overrides) -> dict:
        defaults = {
            "target_segments": ["retail_visitor", "urban_dweller", "urban_dweller"],
            "start_date": MAY,
            "end_date": RUN_DATE,
        }
        return {
            "campaign_id": campaign_id,
            "run_date": run_date,
            "is_active": True,
            **defaults,
            **overrides,
        }

    def make_segmented_events(device_id: str):
        return source(
            "network_events", make_event("a", device_id=device_id)
        ).withColumn("segments", F.lit(["retail_visitor", "urban_dweller"]))

    yesterday = RUN_DATE - timedelta(1)
    campaigns.run_campaigns(
        lake,
        make_segmented_events("old"),
        source(
            "campaigns",
            make_campaign("kept", yesterday),
            make_campaign("redone", yesterday),
        ),
        yesterday,
    )
    campaigns_df = source(
        "campaigns",
        make_campaign("redone", RUN_DATE),
        make_campaign("faulty", RUN_DATE, cell_resolution=21),
    )
    summary = campaigns.run_campaigns(
        lake, make_segmented_events("new"), campaigns_df, RUN_DATE
    )

    assert (
        summary["run_status"],
        summary["run_total"],
        list(json.loads(summary["errors"])),
    ) == ("PARTIAL_FAILURE", 2, ["faulty"])
    audiences_df = (
        campaigns.audience_table(lake)
        .read()
        .select("campaign_id", "device_id", "event_count")
    )
    assert_rows(audiences_df, [("kept", "old", 1), ("redone", "new", 1)])
    statuses_df = (
        campaigns.status_table(lake)
        .read()
        .select("campaign_id", "status", "audience_devices")
    )
    assert_rows(
        statuses_df,
        [("kept", "SUCCESS", 1), ("redone", "SUCCESS", 1), ("faulty", "FAILED", 0)],
    )
    assert (
        campaigns.run_campaigns(lake, make_segmented_events("new"), campaigns_df, MAY)[
            "run_status"
        ]
        == "NO_CAMPAIGNS"
    )


def test_home_and_work_locations_are_tagged_with_most_specific_land_use():
    def make_visits(
        id_prefix: str, longitude: float, utc_hour: int, days: tuple[int, ...]
    ) -> list[dict]:
        return [
            make_event(
                f"{id_prefix}{day}",
                longitude=longitude,
                event_ts=utc(f"2025-06-{day}T{utc_hour:02}:30"),
            )
            for day in days
        ]

    # At these longitudes local time is six hours behind UTC. The 14th and 15th are a weekend.
    raw_df = source(
        "network_events",
        *make_visits("nights", -90.0, 8, (10, 11, 12)),
        *make_visits("hotel", -92.0, 8, (13, 14)),
        *make_visits("office", -90.5, 18, (10, 11)),
        *make_visits("weekend", -91.5, 18, (13, 14, 15)),
        make_event("once", device_id="passer-by", longitude=-90.0),
    )
    perimeters_df = make_df(
        "perimeter_id string, land_use string, wkt string",
        ("town", "residential", "POLYGON ((-91 44, -89 44, -89 46, -91 46, -91 44))"),
        (
            "park",
            "industrial",
            "POLYGON ((-90.6 44.9, -90.4 44.9, -90.4 45.1, -90.6 45.1, -90.6 44.9))",
        ),
    )
    segments_df = land_use.build_location_segments(
        events.clean_events(raw_df), perimeters_df
    )
    assert_rows(
        segments_df.select(
            "device_id", "land_use", "home_days", "work_days", "segments"
        ),
        [
            ("d", "residential", 3, 0, ["home_residential"]),
            ("d", "unmapped", 2, 0, []),
            ("d", "industrial", 0, 2, ["work_industrial"]),
            ("d", "unmapped", 0, 1, []),
            ("passer-by", "residential", 1, 0, []),
        ],
    )


def test_estimated_reach_is_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    _, rows = run_sql(
        f"SELECT device_id, event_ts, unnest(segments) FROM ({load_cross_check_sql('event_segments')})",
        data_dir,
    )
    device_event_counts = defaultdict(Counter)
    for device_id, event_ts, segment in rows:
        for period in (f"{event_ts:%Y-%m-%d}", f"{event_ts:%Y-%m}", "all"):
            device_event_counts[segment, period][device_id] += 1
    reach_rows = collect_rows(queries.segment_reach(spark, str(data_dir)))
    assert_rows(
        [row[:3] for row in reach_rows],
        [(*key, counts.total()) for key, counts in device_event_counts.items()],
    )
    for segment, period, _, estimate in reach_rows:
        assert estimate == pytest.approx(
            len(device_event_counts[segment, period]), rel=0.05, abs=2
        )


def test_reach_rollup_counts_each_device_once_per_period():
    segment_names = ["retail_visitor", "urban_dweller"]
    midnight = utc("2025-06-01")
    event_rows = [
        ("a", midnight - timedelta(seconds=1), segment_names[:1]),
        ("a", midnight, segment_names),
        ("", midnight, segment_names[:1]),
        ("b", midnight, []),
    ]
    reach_df = campaigns.estimate_segment_reach(
        make_df(
            "device_id string, event_ts timestamp, segments array<string>", *event_rows
        )
    )
    expected_retail = [
        ("2025-05-31", 1, 1),
        ("2025-06-01", 2, 2),
        ("2025-05", 1, 1),
        ("2025-06", 2, 2),
        ("all", 3, 2),
    ]
    expected_urban = [(period, 1, 1) for period in ("2025-06-01", "2025-06", "all")]
    assert_rows(
        reach_df,
        [
            (segment, *row)
            for segment, rows in zip(segment_names, (expected_retail, expected_urban))
            for row in rows
        ],
    )


def test_assigns_h3_cells_to_cleaned_events(spark, tmp_path):
    coordinates = {"latitude": 37.775938728915946, "longitude": -122.41795063018799}
    append_source_file(
        tmp_path,
        "network_events",
        make_event("a", 1),
        make_event("a", 2, **coordinates),
        make_event("b", 3, latitude=None),
    )
    assert collect_rows(
        queries.event_global_cells(spark, str(tmp_path)), "event_id", "h3_r9"
    ) == [("a", "8928308280fffff")]


def test_event_clustering_compacts_files_and_preserves_rows(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    clustered_df = queries.clustered_events(spark, data_dir)
    columns = clustered_df.drop("rewritten", "data_file").columns
    assert_rows(
        clustered_df.select(*columns),
        queries.clean_events(spark, data_dir).select(*columns),
    )
    file_counts_df = clustered_df.groupBy("rewritten", "ingest_date").agg(
        F.count_distinct("data_file").alias("files")
    )
    assert dict(collect_rows(file_counts_df.groupBy("rewritten").max("files"))) == {
        True: 1,
        False: 2,
    }


def test_land_use_segments_cover_all_events_with_at_most_one_home_per_device(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    segments_df = queries.land_use_segments(spark, data_dir)
    assert_rows(
        segments_df.select("device_id", "cell_id", "event_count"),
        queries.clean_events(spark, data_dir).groupBy("device_id", "cell_id").count(),
    )
    homes_df = segments_df.filter("get(segments, 0) LIKE 'home%'")
    assert set(values(homes_df.groupBy("device_id").count(), "count")) == {1}
    assert {"residential", "commercial", "unmapped"} <= set(
        values(segments_df, "land_use")
    )
