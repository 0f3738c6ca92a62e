"""CLI tests, including an end-to-end run of the geo jobs against a shared lake."""

import json

import pytest

from lakewright.cli import main
from lakewright.plans.geo import campaigns, segments, traffic
from tests.support import append_source_file, collect_rows, utc, write_file

RUN_DATE = utc("2025-06-15").date()


def test_geo_pipeline_runs_end_to_end(lake, tmp_path, capsys):
    coordinates = {"latitude": 45.0, "longitude": 7.0}
    write_file(
        tmp_path / "events/a.json",
        json.dumps(
            {
                "event_id": "e",
                "device_id": "d",
                "event_ts": "2025-06-15T08:00Z",
                **coordinates,
            }
        ),
    )
    append_source_file(
        tmp_path,
        "poi_staging",
        {"poi_id": "p", "poi_category": "retail", "load_date": RUN_DATE, **coordinates},
    )
    append_source_file(tmp_path, "cell_sites", {"cell_site_id": "s", **coordinates})
    dates = dict.fromkeys(("start_date", "end_date", "run_date"), RUN_DATE)
    append_source_file(
        tmp_path,
        "campaigns",
        {
            "campaign_id": "c",
            "target_segments": ["retail_visitor"],
            "is_active": True,
            **dates,
        },
    )

    for command in (
        f"ingest-events --folder {tmp_path}/events --drain",
        "count-site-traffic --drain",
        "clean-events",
        f"cluster-events --since {RUN_DATE} --z-order",
        f"refresh-pois --data {tmp_path} --load-date {RUN_DATE}",
        "audit-history --table silver.poi_history --keys poi_id",
        f"segment-events --data {tmp_path}",
        f"update-audience-history --since {RUN_DATE}",
        f"run-campaigns --data {tmp_path} --run-date {RUN_DATE}",
    ):
        main([*command.split(), "--lake", lake.root])

    assert (
        json.loads(capsys.readouterr().out.splitlines()[-1])["run_status"] == "SUCCESS"
    )
    assert collect_rows(
        campaigns.audience_table(lake).read(), "campaign_id", "device_id"
    ) == [("c", "d")]
    assert collect_rows(segments.audience_history(lake).read(), "segments") == [
        (["retail_visitor"],)
    ]
    assert collect_rows(traffic.hourly_traffic_table(lake).read()) == [
        (RUN_DATE, None, utc("2025-06-15T08:00"), 1, 1)
    ]
    main(
        [
            "sql",
            "--lake",
            lake.root,
            "--statement",
            "SELECT segments FROM gold_audience_history",
        ]
    )
    assert "retail_visitor" in capsys.readouterr().out


def test_query_command_writes_parquet_output(spark, tmp_path, data_root):
    main(
        [
            "query",
            "geo.bronze_health",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().total_rows > 0


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["run-campaigns", "--lake", "somewhere", "--data", "somewhere"])
    assert "--run-date" in capsys.readouterr().err.splitlines()[-1]
