"""Report tests on small synthetic datasets with hand-computed results: ties, null groups and boundary dates."""

import json
from datetime import date

import pytest

from lakewright.plans.costs import queries as costs
from lakewright.plans.cross_checks import load_cross_check_sql
from lakewright.plans.geo import queries as geo
from lakewright.plans.invoices import variance
from lakewright.plans.messages import queries as messages
from lakewright.plans.orders import queries as orders
from tests.support import (
    assert_rows,
    append_source_file,
    collect_rows,
    run_sql,
    source,
    utc,
)

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))
WEEK_AGO = date(2025, 6, 8)
TODAY = date(2025, 6, 15)
HERE = {"latitude": 0.0, "longitude": 0.0}
AWAY = {"latitude": 10.0, "longitude": 10.0}
# Spacing in degrees between regional cell centres along the equator.
REGIONAL_STEP = 0.026955


@pytest.fixture(scope="module")
def places(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("places")
    events = [
        ("old", "d", HERE, "2025-03-31T23:59:59", "2025-06-07T23:59:59", -10.0),
        ("resent", "d", HERE, "2025-04-01", "2025-06-01", -20.0),
        ("resent", "d", HERE, "2025-04-01", "2025-06-08", -70.0),
        ("mute", "d", HERE, "2025-04-02", "2025-06-08", float("nan")),
        ("other", "e", HERE, "2025-04-02T23:59:59", "2025-06-01", None),
        ("far", "e", AWAY, "2025-04-02", "2025-06-20", None),
    ]
    rows = [
        {
            "event_id": event_id,
            "device_id": device_id,
            **coords,
            "event_ts": utc(event_ts),
            "signal_strength": signal,
        }
        | {
            "source_file": "f",
            "source_line": line_no,
            "source_modified": utc(modified_ts),
        }
        for line_no, (
            event_id,
            device_id,
            coords,
            event_ts,
            modified_ts,
            signal,
        ) in enumerate(events)
    ]
    append_source_file(data_dir, "network_events", *rows)
    pois = [
        ("p", MARCH, "transit", HERE),
        ("p", APRIL, "retail", HERE),
        ("p", MAY, "retail", HERE),
    ]
    pois += [
        ("q", MAY, None, HERE),
        ("r", MARCH, "retail", {}),
        (None, MAY, "retail", HERE),
    ]
    rows = [
        {"poi_id": poi_id, "load_date": load_date, "poi_category": category, **coords}
        for poi_id, load_date, category, coords in pois
    ]
    append_source_file(data_dir, "poi_staging", *rows)
    append_source_file(
        data_dir,
        "cell_sites",
        {"cell_site_id": "s2", **HERE},
        {"cell_site_id": "s1", **HERE},
    )
    dates = {"start_date": APRIL, "end_date": date(2025, 4, 2), "run_date": TODAY}
    campaign = {
        "campaign_id": "c",
        "target_segments": ["retail_visitor"],
        "is_active": True,
    }
    append_source_file(data_dir, "campaigns", campaign | dates)
    return str(data_dir)


def test_device_signal_window_starts_at_midnight_a_week_ago(spark, places):
    assert_rows(
        geo.device_signal(spark, places).drop("cell_id"),
        [
            ("d", WEEK_AGO, "s1", "retail", "rural", 2, -70.0),
            ("e", date(2025, 6, 20), None, None, "rural", 1, None),
        ],
    )


def test_events_are_left_joined_to_pois_by_cell(spark, places):
    matched_pairs = [
        (event_id, poi_id)
        for event_id in ("old", "resent", "mute", "other")
        for poi_id in "pq"
    ]
    assert_rows(
        geo.events_with_cell_pois(spark, places).select("event_id", "poi_id"),
        [*matched_pairs, ("far", None)],
    )


def test_poi_version_is_effective_from_midnight_of_load_date(spark, places):
    segments_df = geo.event_segments_as_of(spark, places).select(
        "event_id", "nearby_poi_count", "segments"
    )
    april_rows = [
        (event_id, 1, ["retail_visitor"]) for event_id in ("resent", "mute", "other")
    ]
    assert_rows(
        segments_df, [("old", 1, ["transit_commuter"]), *april_rows, ("far", 0, [])]
    )


def test_current_pois_are_effective_from_last_change(spark, places):
    actual = collect_rows(geo.current_poi_list(spark, places), "poi_id", "eff_from")
    assert actual == [
        ("q", utc("2025-05-01")),
        ("p", utc("2025-04-01")),
        ("r", utc("2025-03-01")),
    ]
    assert collect_rows(geo.poi_category_shares(spark, places)) == [
        ("retail", 2, 66.67),
        (None, 1, 33.33),
    ]


def test_campaign_reach_counts_device_as_new_only_on_its_first_day(spark, places):
    expected = [("c", APRIL, 1, 1, 1, 1), ("c", date(2025, 4, 2), 2, 2, 1, 2)]
    assert_rows(geo.campaign_daily_reach(spark, places), expected)


@pytest.fixture(scope="module")
def topics(tmp_path_factory) -> str:
    order_defaults = {"status": "NEW", "order_ts": "2025-06-09T00:00Z"}
    changes = [
        ("orders", 1, {"order_id": "b", **order_defaults}),
        ("orders", 2, {"order_id": "b", **order_defaults, "op_type": "U"}),
        ("orders", 1, {"order_id": "a", **order_defaults, "status": "cancelled"}),
        ("orders", 1, {"order_id": "undated", "status": "NEW"}),
        ("orders", 1, {"order_id": "no status"}),
        (
            "orders",
            2,
            {"order_id": "cancelled", **order_defaults, "status": "CANCELLED"},
        ),
        ("orders", 1, {"order_id": "cancelled", **order_defaults}),
        ("orders", 3, {"order_id": "deleted", **order_defaults}),
        ("orders", 3, {"order_id": "deleted", **order_defaults, "op_type": "D"}),
        ("accounts", 1, {"account_id": "back", "status": "CLOSED"}),
        ("accounts", 2, {"account_id": "back", "op_type": "D"}),
        ("accounts", 3, {"account_id": "back", "status": "CLOSED"}),
        ("accounts", 1, {"account_id": "Z"}),
        ("accounts", 1, {"account_id": "unknown", "op_type": "D"}),
        ("zebra", 5, {}),
    ]
    rows = [
        {
            "topic": f"events.{topic}",
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_ts": utc(f"2025-06-0{day}"),
        }
        | {"msg_value": json.dumps(payload).encode()}
        for offset, (topic, day, payload) in enumerate(changes)
    ]
    data_dir = tmp_path_factory.mktemp("topics")
    append_source_file(data_dir, "topic_messages", *rows, rows[0])
    return str(data_dir)


def test_recent_orders_break_ties_by_id_and_ignore_noop_updates(spark, topics):
    actual = collect_rows(
        messages.recent_orders(spark, topics), "order_id", "updated_at"
    )
    assert actual == [
        (order_id, utc("2025-06-01")) for order_id in ("a", "b", "undated")
    ]
    assert collect_rows(messages.recent_orders(spark, topics, top=1), "order_id") == [
        ("a",)
    ]


def test_deleted_account_is_effective_from_reinsertion(spark, topics):
    actual = collect_rows(
        messages.current_accounts(spark, topics), "account_id", "status", "eff_from"
    )
    assert actual == [
        ("Z", None, utc("2025-06-01")),
        ("back", "CLOSED", utc("2025-06-03")),
    ]


def test_route_status_includes_idle_routes_and_unrouted_topics(spark, topics):
    assert collect_rows(
        messages.route_status(spark, topics),
        "is_active",
        "message_count",
        "latest_msg_ts",
    ) == [
        (True, 5, utc("2025-06-03")),
        (False, 0, None),
        (True, 9, utc("2025-06-03")),
        *[(True, 0, None)] * 3,
        (None, 1, utc("2025-06-05")),
    ]


def write_billing_data(data_dir, *lines: dict) -> str:
    """Write billing lines (default period 2024-12), a cost centre and supplier benchmarks of 10 per unit."""
    defaults = dict(
        asset_category="poles",
        asset_id="a",
        billing_period="2024-12",
        supplier_id="s",
        quantity=1.0,
    )
    append_source_file(
        data_dir,
        "cost_feed",
        *[
            {"line_id": line_id, **defaults, **line}
            for line_id, line in enumerate(lines)
        ],
    )
    append_source_file(
        data_dir,
        "supplier_terms",
        *[
            {"supplier_id": supplier_id, "benchmark_rate_per_unit": 10.0}
            for supplier_id in "rs"
        ],
    )
    append_source_file(
        data_dir,
        "cost_centres",
        {"region": "north", "asset_category": "poles", "cost_centre_id": "c"},
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def bills(tmp_path_factory) -> str:
    return write_billing_data(
        tmp_path_factory.mktemp("bills"),
        {"region": "north", "cost_amount": 11.1, "install_year": 2021},
        {"region": "north", "cost_amount": 12.2, "install_year": 2020},
        {
            "region": "North",
            "cost_amount": 13.3,
            "install_year": 2020,
            "asset_id": None,
            "supplier_id": "r",
        },
        {},
        {"region": "north", "cost_amount": 10.5, "billing_period": "2025-01"},
    )


def test_costs_by_category_count_lines_and_sort_null_groups_last(spark, bills):
    assert collect_rows(
        costs.costs_by_category(spark, bills).drop("asset_category", "anomaly_count")
    ) == [
        (2025, "north", 10.5, 1, 5.0, 0),
        (2024, "north", 23.3, 2, 16.5, 2),
        (2024, "North", 13.3, 0, 33.0, 1),
        (2024, None, None, 1, None, 0),
    ]


def test_mid_life_age_bucket_starts_at_five_years(spark, bills):
    assert collect_rows(costs.costs_by_age(spark, bills).drop("asset_category")) == [
        (None, 1, None, None, 0),
        ("Mid-life (5-9 yrs)", 1, 12.75, 25.5, 2),
        ("New (0-4 yrs)", 1, 11.1, 11.1, 1),
    ]


def test_budgets_count_distinct_assets_and_include_unassigned_costs(spark, bills):
    assert collect_rows(
        costs.centre_budgets(spark, bills).drop("cost_centre_name", "division")
    ) == [
        ("c", 2025, 10.5, 1, 0.5),
        ("c", 2024, 23.3, 1, 3.3),
        ("UNASSIGNED", 2024, 13.3, 1, 3.3),
    ]


def test_top_overspenders_break_exact_ties_by_supplier(spark, bills):
    actual = collect_rows(costs.top_overspenders(spark, bills).drop("asset_category"))
    assert actual == [("r", 1, 13.3, 10.0, 3.3, 33.0), ("s", 2, 23.3, 20.0, 3.3, 16.5)]


def test_anomalies_sort_by_signed_z_score_and_start_in_2023(spark, tmp_path):
    outliers = [
        (-100.0, "2024-01"),
        (100.0, "2023-01"),
        (100.0, "2024-01"),
        (-100.0, "2022-12"),
    ]
    lines = [
        {"cost_amount": cost, "billing_period": period} for cost, period in outliers
    ] + [{"cost_amount": 0.0}] * 97
    actual = collect_rows(
        costs.top_anomalies(spark, write_billing_data(tmp_path, *lines)),
        "line_id",
        "z_score",
    )
    assert actual == [
        (1, pytest.approx(5)),
        (2, pytest.approx(5)),
        (0, pytest.approx(-5)),
    ]


def test_top_decile_has_three_of_21_cells_and_adjacent_cells_form_a_zone(
    spark, tmp_path
):
    cost_overrides = {0: 9.0, 1: 8.0, 3: 7.0, 4: 7.0, 20: None}
    lines = [
        {
            "latitude": 0.0,
            "longitude": n * REGIONAL_STEP,
            "cost_amount": cost_overrides.get(n, 1.0),
        }
        for n in range(21)
    ]
    data_dir = write_billing_data(tmp_path, *lines, {"cost_amount": 99.0})
    cells_df = costs.cost_map(spark, data_dir).filter("cell_resolution = 7")
    ranks = {
        row[0]: row[1:]
        for row in collect_rows(cells_df, "cell_id", "cost_rank", "cost_decile")
    }
    assert len(ranks) == 21 and [ranks[f"7:{step}:0"] for step in cost_overrides] == [
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 2),
        (21, 10),
    ]
    assert collect_rows(costs.top_decile_cells(spark, data_dir), "cell_id") == [
        ("7:0:0",),
        ("7:1:0",),
        ("7:3:0",),
    ]
    zones_df = costs.hotspot_zones(spark, data_dir).select(
        "zone_id", "cell_count", "total_cost"
    )
    assert_rows(zones_df, [("7:0:0", 2, 17.0), ("7:3:0", 1, 7.0)])


def test_variance_summary_counts_invoice_once_per_asset(spark):
    invoices_df = spark.createDataFrame(
        [
            ("a.pdf", "a", MARCH, None, "POLES", 110.0),
            ("b.pdf", "b", MARCH, None, "POLES", None),
        ],
        """file_path string, supplier_id string, billing_period date, invoice_number string, invoice_type string,
        total_amount double""",
    )
    assets = [
        {
            "supplier_id": supplier_id,
            "billing_period": period,
            "theoretical_monthly_cost": cost,
        }
        for supplier_id, period, cost in (
            ("a", MARCH, 100.0),
            ("a", MARCH, 110.0),
            ("a", APRIL, 1.0),
            ("b", MARCH, 5.0),
        )
    ]
    summary_df = variance.variance_summary(
        variance.asset_variances(invoices_df, source("asset_register", *assets))
    )
    actual = collect_rows(summary_df.drop("invoice_type", "billing_period"))
    assert actual == [("a", 2, 210.0, 220.0, 5.0, 1), ("b", 1, 5.0, None, None, 0)]


def test_catalog_metrics_match_landed_data_after_each_run(spark, data_root):
    metric_sql_by_object = {
        "bronze.orders_raw": "sum(amount) FROM bronze_orders",
        "silver.orders": "sum(amount) FROM silver_orders",
        "gold.orders_curated": "sum(amount) FROM curated_orders",
        "gold.orders_daily_summary": "sum(completed_revenue) FROM daily_summary",
        "reporting.v_today_orders": "sum(amount) FROM todays_orders",
        "reporting.v_revenue_by_channel": "sum(completed_revenue) FROM revenue_by_channel",
        "reporting.v_failed_orders": "sum(amount) FROM failed_orders",
    }
    data_dir, expected = data_root / "sf0.001", []
    for run_no, cutoff_date in enumerate(("2025-06-12", "9999-01-01"), 1):
        landed_cte = f"landed AS (FROM landing_files WHERE modified_ts < TIMESTAMPTZ '{cutoff_date} 00:00:00+00')"
        for object_name, metric_sql in metric_sql_by_object.items():
            agg_expr, _, query_name = metric_sql.partition(" FROM ")
            subquery = load_cross_check_sql(query_name).replace(
                "landing_files", "landed"
            )
            sql = f"WITH {landed_cte} SELECT count(*), {agg_expr} FROM ({subquery})"
            expected.append((run_no, object_name, *run_sql(sql, data_dir)[1][0]))
    assert_rows(
        orders.catalog_figures(spark, str(data_dir)).drop("object_kind"), expected
    )
