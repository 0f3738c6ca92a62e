"""Test message processing from the broker to the target and transaction tables, across batches, crashes and restarts.

The malformed messages are synthetic test data.
"""

import json
import logging
import random
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq

from lakewright import jobs
from lakewright.operators.history import select_validity_intervals
from lakewright.plans.calendar import REPORTING_DAY, end_of_day
from lakewright.plans.cross_checks import load_cross_check_sql
from lakewright.plans.messages import landing, monitoring, multiplexer, replay, targets
from lakewright.plans.messages.routes import Route, save_routes
from lakewright.plans.transactions import gold, silver
from lakewright.sources.tables import stream_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_source_file,
    fails_after,
    fails_once,
    collect_rows,
    utc,
    values,
)

NOON = utc("2025-06-10T12:00")
NOW = end_of_day(REPORTING_DAY)
STOCK_ROUTE = Route("stock", "stock", "SCD2", "shop, item", target_columns="units int")


def make_message(
    topic: str, offset: int, value: dict | bytes | None, minute: int = 0
) -> dict:
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    msg_ts = NOON + timedelta(minutes=minute)
    return {
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_ts": msg_ts,
        "msg_value": payload,
    }


def stock(offset: int, minute: int, **fields) -> dict:
    return make_message("stock", offset, {"shop": "s", "item": "i", **fields}, minute)


def make_transaction_message(offset: int, transaction_id: str, **fields) -> dict:
    defaults = {
        "account_id": "a",
        "amount": 1.005,
        "currency": " usd",
        "status": "PENDING",
        "event_ts": "2025-06-10T12:00:00Z",
    }
    return make_message(
        landing.TRANSACTION_TOPIC,
        offset,
        {"transaction_id": transaction_id, **defaults, **fields},
    )


def run_landing(lake, source_dir, *messages: dict) -> None:
    append_source_file(source_dir, "topic_messages", *messages)
    landing.start_landing_stream(
        lake, stream_table(lake.spark, str(source_dir), "topic_messages"), drain=True
    ).awaitTermination()


def run_multiplexer(lake, source_dir, *messages: dict) -> None:
    run_landing(lake, source_dir, *messages)
    multiplexer.start_multiplexer_stream(lake, drain=True).awaitTermination()


def run_through_gold(lake) -> None:
    silver.start_silver_stream(lake, drain=True, now=NOW).awaitTermination()
    gold.start_gold_stream(lake, drain=True).awaitTermination()


def test_each_message_is_routed_exactly_once_despite_redelivery(lake, tmp_path):
    save_routes(
        lake, [STOCK_ROUTE, Route("paused", "paused", "SCD1", "id", is_active=False)]
    )
    messages = [
        make_transaction_message(1, "t"),
        make_message(landing.TRANSACTION_TOPIC, 2, b"\xff{}"),
        stock(3, 0),
        make_message("stock", 4, None),
        make_message("stock", 5, {"shop": "s"}),
        stock(6, 0, op_type=""),
        make_message("paused", 7, b"\xff"),
        make_message("", 8, {"id": 1}),
    ]
    run_multiplexer(lake, tmp_path, *messages[:5], *messages[:2])
    run_multiplexer(lake, tmp_path, *messages)

    assert values(
        landing.landing_table(lake).read().filter(landing.is_transaction()),
        "msg_offset",
    ) == [1]
    assert collect_rows(
        multiplexer.multiplexer_table(lake).read(),
        "msg_id",
        "business_key",
        "operation",
    ) == [("stock:0:3", "s|i", "INSERT")]
    dead_letters_df = (
        landing.dead_letter_table(lake)
        .read()
        .select("topic", "msg_offset", "raw_payload", "quarantine_reason")
    )
    expected_reasons = {
        2: "json_parse_failed",
        4: "json_parse_failed",
        5: "missing_key",
        6: "unknown_operation",
        7: "unroutable",
        8: "unroutable",
    }
    assert_rows(
        dead_letters_df,
        [
            (messages[n - 1]["topic"], n, messages[n - 1]["msg_value"], reason)
            for n, reason in expected_reasons.items()
        ],
    )


def test_routing_recovers_from_crash_between_merge_and_ledger_update(
    lake, tmp_path, caplog
):
    invalid_route = Route("other", "other", "SCD3", "id")
    save_routes(lake, [STOCK_ROUTE, invalid_route])
    run_multiplexer(
        lake,
        tmp_path,
        stock(1, 0, units=1),
        stock(2, 20, units=1.0),
        make_message("other", 1, {"id": 1}),
    )
    with fails_once("lakewright.storage.ledger.Ledger.mark"):
        targets.run_routing_job(lake)
    assert not any(values(targets.get_multiplexer_status(lake), "processed_flag"))

    run_multiplexer(lake, tmp_path, stock(3, 10, op_type="D"))
    with caplog.at_level(logging.WARNING):
        assert len(targets.run_routing_job(lake, NOW).results["stock"]) == 2
    assert "SCD3" in caplog.text
    history_df = select_validity_intervals(
        targets.get_route_target(lake, STOCK_ROUTE).read(), "msg_offset"
    )
    assert_rows(
        history_df,
        [
            (1, NOON, NOON + timedelta(minutes=10), False),
            (2, NOON + timedelta(minutes=20), None, True),
        ],
    )

    status_df = targets.get_multiplexer_status(lake)
    assert_rows(
        monitoring.compute_throughput(targets.get_status_since(lake, NOW), NOW),
        monitoring.compute_throughput(status_df, NOW),
    )
    assert_rows(
        targets.get_pending_status(lake), status_df.filter("NOT processed_flag")
    )
    assert collect_rows(monitoring.compute_throughput(status_df, NOW)) == [
        (NOW, "stock", 3)
    ]
    assert collect_rows(
        monitoring.compute_backlog(status_df, NOON + timedelta(seconds=119))
    ) == [("other", "INSERT", 1, NOON, NOON, 1)]
    assert targets.run_routing_job(lake).results == {}

    save_routes(lake, [replace(invalid_route, scd_type="SCD1")])
    assert list(targets.run_routing_job(lake).results) == ["other"]
    assert all(values(targets.get_multiplexer_status(lake), "processed_flag"))


def test_dead_letters_replay_once_after_route_activation_despite_crash(lake, tmp_path):
    save_routes(lake, [replace(STOCK_ROUTE, is_active=False)])
    malformed_messages = [
        make_message("stock", 3, {"shop": "s"}),
        make_message(landing.TRANSACTION_TOPIC, 4, b"cut"),
    ]
    run_multiplexer(
        lake, tmp_path, stock(1, 0, units=1), stock(2, 5, units=2), *malformed_messages
    )
    save_routes(lake, [STOCK_ROUTE])
    with fails_after("lakewright.plans.messages.replay.run_routing_job"):
        replay.replay_dead_letters(lake)
    assert [replay.replay_dead_letters(lake) for _ in range(2)] == [0, 0]

    assert_rows(
        multiplexer.multiplexer_table(lake).read().select("msg_offset"), [(1,), (2,)]
    )
    versions_df = (
        targets.get_route_target(lake, STOCK_ROUTE)
        .read()
        .select("units", "eff_from", "crnt_flag")
    )
    assert_rows(versions_df, [(1, NOON, False), (2, NOON + timedelta(minutes=5), True)])
    replay_results_df = (
        replay.replay_results_table(lake).read().select("msg_offset", "new_reason")
    )
    assert_rows(
        replay_results_df,
        [(1, None), (2, None), (3, "missing_key"), (4, "json_parse_failed")],
    )


def test_updated_transaction_is_removed_from_previous_aggregate_despite_crash(
    lake, tmp_path, caplog
):
    run_landing(
        lake,
        tmp_path,
        make_transaction_message(1, "moves"),
        make_transaction_message(2, "stays", account_id="b"),
    )
    run_through_gold(lake)
    run_landing(
        lake,
        tmp_path,
        make_transaction_message(
            3,
            "moves",
            account_id="c",
            status="completed",
            event_ts="2025-06-11T00:00:00Z",
        ),
        make_transaction_message(4, "stays", amount=9, event_ts="2025-06-09T00:00:00Z"),
        make_transaction_message(5, "stays", amount=0.004, event_ts=None),
    )
    with fails_after("lakewright.plans.transactions.silver.upsert"):
        run_through_gold(lake)
    with caplog.at_level(logging.WARNING):
        run_through_gold(lake)

    facts_df = gold.daily_facts(lake).read()
    assert_rows(
        facts_df.selectExpr("account_id", "day(event_date)", "status", "total_amount"),
        [("b", 10, "PENDING", 1.01), ("c", 11, "COMPLETED", 1.01)],
    )
    assert values(
        gold.reconcile_facts(
            lake, silver.silver_transactions_table(lake).read(), facts_df
        ),
        "status",
    ) == ["PASS"]
    gold.daily_facts(lake).overwrite(facts_df.filter("account_id = 'b'"))
    assert values(jobs.reconcile_transactions(lake), "status") == ["FAIL"]
    reasons = values(silver.transaction_quarantine_table(lake).read(), "failure_reason")
    assert reasons == ["amount_positive|event_ts_not_null|event_ts_not_future"]
    assert_rows(
        silver.quality_metrics(lake).read().select("total_rows", "below_threshold"),
        [(2, False), (3, True)],
    )
    assert "Quality alert" in caplog.text


def test_out_of_order_delivery_produces_same_transaction_tables(
    lake, tmp_path, data_root
):
    data_dir = data_root / "sf0.01"
    messages = pq.read_table(
        data_dir / "topic_messages.parquet",
        filters=[("topic", "=", landing.TRANSACTION_TOPIC)],
    ).to_pylist()
    random.Random(11).shuffle(messages)
    midpoint = len(messages) // 2
    for batch in (messages[: midpoint + 100], messages[midpoint:]):
        run_landing(lake, tmp_path, *batch)
        run_through_gold(lake)

    tables = {
        "latest_transactions": silver.silver_transactions_table(lake)
        .read()
        .drop(*silver.ARRIVAL_ORDER),
        "daily_facts": gold.daily_facts(lake).read().drop("load_ts"),
        "observed_account_history": select_validity_intervals(
            gold.account_dimension(lake).read(), "account_id", *gold.ACCOUNT_ATTRIBUTES
        ),
    }
    for name, df in tables.items():
        assert_matches_sql(df, load_cross_check_sql(name), data_dir)


def test_streams_create_tables_on_empty_input(lake, tmp_path):
    run_landing(lake, tmp_path)
    run_through_gold(lake)
    assert (
        gold.daily_facts(lake).read().isEmpty()
        and gold.account_dimension(lake).read().isEmpty()
    )
    run_landing(lake, tmp_path, make_transaction_message(1, "first"))
    run_through_gold(lake)
    assert (
        gold.daily_facts(lake).read().count()
        == gold.account_dimension(lake).read().count()
        == 1
    )
