"""Message pipeline jobs and reports over a directory of source tables. Jobs run in a new scratch lake."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.times import start_of_day, utc_date
from lakewright.operators.history import (
    build_history,
    current_versions,
    get_key_history,
    select_validity_intervals,
)
from lakewright.operators.joins import semi_join
from lakewright.operators.rows import latest, split_by_boundaries, union_by_name
from lakewright.plans.calendar import REPORTING_DAY
from lakewright.plans.messages import landing, monitoring, multiplexer, replay, targets
from lakewright.plans.messages.routes import (
    ACCOUNTS_ROUTE,
    LOYALTY_ROUTE,
    ORDERS_ROUTE,
    STANDARD_ROUTES,
    Route,
    save_routes,
)
from lakewright.runtime.scratch import materialize
from lakewright.runtime.small_tables import settings_to_df
from lakewright.sources.tables import read_table, stream_table
from lakewright.storage.lake import Lake
from lakewright.storage.merges import MERGE_TYPES

_ACCOUNT_COLUMNS = ("account_id", "customer_id", "region", "account_type", "status")
_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "amount",
    "status",
    "order_ts",
)


def _get_routed_changes(messages: DataFrame, routes: Sequence[Route]) -> DataFrame:
    topic_messages = messages.filter(
        F.col("topic").isin([route.topic for route in routes])
    )
    routes_df = settings_to_df(topic_messages.sparkSession, routes, Route)
    return multiplexer.select_accepted_changes(
        multiplexer.route_messages(topic_messages, routes_df)
    )


def accepted_changes(
    spark: SparkSession,
    data_dir: str,
    routes: Sequence[Route] = STANDARD_ROUTES,
    wanted: Column | str = "true",
) -> DataFrame:
    """Compute the multiplexer rows for the given routes directly from messages matching the ``wanted`` filter."""
    return _get_routed_changes(
        landing.deduplicate_messages(
            read_table(spark, data_dir, "topic_messages").filter(wanted)
        ),
        routes,
    )


def route_history(spark: SparkSession, data_dir: str, route: Route) -> DataFrame:
    """Compute the full version history of a route's target directly from the messages."""
    changes = targets.extract_route_changes(
        accepted_changes(spark, data_dir, [route]), route
    )
    return build_history(changes, targets.build_change_rules(route))


def _run_landing(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    landing.start_landing_stream(
        lake, stream_table(spark, data_dir, "topic_messages"), drain=True
    ).awaitTermination()
    return lake


def _run_multiplexer(spark: SparkSession, data_dir: str) -> Lake:
    lake = _run_landing(spark, data_dir)
    save_routes(lake)
    multiplexer.start_multiplexer_stream(lake, drain=True).awaitTermination()
    return lake


def _run_incremental_routing(
    spark: SparkSession, data_dir: str, routes: Sequence[Route]
) -> Lake:
    """Run the routing job in two increments, split at the start of the reporting day, and return the lake."""
    lake = Lake.scratch(spark)
    save_routes(lake, routes)
    for increment in split_by_boundaries(
        accepted_changes(spark, data_dir, routes), "msg_ts", start_of_day(REPORTING_DAY)
    ):
        multiplexer.multiplexer_table(lake).append(increment)
        targets.run_routing_job(lake).raise_failures()
    return lake


def landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into the landing table and return its parsed transactions."""
    transactions = (
        landing.landing_table(_run_landing(spark, data_dir))
        .read()
        .filter(landing.is_transaction())
    )
    return transactions.select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        "message_key",
        *StructType.fromDDL(landing.TRANSACTION_FIELDS).names,
        F.col("msg_value").cast("string").alias("payload"),
        "ingest_date",
        "row_hash",
    )


def multiplexed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics through the landing table into the multiplexer table and return its rows."""
    return targets.get_multiplexer_status(_run_multiplexer(spark, data_dir)).drop(
        "ingest_date", "processed_ts"
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing and multiplexer streams and return the dead letters from both."""
    return (
        landing.dead_letter_table(_run_multiplexer(spark, data_dir))
        .read()
        .drop("msg_ts", "quarantine_ts")
    )


def replayed_letters(
    spark: SparkSession, data_dir: str, new_route: Route = LOYALTY_ROUTE
) -> DataFrame:
    """Run the message jobs, activate an additional route, replay the dead letters, and return each replay result."""
    lake = _run_multiplexer(spark, data_dir)
    targets.run_routing_job(lake).raise_failures()
    save_routes(lake, [replace(new_route, is_active=True)])
    replay.replay_dead_letters(lake)

    id_columns = list(landing.MESSAGE_ID_COLUMNS)
    change_columns = ("target_table", "business_key", "operation")
    recovered = (
        multiplexer.multiplexer_table(lake)
        .read()
        .filter(F.col("topic") == new_route.topic)
    )
    current_records = current_versions(
        targets.get_route_target(lake, new_route).read()
    ).select("msg_id", "crnt_flag")
    return (
        replay.replay_results_table(lake)
        .read()
        .join(recovered.join(current_records, "msg_id", "left"), id_columns, "left")
        .select(
            *id_columns,
            "old_reason",
            "new_reason",
            *change_columns,
            F.isnotnull("crnt_flag").alias("is_current"),
        )
    )


def merged_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job for all routes and return the versions stored in their target tables."""
    lake = _run_incremental_routing(spark, data_dir, STANDARD_ROUTES)
    versions = union_by_name(
        targets.get_route_target(lake, route)
        .read()
        .withColumn("target_table", F.lit(route.target_table))
        for route in STANDARD_ROUTES
        if route.is_active and route.scd_type in MERGE_TYPES
    )
    return select_validity_intervals(versions, "target_table", "business_key", "msg_id")


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job for the order topic and return the latest-state (SCD1) table."""
    orders = targets.get_route_target(
        _run_incremental_routing(spark, data_dir, [ORDERS_ROUTE]), ORDERS_ROUTE
    ).read()
    return orders.select(*_ORDER_COLUMNS, F.col("eff_from").alias("updated_at"))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job for the account topic and return the history (SCD2) table."""
    accounts = targets.get_route_target(
        _run_incremental_routing(spark, data_dir, [ACCOUNTS_ROUTE]), ACCOUNTS_ROUTE
    ).read()
    return select_validity_intervals(accounts, *_ACCOUNT_COLUMNS)


def recent_orders(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the most recent orders that are neither deleted nor cancelled.

    An order's latest change determines whether it qualifies, so history is built only for the ``top`` orders.
    Redelivered messages produce identical changes, which affect neither step.
    """
    rules = targets.build_change_rules(ORDERS_ROUTE)
    newest_first = [F.desc_nulls_last("order_ts"), "order_id"]
    messages = read_table(spark, data_dir, "topic_messages").withColumn(
        "ingest_date", utc_date("msg_ts")
    )
    changes = materialize(
        targets.extract_route_changes(
            _get_routed_changes(messages, [ORDERS_ROUTE]), ORDERS_ROUTE
        ).drop("payload")
    )
    active_orders = latest(changes, rules.keys, ["eff_from", *rules.tiebreak]).filter(
        "NOT is_deleted AND status != 'CANCELLED'"
    )
    top_keys = materialize(
        active_orders.orderBy(*newest_first).limit(top).select(*rules.keys)
    )
    orders = current_versions(build_history(semi_join(changes, top_keys), rules))
    report = orders.select(*_ORDER_COLUMNS, F.col("eff_from").alias("updated_at")).drop(
        "quantity"
    )
    return report.orderBy(*newest_first).limit(top)


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each account, ordered by account ID."""
    accounts = current_versions(route_history(spark, data_dir, ACCOUNTS_ROUTE))
    return accounts.select(*_ACCOUNT_COLUMNS, "eff_from").orderBy("account_id")


def account_trail(
    spark: SparkSession, data_dir: str, account_id: str | None = None
) -> DataFrame:
    """Return the version history of one account, defaulting to the account with the most versions."""
    history = select_validity_intervals(
        route_history(spark, data_dir, ACCOUNTS_ROUTE), *_ACCOUNT_COLUMNS
    )
    if account_id is None:
        history = materialize(history)
        top_account = (
            history.groupBy("account_id")
            .count()
            .orderBy(F.desc("count"), "account_id")
            .first()
        )
        account_id = top_account.account_id if top_account else None
    return get_key_history(history, {"account_id": account_id})


def route_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all routes with their message traffic, plus any unrouted topics."""
    routes = settings_to_df(spark, STANDARD_ROUTES, Route)
    return monitoring.route_status(
        read_table(spark, data_dir, "topic_messages"), routes
    )
