"""The scheduled routing job, which merges pending multiplexer rows into each route's target table."""

import logging
from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.records import content_hash, field_text, cast_fields
from lakewright.operators.history import ChangeRules
from lakewright.operators.joins import join_dimension
from lakewright.operators.rows import union_by_name
from lakewright.plans.messages.multiplexer import OPERATION_FIELD, multiplexer_table
from lakewright.plans.messages.routes import Route, load_active_routes, route_table
from lakewright.runtime.concurrency import JobResults, run_isolated
from lakewright.runtime.small_tables import parse_name_list
from lakewright.sources.records import with_json_record
from lakewright.storage.lake import Lake
from lakewright.storage.ledger import Ledger
from lakewright.storage.merges import MERGE_TYPES, ChangeTarget
from lakewright.storage.tables import BATCH, collect_distinct_values

log = logging.getLogger(__name__)


def build_change_rules(route: Route) -> ChangeRules:
    """Build change detection rules that track every payload field except the operation."""
    return ChangeRules(
        parse_name_list(route.business_key_cols),
        ["content_hash"],
        ["msg_partition", "msg_offset"],
    )


def get_route_target(lake: Lake, route: Route) -> ChangeTarget:
    return ChangeTarget(
        lake, f"gold.{route.target_table}", build_change_rules(route), route.scd_type
    )


def extract_route_changes(multiplexer_df: DataFrame, route: Route) -> DataFrame:
    """Convert a route's multiplexer rows to change records with key columns, typed columns and the full payload."""
    parsed = with_json_record(
        multiplexer_df.filter(F.col("topic") == route.topic), "payload"
    )
    return parsed.select(
        *[
            field_text("record", key).alias(key)
            for key in parse_name_list(route.business_key_cols)
        ],
        *(cast_fields("record", route.target_columns) if route.target_columns else []),
        "business_key",
        "payload",
        content_hash("record", ignoring=OPERATION_FIELD).alias("content_hash"),
        "msg_id",
        "msg_partition",
        "msg_offset",
        F.col("msg_ts").alias("eff_from"),
        F.expr("operation = 'DELETE' AS is_deleted"),
    )


def run_routing_job(lake: Lake, now: datetime | None = None) -> JobResults[list[str]]:
    """Merge pending batches into each active route's target and return the merged batches by topic.

    Batches are marked as processed only after merging, and merges are idempotent, so an interrupted job is
    safe to rerun. A route that fails or has an unknown merge type stays pending without blocking other routes.
    """
    source = multiplexer_table(lake)
    routes = {route.topic: route for route in load_active_routes(lake)}
    ledger = Ledger(source)

    def merge_batches(route: Route, batches: list[str]) -> list[str]:
        get_route_target(lake, route).merge(
            extract_route_changes(source.read(batches), route)
        )
        return batches

    merge_jobs = {}
    for topic, batches in ledger.pending(routes).items():
        if routes[topic].scd_type in MERGE_TYPES:
            merge_jobs[topic] = partial(merge_batches, routes[topic], batches)
        else:
            log.warning(
                "Changes of %s stay pending: unknown merge type %s",
                topic,
                routes[topic].scd_type,
            )
    if not merge_jobs:
        log.info("No changes to merge")
        return JobResults()
    job_results = run_isolated(lake.spark, merge_jobs)
    ledger.mark(job_results.results, now)
    return job_results


def get_multiplexer_status(
    lake: Lake, batches: Collection[str] | None = None
) -> DataFrame:
    """Return multiplexer rows with processed_flag and processed_ts, optionally limited to the given batches."""
    source = multiplexer_table(lake)
    ledger_entries = (
        Ledger(source)
        .entries()
        .withColumnsRenamed({"consumer": "topic", "batch": BATCH})
    )
    joined = join_dimension(
        source.read(batches, with_batch=True),
        ledger_entries,
        ["topic", BATCH],
        ["msg_id"],
    )
    return joined.withColumn("processed_flag", F.isnotnull("processed_ts")).drop(BATCH)


def get_pending_status(lake: Lake) -> DataFrame:
    """Return ``get_multiplexer_status`` rows for each route's pending batches."""
    pending = Ledger(multiplexer_table(lake)).pending(
        collect_distinct_values(route_table(lake).read(), "topic")
    )
    topic_dfs = [
        get_multiplexer_status(lake, batches).filter(F.col("topic") == topic)
        for topic, batches in pending.items()
    ]
    return union_by_name([get_multiplexer_status(lake, []), *topic_dfs])


def get_status_since(lake: Lake, since: datetime) -> DataFrame:
    """Return ``get_multiplexer_status`` rows for the batches processed at or after ``since``."""
    recent_entries = (
        Ledger(multiplexer_table(lake)).entries().filter(F.col("processed_ts") >= since)
    )
    return get_multiplexer_status(
        lake, collect_distinct_values(recent_entries, "batch")
    )
