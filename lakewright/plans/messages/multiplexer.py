"""Multiplex change records from all topics into one append-only table, tagged with their target table."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.records import field_text
from lakewright.functions.text import change_operation
from lakewright.operators.joins import join_dimension
from lakewright.operators.rows import computed_once
from lakewright.plans.messages.landing import (
    MESSAGE_ID_COLUMNS,
    as_dead_letters,
    dead_letter_table,
    is_transaction,
    landing_table,
)
from lakewright.plans.messages.routes import route_table
from lakewright.runtime.concurrency import run_together
from lakewright.runtime.scratch import cached
from lakewright.sources.files import decode_utf8
from lakewright.sources.records import with_json_record
from lakewright.storage.lake import Lake
from lakewright.storage.tables import AppendTable
from lakewright.streaming.runner import tail_table

log = logging.getLogger(__name__)

OPERATION_FIELD = "op_type"


def multiplexer_table(lake: Lake) -> AppendTable:
    return lake.append_table("bronze.message_multiplexer", "ingest_date")


def route_messages(
    messages: DataFrame, routes: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Add each message's target table, business key and operation, plus a quarantine_reason if it is invalid."""
    key_fields = F.split(F.trim("business_key_cols"), " *, *").alias("key_fields")
    active_routes = routes.filter("is_active").select(
        "topic", "target_table", "scd_type", key_fields
    )
    envelopes = messages.select(
        *MESSAGE_ID_COLUMNS, "msg_ts", "msg_value", "ingest_date", *passthrough_cols
    )
    routed = join_dimension(envelopes, active_routes, ["topic"], MESSAGE_ID_COLUMNS)
    routed = routed.withColumn(
        "payload", F.when(F.isnotnull("target_table"), decode_utf8("msg_value"))
    )
    key_and_operation = F.struct(
        F.transform("key_fields", lambda name: field_text("record", name)).alias("key"),
        change_operation(field_text("record", OPERATION_FIELD)).alias("operation"),
    )
    reason_expr = """CASE
        WHEN target_table IS NULL THEN 'unroutable'
        WHEN record IS NULL THEN 'json_parse_failed'
        WHEN exists(reading.key, part -> part IS NULL) THEN 'missing_key'
        WHEN reading.operation IS NULL THEN 'unknown_operation' END"""
    parsed = computed_once(
        with_json_record(routed, "payload"), "reading", key_and_operation
    ).withColumns(
        {
            "business_key": F.array_join("reading.key", "|"),
            "operation": F.col("reading.operation"),
            "quarantine_reason": F.expr(reason_expr),
        }
    )
    return parsed.drop("record", "reading", "key_fields")


def select_accepted_changes(routed: DataFrame) -> DataFrame:
    """Filter out quarantined messages and project the rest to the multiplexer table schema."""
    return routed.filter("quarantine_reason IS NULL").select(
        F.concat_ws(":", *MESSAGE_ID_COLUMNS).alias("msg_id"),
        *MESSAGE_ID_COLUMNS,
        "msg_ts",
        "target_table",
        "scd_type",
        "business_key",
        "operation",
        "payload",
        F.md5("payload").alias("row_hash"),
        "ingest_date",
    )


def multiplex_batch(lake: Lake, messages: DataFrame, batch: str) -> int:
    """Route one batch of deduplicated messages using the current route table and return the rejected count."""
    with cached(route_messages(messages, route_table(lake).read())) as routed:
        rejected = as_dead_letters(
            routed.filter("quarantine_reason IS NOT NULL"), F.col("quarantine_reason")
        )
        run_together(
            lake.spark,
            accepted=partial(
                multiplexer_table(lake).append, select_accepted_changes(routed), batch
            ),
            rejected=partial(dead_letter_table(lake).append, rejected, batch),
        )
        rejected_count = rejected.count()
    if rejected_count:
        log.warning(
            "Batch %s: %d messages went to the dead letters", batch, rejected_count
        )
    return rejected_count


def start_multiplexer_stream(lake: Lake, drain: bool = False) -> StreamingQuery:
    """Start a stream that routes change messages from the landing table. Transactions use a separate stream."""
    source_table = landing_table(lake)
    batch_handler = partial(multiplex_batch, lake)
    return tail_table(
        lake,
        "message_multiplexer",
        source_table,
        ~is_transaction(),
        batch_handler,
        "30 seconds",
        drain,
    )
