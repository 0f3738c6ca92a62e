"""Ingest broker messages into the landing table: deduplicate, parse transactions and quarantine invalid ones."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright import __version__
from lakewright.functions.text import fingerprint
from lakewright.functions.times import utc_date
from lakewright.operators.rows import latest
from lakewright.operators.schemas import with_typed_fields
from lakewright.runtime.concurrency import run_together
from lakewright.runtime.scratch import cached
from lakewright.sources.broker import Subscription, stream_topics
from lakewright.sources.files import decode_utf8
from lakewright.sources.records import with_json_record
from lakewright.storage.lake import Lake
from lakewright.storage.tables import AppendTable
from lakewright.streaming.deduplication import append_new_rows
from lakewright.streaming.runner import start_foreach_batch

log = logging.getLogger(__name__)

MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")
TRANSACTION_TOPIC = "events.transactions"
TRANSACTION_FIELDS = """
    transaction_id string, account_id string, customer_id string, amount double, currency string,
    transaction_type string, merchant_id string, status string, channel string, event_ts timestamp, region string"""


def landing_table(lake: Lake) -> AppendTable:
    return lake.append_table("landing.messages", "topic", "ingest_date")


def dead_letter_table(lake: Lake) -> AppendTable:
    return lake.append_table("quarantine.messages", "ingest_date")


def is_transaction() -> Column:
    return F.col("topic") == TRANSACTION_TOPIC


def deduplicate_messages(envelopes: DataFrame) -> DataFrame:
    """Deduplicate messages by topic, partition and offset, and add ingest_date (the UTC date of msg_ts).

    The offset comes first in the key because topic names share a prefix, which makes them slow to sort.
    """
    return latest(envelopes, MESSAGE_ID_COLUMNS[::-1], ["msg_ts"]).withColumn(
        "ingest_date", utc_date("msg_ts")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add message_key and, for transactions, the typed fields and row_hash. The raw payload is preserved."""
    parsed = with_json_record(
        messages, F.when(is_transaction(), decode_utf8("msg_value"))
    )
    typed = with_typed_fields(parsed, TRANSACTION_FIELDS)
    return typed.withColumns(
        {
            "message_key": F.make_valid_utf8(F.col("msg_key").cast("string")),
            "row_hash": F.when(
                is_transaction(),
                fingerprint("transaction_id", "account_id", "amount", "event_ts"),
            ),
        }
    ).drop("record", "msg_key")


def as_dead_letters(messages: DataFrame, reason: Column) -> DataFrame:
    return messages.select(
        *MESSAGE_ID_COLUMNS,
        "msg_ts",
        F.col("msg_value").alias("raw_payload"),
        reason.alias("quarantine_reason"),
        "ingest_date",
        F.current_timestamp().alias("quarantine_ts"),
    )


def land_batch(lake: Lake, envelopes: DataFrame, batch: str) -> dict[str, int]:
    """Ingest the new messages in one batch and return the valid and invalid counts.

    Transactions without a parseable transaction_id go to the dead-letter table. Messages from other
    topics are ingested as is, because their validation depends on the route configuration.
    """

    def append_and_count(table: AppendTable, df: DataFrame) -> int:
        return append_new_rows(
            table, df, MESSAGE_ID_COLUMNS, "ingest_date", batch
        ).count()

    audit_columns = {
        "ingest_ts": F.current_timestamp(),
        "job_version": F.lit(__version__),
    }
    is_invalid = is_transaction() & F.isnull("transaction_id")
    with cached(parse_messages(deduplicate_messages(envelopes))) as parsed:
        dead_letters = as_dead_letters(
            parsed.filter(is_invalid), F.lit("json_parse_failed")
        )
        counts = run_together(
            lake.spark,
            valid=partial(
                append_and_count,
                landing_table(lake),
                parsed.filter(~is_invalid).withColumns(audit_columns),
            ),
            invalid=partial(append_and_count, dead_letter_table(lake), dead_letters),
        )
    log.info("Landed batch %s: %s", batch, counts)
    return counts


def start_landing_stream(
    lake: Lake, envelopes: DataFrame, drain: bool = False
) -> StreamingQuery:
    """Start the landing stream. ``envelopes`` must have the schema of the topic_messages table."""
    return start_foreach_batch(
        lake,
        "message_landing",
        envelopes,
        partial(land_batch, lake),
        "30 seconds",
        drain,
    )


def consume_topics(
    lake: Lake, subscription: Subscription, drain: bool = False
) -> StreamingQuery:
    """Stream messages from the subscribed broker topics into the landing table."""
    return start_landing_stream(lake, stream_topics(lake.spark, subscription), drain)
