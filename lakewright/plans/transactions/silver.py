"""Standardise and validate landed transactions, and upsert the latest state of each into silver."""

import logging
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakewright.functions.text import code, fingerprint
from lakewright.functions.times import utc_date
from lakewright.operators.joins import join_dimension
from lakewright.operators.quality import (
    QUALITY_THRESHOLD,
    compute_quality_scores,
    validate,
)
from lakewright.operators.rows import latest
from lakewright.plans.messages.landing import (
    TRANSACTION_FIELDS,
    TRANSACTION_TOPIC,
    is_transaction,
    landing_table,
)
from lakewright.runtime.concurrency import run_together
from lakewright.runtime.scratch import cached, materialize
from lakewright.storage.lake import Lake
from lakewright.storage.merges import upsert
from lakewright.storage.tables import DATA_FILE, AppendTable, SnapshotTable
from lakewright.streaming.runner import tail_table

log = logging.getLogger(__name__)

# Allowed currency and status codes for a valid transaction.
VALID_CURRENCIES = ("USD", "CAD", "EUR", "GBP")
VALID_STATUSES = ("PENDING", "COMPLETED", "FAILED", "REVERSED")

ARRIVAL_ORDER = ("msg_ts", "msg_partition", "msg_offset")
STATE_ORDER = ("event_ts", *ARRIVAL_ORDER)


def silver_transactions_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table(
        "silver.transactions", "event_date", keys=["transaction_id"]
    )


def silver_changelog_table(lake: Lake) -> AppendTable:
    """Return the changelog of all valid rows, each with its transaction's previously stored account and event date."""
    return lake.append_table("silver.transaction_changes")


def transaction_quarantine_table(lake: Lake) -> AppendTable:
    return lake.append_table("quarantine.transactions")


def quality_metrics(lake: Lake) -> AppendTable:
    return lake.append_table("audit.quality_metrics")


def validate_transactions(landed: DataFrame, now: datetime) -> DataFrame:
    """Standardise codes and amounts, then add is_valid and failure_reason. No rows are dropped."""
    transactions = landed.select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        *StructType.fromDDL(TRANSACTION_FIELDS).names
    )
    standardised_codes = {
        name: code(name)
        for name in ("transaction_type", "status", "currency", "channel")
    }
    rules = {
        "transaction_id_not_null": F.isnotnull("transaction_id"),
        "account_id_not_null": F.isnotnull("account_id"),
        "amount_positive": F.col("amount") > 0,
        "valid_currency": F.col("currency").isin(*VALID_CURRENCIES),
        "valid_status": F.col("status").isin(*VALID_STATUSES),
        "event_ts_not_null": F.isnotnull("event_ts"),
        "event_ts_not_future": F.col("event_ts") <= now,
    }
    return validate(
        transactions.withColumns(
            {**standardised_codes, "amount": F.round("amount", 2)}
        ),
        rules,
    )


def select_valid_states(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows in the silver table's schema. A transaction may have multiple rows."""
    row_hash = fingerprint(
        "transaction_id", "account_id", "amount", "status", "event_ts"
    )
    valid_df = validated_df.filter("is_valid").drop("is_valid", "failure_reason")
    return valid_df.withColumns(
        {"event_date": utc_date("event_ts"), "row_hash": row_hash}
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    return latest(states, ["transaction_id"], STATE_ORDER)


def record_scores(lake: Lake, scores: DataFrame, batch: str | None = None) -> DataFrame:
    """Append quality scores to the metrics table, warn if any is below the threshold, and return the stored scores."""
    metrics_table = quality_metrics(lake)
    metrics_df = scores.withColumns(
        {"topic": F.lit(TRANSACTION_TOPIC), "metric_ts": F.current_timestamp()}
    )
    stored_df = metrics_table.read([metrics_table.append(metrics_df, batch)])
    min_failing_score = (
        stored_df.filter("below_threshold").agg(F.min("dq_score")).first()[0]
    )
    if min_failing_score is not None:
        log.warning(
            "Quality alert: a load of transactions scored %.2f, below %d",
            min_failing_score,
            QUALITY_THRESHOLD,
        )
    return stored_df.select(*scores.columns)


def _upsert_states(lake: Lake, states: DataFrame, batch: str) -> None:
    """Upsert into silver before appending to the changelog, so changelog consumers see an up-to-date table."""
    table = silver_transactions_table(lake)
    latest_df = get_latest_states(states)
    existing_df = None
    if table.exists():
        latest_df = materialize(latest_df)
        matched_df = table.find(latest_df.select(*table.keys))
        existing_df = materialize(
            matched_df.select(
                *table.keys, *STATE_ORDER, "account_id", "event_date", DATA_FILE
            )
        )
    previous_df = (states.limit(0) if existing_df is None else existing_df).selectExpr(
        "transaction_id",
        "account_id AS previous_account_id",
        "event_date AS previous_event_date",
    )
    changes = join_dimension(states, previous_df, table.keys, ARRIVAL_ORDER)
    silver_changelog_table(lake).append_after(
        partial(upsert, table, latest_df, STATE_ORDER, existing_df), changes, batch
    )


def load_silver(
    lake: Lake, landed: DataFrame, batch: str, now: datetime | None = None
) -> None:
    """Validate and score a batch, quarantine invalid rows and upsert valid ones. A low score only logs a warning."""
    with cached(
        validate_transactions(landed, now or datetime.now(timezone.utc))
    ) as validated_df:
        invalid_df = validated_df.filter("NOT is_valid").withColumn(
            "quarantine_ts", F.current_timestamp()
        )
        run_together(
            lake.spark,
            quarantine=partial(
                transaction_quarantine_table(lake).append, invalid_df, batch
            ),
            score=partial(
                record_scores, lake, compute_quality_scores(validated_df), batch
            ),
            merge=partial(
                _upsert_states, lake, select_valid_states(validated_df), batch
            ),
        )


def start_silver_stream(
    lake: Lake, drain: bool = False, now: datetime | None = None
) -> StreamingQuery:
    """Stream landed transactions into silver. ``now`` overrides the current time in the future-timestamp check."""
    batch_handler = partial(load_silver, lake, now=now)
    return tail_table(
        lake,
        "transactions_silver",
        landing_table(lake),
        is_transaction(),
        batch_handler,
        "60 seconds",
        drain,
    )
