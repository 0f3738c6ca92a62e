"""Replay dead letters after a route change and recover the messages that can now be routed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.joins import anti_join_existing
from lakewright.operators.rows import union_by_name
from lakewright.plans.messages.landing import (
    MESSAGE_ID_COLUMNS,
    dead_letter_table,
    is_transaction,
)
from lakewright.plans.messages.multiplexer import (
    select_accepted_changes,
    multiplexer_table,
    route_messages,
)
from lakewright.plans.messages.routes import route_table
from lakewright.plans.messages.targets import run_routing_job
from lakewright.runtime.scratch import materialize, scratch_scope
from lakewright.storage.lake import Lake
from lakewright.storage.tables import SnapshotTable, build_partition_filter


def replay_results_table(lake: Lake) -> SnapshotTable:
    """Return the table of old_reason and new_reason per replayed dead letter. new_reason is null once recovered."""
    return lake.snapshot_table("quarantine.message_verdicts", keys=MESSAGE_ID_COLUMNS)


def _read_unresolved_dead_letters(lake: Lake) -> DataFrame:
    dead_letters = dead_letter_table(lake).read()
    results_table = replay_results_table(lake)
    if results_table.exists():
        dead_letters = anti_join_existing(
            dead_letters,
            results_table.read()
            .filter("new_reason IS NULL")
            .select(*MESSAGE_ID_COLUMNS),
        )
    return dead_letters.withColumnsRenamed(
        {"raw_payload": "msg_value", "quarantine_reason": "old_reason"}
    )


def replay_dead_letters(lake: Lake) -> int:
    """Replay unresolved dead letters using the current routes, merge the recovered messages, and return their count.

    Topics are not re-read, and recovered messages keep their original timestamps, so the targets end up as if
    the current routes had always applied. Replay results are written last and messages already in the multiplexer
    are skipped, so an interrupted replay is safe to rerun. Route changes cannot recover rejected transactions.
    """
    with scratch_scope(lake.spark):
        dead_letters = _read_unresolved_dead_letters(lake)
        table = multiplexer_table(lake)
        routed = route_messages(
            dead_letters.filter(~is_transaction()),
            route_table(lake).read(),
            "old_reason",
        )
        transactions = dead_letters.filter(is_transaction()).withColumn(
            "quarantine_reason", F.col("old_reason")
        )
        replayed = materialize(union_by_name([routed, transactions]))

        recovered = select_accepted_changes(replayed)
        if table.exists():
            existing_ids = (
                table.read()
                .filter(build_partition_filter(recovered, "ingest_date"))
                .select(*MESSAGE_ID_COLUMNS)
            )
            recovered = materialize(anti_join_existing(recovered, existing_ids))
        if recovered_count := recovered.count():
            table.append(recovered)
        run_routing_job(lake).raise_failures()

        result_exprs = (
            "old_reason",
            "quarantine_reason AS new_reason",
            "now() AS replayed_ts",
        )
        results = replayed.selectExpr(*MESSAGE_ID_COLUMNS, *result_exprs)
        replay_results_table(lake).replace_keys(
            results.select(*MESSAGE_ID_COLUMNS), results
        )
    return recovered_count
