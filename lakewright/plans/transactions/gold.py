"""Daily totals per account and the account dimension, both updated incrementally from the silver changelog."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.money import exact_mean, exact_sum
from lakewright.functions.times import DAY
from lakewright.operators.history import ChangeRules
from lakewright.operators.joins import join_dimension, semi_join
from lakewright.operators.quality import reconcile
from lakewright.operators.rows import latest
from lakewright.operators.timelines import as_of_join
from lakewright.plans.transactions.silver import (
    ARRIVAL_ORDER,
    STATE_ORDER,
    silver_changelog_table,
    silver_transactions_table,
)
from lakewright.runtime.concurrency import run_together
from lakewright.runtime.scratch import materialize
from lakewright.storage.lake import Lake
from lakewright.storage.merges import ChangeTarget
from lakewright.storage.tables import AppendTable, SnapshotTable, build_partition_filter
from lakewright.streaming.runner import tail_table

ACCOUNT_ATTRIBUTES = ("customer_id", "region", "channel")
ACCOUNT_RULES = ChangeRules(
    keys=["account_id"], tracked=ACCOUNT_ATTRIBUTES, tiebreak=ARRIVAL_ORDER, period=DAY
)

_ACCOUNT_DAY_KEYS = ("account_id", "event_date")


def daily_facts(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table(
        "gold.daily_transactions", "event_date", keys=["account_id"]
    )


def account_dimension(lake: Lake) -> ChangeTarget:
    return ChangeTarget(lake, "gold.transaction_accounts", ACCOUNT_RULES)


def reconciliations(lake: Lake) -> AppendTable:
    return lake.append_table("audit.reconciliations")


def compute_daily_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate count, amounts, distinct merchants and latest event time by account, day, type, currency and status."""
    return transactions.groupBy(
        *_ACCOUNT_DAY_KEYS, "transaction_type", "currency", "status"
    ).agg(
        F.count("*").alias("transaction_count"),
        exact_sum("amount").alias("total_amount"),
        exact_mean("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.max("event_ts").alias("latest_event_ts"),
    )


def refresh_daily_facts(lake: Lake, changes: DataFrame) -> None:
    """Recompute facts from silver for the current and previous (account, day) keys of each changed transaction.

    Distinct merchant counts and min/max amounts cannot be updated from deltas, and a group may become empty.
    """
    fact_table = daily_facts(lake)
    transactions = silver_transactions_table(lake).read()
    if not fact_table.exists():
        fact_table.overwrite(
            compute_daily_totals(transactions).withColumn(
                "load_ts", F.current_timestamp()
            )
        )
        return
    unpivot_expr = "stack(2, account_id, event_date, previous_account_id, previous_event_date) AS (account_id, event_date)"
    affected_keys = materialize(changes.selectExpr(unpivot_expr).dropna().distinct())
    partition_filter = build_partition_filter(affected_keys, "event_date")
    affected_rows = join_dimension(
        transactions.filter(partition_filter),
        affected_keys,
        _ACCOUNT_DAY_KEYS,
        ["transaction_id"],
        how="inner",
    )
    stale_facts = semi_join(
        fact_table.read(with_files=True).filter(partition_filter), affected_keys
    )
    fact_table.replace_keys(
        affected_keys,
        compute_daily_totals(affected_rows).withColumn(
            "load_ts", F.current_timestamp()
        ),
        found=stale_facts,
    )


def refresh_accounts(lake: Lake, changes: DataFrame, batch: str | None = None) -> None:
    """Merge the attributes from each account's latest transaction per day into the account dimension."""
    updates = latest(changes, _ACCOUNT_DAY_KEYS, STATE_ORDER)
    updates = updates.select(
        "account_id",
        *ACCOUNT_ATTRIBUTES,
        *ARRIVAL_ORDER,
        F.col("event_ts").alias("eff_from"),
    )
    account_dimension(lake).merge(updates, batch)


def load_gold(lake: Lake, changes: DataFrame, batch: str) -> None:
    run_together(
        lake.spark,
        facts=partial(refresh_daily_facts, lake, changes),
        accounts=partial(refresh_accounts, lake, changes, batch),
    )


def start_gold_stream(lake: Lake, drain: bool = False) -> StreamingQuery:
    """Start the stream that updates the daily facts and the account dimension from the silver changelog."""
    process_batch = partial(load_gold, lake)
    return tail_table(
        lake,
        "transactions_gold",
        silver_changelog_table(lake),
        F.lit(True),
        process_batch,
        "5 minutes",
        drain,
    )


def reconcile_facts(
    lake: Lake, transactions: DataFrame, facts: DataFrame, fact_state: str = "current"
) -> DataFrame:
    """Reconcile fact totals against transaction totals, append the result to the audit table and return it."""
    result = reconcile(transactions, "amount", facts, "total_amount").select(
        F.lit(fact_state).alias("fact_state"),
        F.col("detail_total").alias("silver_total"),
        F.col("summary_total").alias("gold_total"),
        "difference",
        "status",
    )
    table = reconciliations(lake)
    return table.read(
        [table.append(result.withColumn("run_ts", F.current_timestamp()))]
    ).drop("run_ts")


def with_account_as_of(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each transaction to the account version that was valid at its event time (point-in-time join)."""
    facts = transactions.select("transaction_id", "account_id", "event_ts", "amount")
    versions = accounts.select(
        "account_id", "eff_from", "eff_to", "account_type", "status", "region"
    )
    return as_of_join(facts, versions, ["account_id"], "event_ts").selectExpr(
        *facts.columns,
        "version.account_type",
        "version.status AS account_status",
        "version.region AS account_region",
        "version.eff_from AS version_from",
    )
