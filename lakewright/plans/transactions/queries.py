"""Transaction jobs and reports over a directory of source tables. Each job runs in a new scratch lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewright.functions.times import start_of_day, utc_date
from lakewright.operators.history import select_validity_intervals
from lakewright.operators.quality import compute_quality_scores
from lakewright.operators.rows import split_by_boundaries, union_by_name
from lakewright.plans.calendar import REPORTING_DAY, end_of_day
from lakewright.plans.messages import landing
from lakewright.plans.messages.queries import route_history
from lakewright.plans.messages.routes import ACCOUNTS_ROUTE
from lakewright.plans.transactions import gold, silver
from lakewright.runtime.scratch import materialize
from lakewright.sources.tables import read_table, stream_table
from lakewright.storage.lake import Lake


def _get_parsed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    envelopes = read_table(spark, data_dir, "topic_messages").filter(
        landing.is_transaction()
    )
    return landing.parse_messages(landing.deduplicate_messages(envelopes)).filter(
        "transaction_id IS NOT NULL"
    )


def validated_transactions(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return every parseable transaction message, standardised, with its failed validation rules."""
    return silver.validate_transactions(
        _get_parsed_transactions(spark, data_dir), end_of_day(today)
    )


def daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, record and return data quality scores for transaction messages per ingest date."""
    validated_df = validated_transactions(spark, data_dir).withColumn(
        "ingest_date", utc_date("msg_ts")
    )
    return silver.record_scores(
        Lake.scratch(spark), compute_quality_scores(validated_df, ["ingest_date"])
    )


def _stream_to_silver(spark: SparkSession, data_dir: str, today: date) -> Lake:
    lake = Lake.scratch(spark)
    envelopes = stream_table(spark, data_dir, "topic_messages")
    landing.start_landing_stream(
        lake, envelopes.filter(landing.is_transaction()), drain=True
    ).awaitTermination()
    silver.start_silver_stream(
        lake, drain=True, now=end_of_day(today)
    ).awaitTermination()
    return lake


def _stream_to_gold(spark: SparkSession, data_dir: str, today: date) -> Lake:
    lake = _stream_to_silver(spark, data_dir, today)
    gold.start_gold_stream(lake, drain=True).awaitTermination()
    return lake


def latest_transactions(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Stream the transaction topic through landing and validation, and return the silver table."""
    return (
        silver.silver_transactions_table(_stream_to_silver(spark, data_dir, today))
        .read()
        .drop(*silver.ARRIVAL_ORDER)
    )


def daily_facts(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Stream the transaction topic to the gold layer and return the daily totals."""
    return (
        gold.daily_facts(_stream_to_gold(spark, data_dir, today)).read().drop("load_ts")
    )


def observed_account_history(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Stream the transaction topic to the gold layer and return the account dimension."""
    accounts = gold.account_dimension(_stream_to_gold(spark, data_dir, today)).read()
    return select_validity_intervals(accounts, "account_id", *gold.ACCOUNT_ATTRIBUTES)


def reconciliation(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Load silver and the facts in two batches, then reconcile silver against the facts before and after today's batch."""
    lake, facts_by_state = Lake.scratch(spark), {}
    batches = split_by_boundaries(
        materialize(_get_parsed_transactions(spark, data_dir).drop("msg_value")),
        "msg_ts",
        start_of_day(today),
    )
    for state, batch_df in zip(("stale", "current"), batches):
        silver.load_silver(lake, batch_df, state, end_of_day(today))
        gold.refresh_daily_facts(
            lake, silver.silver_changelog_table(lake).read([state])
        )
        facts_by_state[state] = gold.daily_facts(lake).read()
    transactions = silver.silver_transactions_table(lake).read()
    return union_by_name(
        gold.reconcile_facts(lake, transactions, facts, state)
        for state, facts in facts_by_state.items()
    )


def transactions_with_accounts(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Join each transaction's latest state to its account attributes as of the transaction time."""
    transactions = silver.get_latest_states(
        silver.select_valid_states(validated_transactions(spark, data_dir, today))
    )
    return gold.with_account_as_of(
        transactions, route_history(spark, data_dir, ACCOUNTS_ROUTE)
    )
