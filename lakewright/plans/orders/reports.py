"""Reporting views over the curated orders and the daily summary."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.money import exact_sum
from lakewright.plans.orders.layers import curated_orders, daily_summary
from lakewright.storage.lake import Lake, to_sql_name

# Views created by ``publish_catalog``. They are defined in SQL so they reflect the underlying tables after every load.
_CATALOG_VIEWS = {
    "reporting.v_today_orders": """
        SELECT order_id, customer_id, customer_name, product_name, amount, status, channel, region, order_date,
            is_fulfilled, days_to_fulfil
        FROM {curated} WHERE order_date = {today}""",
    "reporting.v_failed_orders": """
        SELECT order_id, customer_id, customer_name, amount, region, order_date
        FROM {curated} WHERE status = 'FAILED' AND order_date >= date_sub({today}, 7) ORDER BY amount DESC""",
    "reporting.v_revenue_by_channel": """
        SELECT order_date, channel, round(sum(completed_revenue), 2) AS completed_revenue,
            sum(order_count) AS total_orders, avg(avg_fulfilment_days) AS avg_days
        FROM {summary} WHERE order_date >= date_sub({today}, 30) GROUP BY ALL ORDER BY order_date DESC""",
}


def _register_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def todays_orders(curated: DataFrame, today: date) -> DataFrame:
    """Register and return the 'todays_orders' view of orders dated today, regardless of status."""
    report = curated.filter(F.col("order_date") == today).select(
        "order_id",
        "customer_id",
        "customer_name",
        "product_name",
        "amount",
        "status",
        "channel",
        "region",
        "order_date",
        "is_fulfilled",
        "days_to_fulfil",
    )
    return _register_view("todays_orders", report)


def failed_orders(curated: DataFrame, today: date, lookback_days: int = 7) -> DataFrame:
    """Register and return the 'failed_orders' view of recent orders currently FAILED, sorted by amount descending."""
    failed = curated.filter(
        (F.col("status") == "FAILED")
        & (F.col("order_date") >= today - timedelta(lookback_days))
    )
    report = failed.select(
        "order_id", "customer_id", "customer_name", "amount", "region", "order_date"
    )
    return _register_view("failed_orders", report.orderBy(F.desc_nulls_last("amount")))


def revenue_by_channel(
    summary: DataFrame, today: date, lookback_days: int = 30
) -> DataFrame:
    """The view 'revenue_by_channel'. avg_days is the plain mean of the summary rows' means."""
    recent_summary = summary.filter(
        F.col("order_date") >= today - timedelta(lookback_days)
    )
    totals = recent_summary.groupBy("order_date", "channel").agg(
        exact_sum("completed_revenue").alias("completed_revenue"),
        F.sum("order_count").alias("total_orders"),
        F.avg("avg_fulfilment_days").alias("avg_days"),
    )
    return _register_view("revenue_by_channel", totals.orderBy(F.desc("order_date")))


def register_views(lake: Lake, today: date) -> None:
    """Register all three reporting views over the lake's tables. The views scan only recent partitions."""
    todays_orders(curated_orders(lake).read(), today)
    failed_orders(curated_orders(lake).read(), today)
    revenue_by_channel(daily_summary(lake).read(), today)


def publish_catalog(lake: Lake, today: date | None = None, prefix: str = "") -> None:
    """Register the lake's tables and the three reporting views under their ``to_sql_name`` identifiers.

    If ``today`` is omitted, the views use the current UTC date at query time.
    """
    lake.register_tables(prefix)
    query_params = {
        "curated": to_sql_name("gold.orders_curated", prefix),
        "summary": to_sql_name("gold.orders_daily_summary", prefix),
        "today": (
            f"DATE '{today}'"
            if today
            else "date_from_unix_date(int(unix_seconds(now()) div 86400))"
        ),
    }
    for name, query in _CATALOG_VIEWS.items():
        lake.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {to_sql_name(name, prefix)} AS {query.format(**query_params)}"
        )
