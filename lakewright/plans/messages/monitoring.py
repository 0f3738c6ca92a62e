"""Monitoring reports for the CDC pipeline: backlog, throughput and traffic per route."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.times import DAY, HOUR, floor_time


def compute_backlog(status: DataFrame, now: datetime) -> DataFrame:
    """Count pending changes per target table and operation, with the lag of the oldest in whole minutes."""
    pending = status.filter("NOT processed_flag").groupBy("target_table", "operation")
    lag_micros = F.unix_micros(F.lit(now)) - F.unix_micros(F.min("msg_ts"))
    return pending.agg(
        F.count("*").alias("pending_records"),
        F.min("msg_ts").alias("oldest_pending_ts"),
        F.max("msg_ts").alias("latest_pending_ts"),
        F.call_function("div", lag_micros, F.lit(60_000_000)).alias("lag_minutes"),
    ).orderBy(F.desc("lag_minutes"))


def compute_throughput(status: DataFrame, now: datetime) -> DataFrame:
    """Count changes processed per hour and target table in the last 24 hours, sorted by hour and count descending."""
    return (
        status.filter(F.col("processed_ts").between(now - DAY, now))
        .groupBy(
            floor_time("processed_ts", HOUR).alias("processing_hour"), "target_table"
        )
        .agg(F.count("*").alias("records_processed"))
        .orderBy(F.desc("processing_hour"), F.desc("records_processed"))
    )


def route_status(envelopes: DataFrame, routes: DataFrame) -> DataFrame:
    """Return distinct message counts per topic, including inactive routes and topics without a route."""
    topic_stats = envelopes.groupBy("topic").agg(
        F.count_distinct("msg_partition", "msg_offset").alias("message_count"),
        F.max("msg_ts").alias("latest_msg_ts"),
    )
    route_configs = routes.select(
        "topic", "target_table", "scd_type", "business_key_cols", "is_active"
    )
    return (
        route_configs.join(topic_stats, "topic", "full")
        .fillna({"message_count": 0})
        .orderBy("topic")
    )
