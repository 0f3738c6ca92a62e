"""Joins that handle data skew with broadcasting and key salting."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.runtime.filesystem import list_input_files, get_parquet_row_count
from lakewright.runtime.scratch import materialize
from lakewright.runtime.small_tables import create_literal_df

BROADCAST_BYTES_SETTING = "spark.lakewright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_ROWS = 1_000_000

# Rows are counted per key hash bucket. Buckets above total rows / _SKEW_THRESHOLD_DIVISOR are salted down to that size.
_NUM_BUCKETS = 16_384
_SKEW_THRESHOLD_DIVISOR = 1_024
# Up to this many Parquet footers are read directly instead of starting a Spark job.
_FILE_COUNT_THRESHOLD = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is based on file sizes for file-backed DataFrames."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_file_scan(df: DataFrame) -> bool:
    """Check whether the plan is a file scan with only projections and filters, and so is cheap to re-read."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _within_broadcast_row_limit(df: DataFrame) -> bool:
    """Check the row limit, as small compressed files can hold many rows. Non-file sources have accurate size estimates."""
    files = list_input_files(df)
    if len(files) <= _FILE_COUNT_THRESHOLD and all(
        file.endswith(".parquet") for file in files
    ):
        if (
            sum(get_parquet_row_count(df.sparkSession, file) for file in files)
            <= MAX_BROADCAST_ROWS
        ):
            return True
    return df.count() <= MAX_BROADCAST_ROWS


def fits_broadcast(df: DataFrame) -> bool:
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return estimate_size_bytes(df) <= int(max_bytes) and _within_broadcast_row_limit(df)


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
    condition: Column | None = None,
) -> DataFrame:
    """Join on identically named keys and an optional extra condition, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    key_conditions = [
        F.expr(f"`{key}` {equality_op} `{alias}`") for key, alias in aliases.items()
    ]
    join_condition = reduce(
        and_, key_conditions if condition is None else [*key_conditions, condition]
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match a row of ``keys_df`` on all its columns, using null-safe equality."""
    return join_on(df, _broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match no row of ``keys_df`` on all its columns, using null-safe equality."""
    return join_on(df, _broadcast_if_small(keys_df), keys_df.columns, "left_anti")


def anti_join_existing(batch_df: DataFrame, existing_keys_df: DataFrame) -> DataFrame:
    """Anti-join a batch against a table's keys. For a small batch, the table is scanned but not shuffled."""
    if not fits_broadcast(existing_keys_df):
        batch_keys_df = materialize(
            batch_df.select(*existing_keys_df.columns).distinct()
        )
        existing_keys_df = materialize(
            semi_join(existing_keys_df, batch_keys_df).distinct()
        )
    return anti_join(batch_df, existing_keys_df)


def _find_skewed_buckets(fact_df: DataFrame, bucket: Column) -> DataFrame:
    """Return the skewed buckets (fewer than ``_SKEW_THRESHOLD_DIVISOR``) and the number of salts each needs."""
    bucket_counts = fact_df.groupBy(bucket).count().collect()
    threshold = max(
        sum(count for _, count in bucket_counts) / _SKEW_THRESHOLD_DIVISOR, 1.0
    )
    skewed_buckets = [
        (bucket_id, math.ceil(count / threshold))
        for bucket_id, count in bucket_counts
        if count > threshold
    ]
    return create_literal_df(
        fact_df.sparkSession, skewed_buckets, "_bucket bigint, _salts int"
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Sort-merge join facts to a dimension, salting skewed keys. This is the shuffle path of ``join_dimension``.

    Also suits dimensions with large arrays, whose files understate their size. The facts are read twice.
    """
    bucket = F.pmod(
        F.xxhash64(*[F.col(key).cast(fact_df.schema[key].dataType) for key in keys]),
        F.lit(_NUM_BUCKETS),
    )
    skewed_buckets_df = F.broadcast(_find_skewed_buckets(fact_df, bucket))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_buckets_df, bucket == F.col("_bucket"), "left")
            .withColumn("_salt", salt)
            .drop("_bucket", "_salts")
        )

    salted_fact_df = add_salt(fact_df, F.pmod(F.hash(*spread_by), num_salts))
    replicated_dim_df = add_salt(dim_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join_on(
        salted_fact_df,
        replicated_dim_df.hint("merge"),
        [*keys, "_salt"],
        how,
        null_safe,
        condition,
    ).drop("_salt")


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Left- or inner-join facts to a dimension of any size.

    A dimension that passes the size check is broadcast to avoid shuffling the facts. Otherwise both
    sides are shuffled, and each skewed key is salted in proportion to its row count, using a hash
    of ``spread_by`` (columns that distinguish fact rows). The salt is deterministic across task retries.
    Derived facts are materialized before their keys are counted, to avoid recomputation.
    Catalyst underestimates the size of exploded rows, so materialize an exploded dimension first.
    """
    if fits_broadcast(dim_df) or fits_broadcast(dim_df := materialize(dim_df)):
        return join_on(fact_df, F.broadcast(dim_df), keys, how, null_safe, condition)

    fact_df = fact_df if _is_file_scan(fact_df) else materialize(fact_df)
    return salted_join(fact_df, dim_df, keys, spread_by, how, null_safe, condition)
