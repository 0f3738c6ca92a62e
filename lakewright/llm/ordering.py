"""Row numbers and running totals over tables and groups that are too large for one task.

Rows are split into range partitions of similar size. Each partition is processed independently and then
offset by the totals of the preceding partitions. Range bounds come from a sample, so the partitions are
materialized before use to ensure that retried tasks see the same rows. Sampling scans the input an extra
time, so materialize inputs that are expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName
from lakewright.runtime.scratch import materialize

# monotonically_increasing_id() stores the per-partition row index in this many low bits, and the partition ID above them.
_ROW_INDEX_BITS = 33


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def _exclusive_running_sum(
    value: ColumnOrName,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a contiguous, zero-based row index ordered by ``order_by``, using one shuffle. Ties get consecutive indices."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = [0]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    return materialized_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    )


def with_exclusive_running_sum(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of the same group. Null keys form their own group."""
    partition_col, key_col, offset_col = temp_column_names(df, "part", "key", "carried")
    materialized_df = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    offsets_df = (
        materialized_df.groupBy(group_col, partition_col)
        .agg(F.sum(value_col).alias(offset_col))
        .select(
            F.struct(group_col, partition_col).alias(key_col),
            _exclusive_running_sum(offset_col, [group_col], [partition_col]).alias(
                offset_col
            ),
        )
        .filter(F.col(offset_col) != 0)
    )
    joined_df = materialized_df.join(
        F.broadcast(offsets_df),
        F.struct(group_col, partition_col) == F.col(key_col),
        "left",
    )
    running_sum = F.coalesce(offset_col, F.lit(0)) + _exclusive_running_sum(
        value_col, [group_col, partition_col], order_by
    )
    return joined_df.withColumn(output_col, running_sum).drop(
        partition_col, key_col, offset_col
    )
