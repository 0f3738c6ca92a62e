"""Cluster rows into shards on several metadata dimensions at once, using a Hilbert curve.

Rows that are close on the curve are close in every dimension, so each shard's files cover narrow ranges and
a filter on any dimension skips most of them. Only the DataFrame API is used; no Python runs on the executors.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.ordering import (
    with_row_index,
    temp_column_names,
    with_exclusive_running_sum,
)
from lakewright.operators.rows import computed_once
from lakewright.runtime.scratch import materialize


def _compute_cut_points(
    df: DataFrame, dimensions: Sequence[str], n_rows: int, bits: int
) -> list[list[tuple]]:
    """Return each dimension's (minimum value, bucket) pairs, one per non-empty bucket and at most ``2 ** bits``.

    A value is bucketed by the exact quantile of its middle row, so buckets are about equal in size for any
    orderable type. All dimensions are counted in one pass.
    """
    axes = [f"axis{index}" for index in range(len(dimensions))]
    counts = (
        df.select(*dimensions)
        .toDF(*axes)
        .groupingSets([[axis] for axis in axes], *axes)
    )
    counts = counts.agg(F.grouping_id().alias("dimension"), F.count("*").alias("rows"))
    ranked = with_exclusive_running_sum(counts, "dimension", axes, "rows", "before")
    bucket = F.floor(
        (F.col("before") + F.col("rows") / 2) / max(n_rows, 1) * 2**bits
    ).alias("cell")
    cuts = (
        ranked.groupBy(bucket)
        .agg(*[F.min(axis).alias(axis) for axis in axes])
        .collect()
    )
    return [
        [(cut[axis], cut.cell) for cut in sorted(cuts) if cut[axis] is not None]
        for axis in axes
    ]


def _bucketize(value: Column, cuts: Sequence[tuple]) -> Column:
    """Build an expression that finds the bucket of ``value`` by binary search over the cut points."""
    if len(cuts) <= 1:
        return F.lit(cuts[0][1] if cuts else 0)
    middle = len(cuts) // 2
    return F.when(
        value < F.lit(cuts[middle][0]), _bucketize(value, cuts[:middle])
    ).otherwise(_bucketize(value, cuts[middle:]))


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Replace the integer columns ``axes``, with values below ``2 ** bits``, by their Hilbert index (Skilling, 2004)."""
    if not 0 < bits * len(axes) < 64:
        raise ValueError("The curve index must have from 1 to 63 bits")
    # Catalyst would otherwise inline a constant axis at every use, growing the expression tree exponentially.
    for axis in axes:
        df = computed_once(df, axis, F.col(axis))
    first_axis = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # If this bit is set in the axis, invert the first axis's lower bits; otherwise swap their lower bits.
            is_bit_set = F.getbit(axis, F.lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            df = df.withColumns(
                {
                    axis: F.col(axis).bitwiseXOR(
                        F.when(is_bit_set, 0).otherwise(swap_mask)
                    )
                }
                | {
                    axes[0]: first_axis.bitwiseXOR(
                        F.when(is_bit_set, low_mask).otherwise(swap_mask)
                    )
                }
            )
    interleaved = [
        F.shiftleft(
            F.getbit(axis, F.lit(level)).cast("long"), level * len(axes) + offset
        )
        for level in range(bits)
        for offset, axis in enumerate(reversed(axes))
    ]
    df = df.withColumn(output_col, reduce(Column.bitwiseOR, interleaved)).drop(*axes)
    # The interleaved bits are the Gray code of the index.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            output_col, F.col(output_col).bitwiseXOR(F.shiftright(output_col, shift))
        )
    return df


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    tiebreak: Sequence[str],
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (consecutive from 0). Shard sizes differ by at most one row.

    Each dimension is quantized into ``2 ** bits`` buckets, with nulls in the lowest. Rows with the same curve index
    are ordered by ``tiebreak``, so a skewed source is split like any other range of the curve, and duplicate rows get
    consecutive slots. Input columns are preserved, except that any with the three new names are overwritten.
    With fewer rows than shards some shards stay empty, and empty input gives empty output.
    """
    index_col, *axes = temp_column_names(
        df, "place", *[f"cell{index}" for index in range(len(dimensions))]
    )
    df = materialize(df)
    n_rows = df.count()
    buckets = {
        axis: F.when(F.col(name).isNotNull(), _bucketize(F.col(name), cuts)).otherwise(
            0
        )
        for axis, name, cuts in zip(
            axes, dimensions, _compute_cut_points(df, dimensions, n_rows, bits)
        )
    }
    indexed = with_hilbert_index(df.withColumns(buckets), axes, bits, "curve_index")
    return (
        with_row_index(indexed, ["curve_index", *tiebreak], index_col)
        .withColumn(
            "shard", F.expr(f"int({index_col} * {shards} div {max(n_rows, 1)}L)")
        )
        .withColumn(
            "slot",
            F.expr(f"{index_col} - (shard * {n_rows}L + {shards - 1}) div {shards}"),
        )
        .drop(index_col)
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a new Parquet dataset partitioned by shard and sorted in curve order.

    Multiple tasks can write one shard, so a shard may be of any size.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return a manifest for shard pruning: each shard's row count and the ``low`` and ``high`` of each dimension."""
    bounds = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)
