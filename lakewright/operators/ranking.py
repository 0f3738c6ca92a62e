"""Exact rank and ntile for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.operators.joins import join_dimension
from lakewright.runtime.scratch import materialize


def _range_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the row offset, group size and rank of any carried-over tie for each group and range partition."""
    range_order_window = Window.partitionBy(*group_cols).orderBy("_range")
    min_value_with_count = F.min(
        F.struct(F.col(value_col).alias("value"), F.col("count").alias("rows"))
    )
    range_stats = (
        partitioned.groupBy(*group_cols, "_range", value_col)
        .count()
        .groupBy(*group_cols, "_range")
        .agg(
            F.sum("count").alias("_rows"),
            F.max(value_col).alias("_highest"),
            min_value_with_count.alias("_lowest"),
        )
        .withColumn("_end", F.sum("_rows").over(range_order_window))
    )
    tie_window = Window.partitionBy(*group_cols, "_lowest.value")
    range_stats = range_stats.withColumn(
        "_last_rank", F.min(F.col("_end") - F.col("_lowest.rows") + 1).over(tie_window)
    )
    tie_spans_boundary = (
        F.lag("_lowest.value").over(range_order_window).eqNullSafe(F.col("_highest"))
    )
    return range_stats.select(
        *group_cols,
        "_range",
        (F.col("_end") - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(*group_cols)).alias("_size"),
        F.when(tie_spans_boundary, F.lag("_last_rank").over(range_order_window)).alias(
            "_tied_rank"
        ),
    )


def _ntile(position: Column, group_size: Column, tiles: int) -> Column:
    """Compute ``ntile`` from a 1-based position. Tile sizes differ by at most one, with larger tiles first."""
    base_size = F.floor(group_size / tiles)
    remainder = group_size % tiles
    in_larger_tile = position <= remainder * (base_size + 1)
    return F.ceil(
        F.when(in_larger_tile, position / (base_size + 1)).otherwise(
            (position - remainder) / base_size
        )
    )


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreak_cols: Sequence[str],
    tiles: int,
) -> DataFrame:
    """Add ``rank`` (with gaps after ties) and ``tile`` within each group, ordered by value descending, nulls last.

    Rows are range-partitioned and ranked within each partition, then offset by the group's row count in
    the preceding partitions. ``tiebreak_cols`` orders equal values when assigning tiles.
    """
    order = [
        F.desc_nulls_last(value_col),
        *[F.asc_nulls_first(name) for name in tiebreak_cols],
    ]
    # Range boundaries are sampled, so materialize to ensure both downstream branches see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offsets = _range_offsets(partitioned, group_cols, value_col)
    joined = join_dimension(
        partitioned,
        offsets,
        [*group_cols, "_range"],
        spread_by=tiebreak_cols,
        null_safe=True,
    )

    window = Window.partitionBy(*group_cols, "_range")
    locally_ranked = joined.withColumns(
        {
            "_position": F.row_number().over(window.orderBy(*order)),
            "_rank": F.rank().over(window.orderBy(order[0])),
        }
    )
    rank = F.coalesce(
        F.when(F.col("_rank") == 1, F.col("_tied_rank")),
        F.col("_before") + F.col("_rank"),
    )
    tile = _ntile(F.col("_before") + F.col("_position"), F.col("_size"), tiles)
    return locally_ranked.select(
        *df.columns, rank.cast("int").alias("rank"), tile.cast("int").alias("tile")
    )
