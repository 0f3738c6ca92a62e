"""Helpers to deduplicate, union, split and repartition DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols`` values. Nulls sort lowest.

    Spark plans this as a window group limit that also runs before the shuffle, so a hot key shuffles only
    one row per input partition. Downstream operations on the same keys need no further shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(name) for name in order_cols]
    )
    return (
        rows.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_by_boundaries(rows: DataFrame, column: str, *bounds: date) -> list[DataFrame]:
    """Split rows into consecutive batches, starting a new one at each boundary. Nulls go to the first batch."""
    row_date = F.col(column)
    between = [
        (row_date >= start) & (row_date < end) for start, end in zip(bounds, bounds[1:])
    ]
    return [
        rows.filter(cond)
        for cond in [
            row_date.isNull() | (row_date < bounds[0]),
            *between,
            row_date >= bounds[-1],
        ]
    ]


def spread(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, where AQE's size-based partitions are too coarse."""
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *by)


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from re-evaluating its expression.

    Catalyst inlines projected expressions into filters during predicate pushdown, but does not
    inline generator output.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
