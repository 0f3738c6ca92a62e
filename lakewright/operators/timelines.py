"""Skew-resistant operators over time-ordered rows per key.

A window partitioned only by key would send a hot key's entire history to one task. These operators run
within short time buckets first, then combine buckets using only their first and last rows. A window
partition holds at most one key's rows in a single bucket, or two boundary rows for each bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.times import floor_time
from lakewright.operators.joins import join_dimension
from lakewright.operators.rows import union_by_name
from lakewright.runtime.scratch import materialize

TIME_BUCKET_SIZE = timedelta(minutes=10)


def _collapse_consecutive_states(
    df: DataFrame, group_cols: Sequence[str], ts_col: str, end_col: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(ts_col)
    changes = df.withColumn("_previous", F.lag("_state").over(window)).filter(
        "NOT (_previous <=> _state)"
    )
    intervals = changes.withColumns(
        {end_col: F.lead(ts_col).over(window), "_first": F.isnull("_previous")}
    )
    return intervals.drop("_previous")


def get_state_changes(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    state: Column,
    end_col: str,
    time_grain: timedelta,
) -> DataFrame:
    """Return the rows whose state differs from the previous row with the same key.

    Adds ``end_col``, the timestamp of the key's next change, or null. Each key must have at most one row per
    ``time_grain``. Bucketing is skipped if the grain is at least one bucket, as histories are already short.
    """
    df = df.withColumn("_state", F.struct(state))
    if time_grain >= TIME_BUCKET_SIZE:
        return _collapse_consecutive_states(df, keys, ts_col, end_col).drop(
            "_state", "_first"
        )

    bucketed = _collapse_consecutive_states(
        df.withColumn("_slice", floor_time(ts_col, TIME_BUCKET_SIZE)),
        [*keys, "_slice"],
        ts_col,
        end_col,
    )
    is_interior_row = ~F.col("_first") & F.col(end_col).isNotNull()
    boundary_window = Window.partitionBy(*keys, "_settled_in").orderBy(ts_col)
    # A bucket's first row is not a change if it repeats the previous state, but its end time marks the next change.
    is_continuation = F.col("_first") & F.lag("_state").over(
        boundary_window
    ).eqNullSafe(F.col("_state"))
    next_change_ts = F.lead(
        F.when(F.col("_continues"), F.col(end_col)).otherwise(F.col(ts_col))
    ).over(boundary_window)
    return (
        bucketed.withColumn("_settled_in", F.when(is_interior_row, F.col("_slice")))
        .withColumn("_continues", is_continuation)
        .filter(~F.col("_continues") | F.col(end_col).isNotNull())
        .withColumn(end_col, F.coalesce(end_col, next_change_ts))
        .filter("NOT _continues")
        .drop("_state", "_first", "_slice", "_settled_in", "_continues")
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tiebreak_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the max ``value`` over the key's preceding rows by (ts_col, tiebreak_cols), or null."""
    preceding_frame = (Window.unboundedPreceding, -1)
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(ts_col, *tiebreak_cols)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_window = Window.partitionBy(*keys, "_settled_in").orderBy("_slice")
    prior_buckets_max = F.when(
        F.isnull("_settled_in"),
        F.max("_of_slice").over(boundary_window.rowsBetween(*preceding_frame)),
    )
    return (
        df.withColumn("_slice", floor_time(ts_col, TIME_BUCKET_SIZE))
        .withColumns(
            {
                output_col: F.max(value).over(
                    bucket_window.rowsBetween(*preceding_frame)
                ),
                "_of_slice": F.max(value).over(full_bucket_window),
                "_settled_in": F.when(
                    F.row_number().over(bucket_window) > 1, F.struct("_slice")
                ),
            }
        )
        .withColumn("_carried_in", prior_buckets_max)
        .withColumn(
            output_col,
            F.greatest(
                output_col,
                F.max("_carried_in").over(Window.partitionBy(*keys, "_slice")),
            ),
        )
        .drop("_slice", "_of_slice", "_settled_in", "_carried_in")
    )


def as_of_join(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], ts_col: str
) -> DataFrame:
    """Add ``version``: a struct of the history row in effect at each fact's timestamp, or null.

    Versions of a key must not overlap. Each fact is joined only to the candidates for its time bucket: versions
    that start in the bucket, plus the latest earlier version, found from a timeline of bucket starts. No window
    runs over the facts, so a burst for one key, even at a single timestamp, is split like any skewed join key.
    """
    version = F.struct(
        "eff_from",
        *[name for name in versions.columns if name not in (*keys, "eff_from")]
    )
    history = versions.dropna(subset=list(keys)).select(
        *keys, F.col("eff_from").alias("_at"), version.alias("version")
    )
    history = materialize(
        history.withColumn("_start", floor_time("_at", TIME_BUCKET_SIZE))
    )
    bucketed_facts = materialize(
        facts.withColumn("_start", floor_time(ts_col, TIME_BUCKET_SIZE))
    )

    bucket_starts = bucketed_facts.select(
        *keys, "_start", F.col("_start").alias("_at")
    ).distinct()
    timeline = union_by_name([bucket_starts, history]).withColumn(
        "_opens", F.isnotnull("version")
    )
    with_prior = with_preceding_max(
        timeline, keys, "_at", ["_opens"], F.col("version"), "_earlier"
    )
    carried_forward = with_prior.filter(
        "NOT _opens AND _earlier IS NOT NULL"
    ).withColumn("version", F.col("_earlier"))
    candidates = materialize(
        union_by_name([history, carried_forward]).select(*keys, "_start", "version")
    )
    is_valid = (F.col(ts_col) >= F.col("version.eff_from")) & F.coalesce(
        F.col(ts_col) < F.col("version.eff_to"), F.lit(True)
    )
    return join_dimension(
        bucketed_facts, candidates, [*keys, "_start"], facts.columns, condition=is_valid
    ).drop("_start")
