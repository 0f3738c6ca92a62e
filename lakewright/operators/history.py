"""Build and audit SCD Type 2 history from change records.

A change is a full record with an effective timestamp, ``eff_from``, and optionally ``is_deleted``.
A version is valid from ``eff_from`` (inclusive) to ``eff_to`` (exclusive); ``crnt_flag`` marks the current one.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.times import MICROSECOND, floor_time
from lakewright.operators.joins import anti_join
from lakewright.operators.rows import latest
from lakewright.operators.timelines import with_preceding_max, get_state_changes

log = logging.getLogger(__name__)


def open_end_timestamp() -> Column:
    """Return the sentinel ``eff_to`` for open versions, so that range filters need no null handling."""
    return F.expr("TIMESTAMP_LTZ '9999-12-31 23:59:59Z'")


@dataclass(frozen=True)
class ChangeRules:
    """Rules for converting a table's change records into versions.

    A change opens a version only if it differs from the previous one in a ``tracked`` column. Changes are
    deduplicated to the latest per key and ``period``, ordered by ``eff_from`` and then ``tiebreak``.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    tiebreak: Sequence[str] = ()
    period: timedelta = MICROSECOND


def build_history(changes_df: DataFrame, rules: ChangeRules) -> DataFrame:
    """Build SCD Type 2 versions from change records, which may be duplicated or out of order.

    Comparisons are exact and null-safe. A delete closes the current version without a
    successor, and a later change reopens the key.
    """
    is_not_deleted = (
        F.expr("is_deleted IS NOT TRUE")
        if "is_deleted" in changes_df.columns
        else F.lit(True)
    )
    with_period_df = changes_df.withColumn(
        "_period", floor_time("eff_from", rules.period)
    )
    deduplicated_df = latest(
        with_period_df, [*rules.keys, "_period"], ["eff_from", *rules.tiebreak]
    ).drop("_period")
    state = F.when(is_not_deleted, F.struct(*rules.tracked))
    return (
        get_state_changes(
            deduplicated_df, rules.keys, "eff_from", state, "eff_to", rules.period
        )
        .filter(is_not_deleted)
        .drop("is_deleted")
        .withColumns(
            {
                "eff_to": F.coalesce("eff_to", open_end_timestamp()),
                "crnt_flag": F.isnull("eff_to"),
            }
        )
    )


def current_versions(history_df: DataFrame) -> DataFrame:
    return history_df.filter("crnt_flag")


def filter_changed_records(
    records_df: DataFrame, history_df: DataFrame, rules: ChangeRules
) -> DataFrame:
    """Return records whose key is new or whose tracked values differ from the current version."""
    return anti_join(
        records_df, current_versions(history_df).select(*rules.keys, *rules.tracked)
    )


def select_validity_intervals(
    history_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the given columns and validity intervals for reporting, with a null ``eff_to`` for current versions."""
    return history_df.select(
        *columns,
        "eff_from",
        F.expr("IF(crnt_flag, NULL, eff_to) AS eff_to"),
        "crnt_flag",
    )


def get_key_history(history_df: DataFrame, key: Mapping[str, object]) -> DataFrame:
    """Return all versions of one key, oldest first."""
    for name, value in key.items():
        history_df = history_df.filter(F.col(name) == F.lit(value))
    return history_df.orderBy("eff_from")


def count_versions(history_df: DataFrame) -> dict[str, int]:
    """Return the total, current and expired version counts."""
    counts_df = history_df.selectExpr(
        "count(*) AS total",
        "count_if(crnt_flag) AS current",
        "count_if(crnt_flag IS NOT TRUE) AS expired",
    )
    return counts_df.first().asDict()


def validate_and_count_versions(
    history_df: DataFrame, keys: Sequence[str]
) -> dict[str, int]:
    """Count versions like ``count_versions``, checking in the same pass that no key has multiple current versions."""
    key_counts_df = history_df.groupBy(*keys).agg(
        F.count("*").alias("versions"), F.count_if("crnt_flag").alias("current")
    )
    total, current, max_current = (
        key_counts_df.agg(F.sum("versions"), F.sum("current"), F.max("current"))
        .fillna(0)
        .first()
    )
    if max_current > 1:
        raise RuntimeError("The history has keys with more than one current version")
    return {"total": total, "current": current, "expired": total - current}


def audit_history(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with multiple current versions, expired versions left open, or overlapping versions.

    An ``eff_to`` of null or ``open_end_timestamp()`` is open-ended. A version overlaps if its interval is
    duplicated, starts before an earlier one ends, or ends after a later one starts. The last check
    reuses the running maximum on negated timestamps, so no self-join is needed.
    """
    intervals_df = history_df.groupBy(
        *keys, "eff_from", F.coalesce("eff_to", open_end_timestamp()).alias("eff_to")
    ).agg(F.count("*").alias("copies"), F.count_if("crnt_flag").alias("current"))
    negated_bounds = {
        f"minus_{name}": F.timestamp_micros(-F.unix_micros(f"eff_{name}"))
        for name in ("from", "to")
    }
    has_duration = F.col("eff_from") < F.col("eff_to")
    bounds_df = intervals_df.withColumns(negated_bounds)
    bounds_df = with_preceding_max(
        bounds_df,
        keys,
        "eff_from",
        ["eff_to"],
        F.when(has_duration, F.col("eff_to")),
        "earlier_end",
    )
    bounds_df = with_preceding_max(
        bounds_df,
        keys,
        "minus_from",
        ["minus_to"],
        F.when(has_duration, F.col("minus_from")),
        "minus_later_start",
    )
    has_overlap = has_duration & F.expr(
        "copies > 1 OR earlier_end > eff_from OR minus_later_start > minus_to"
    )
    unclosed_count = F.when(
        F.col("eff_to") == open_end_timestamp(), F.col("copies") - F.col("current")
    ).otherwise(0)
    return (
        bounds_df.groupBy(*keys)
        .agg(
            F.sum("copies").alias("versions"),
            F.sum("current").alias("current_versions"),
            F.sum(unclosed_count).alias("unclosed_expired"),
            F.sum(F.when(has_overlap, F.col("copies")).otherwise(0)).alias(
                "overlapping_versions"
            ),
        )
        .filter(
            "current_versions > 1 OR unclosed_expired > 0 OR overlapping_versions > 0"
        )
    )


def audit_with_counts(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Log the total, current and expired version counts, and return the result of ``audit_history``."""
    log.info("Auditing a history of %s", count_versions(history_df))
    return audit_history(history_df, keys)
