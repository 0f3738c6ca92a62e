"""SCD Type 2 history of points of interest (POIs), built from monthly snapshots."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.money import rounded_ratio
from lakewright.functions.times import DAY, utc_midnight
from lakewright.operators.history import (
    ChangeRules,
    build_history,
    filter_changed_records,
    validate_and_count_versions,
)
from lakewright.operators.rows import latest
from lakewright.runtime.scratch import materialize, scratch_scope
from lakewright.storage.lake import Lake
from lakewright.storage.merges import ChangeTarget

log = logging.getLogger(__name__)

POI_ATTRIBUTES = ("poi_name", "poi_category", "latitude", "longitude", "poi_type")
# If a load has conflicting rows for a POI, keep the row with the highest attribute values.
POI_CHANGE_RULES = ChangeRules(
    keys=["poi_id"], tracked=POI_ATTRIBUTES, tiebreak=POI_ATTRIBUTES, period=DAY
)


def _prepare_listings(staging: DataFrame) -> DataFrame:
    valid_listings = staging.filter("poi_id IS NOT NULL")
    return valid_listings.select(
        "poi_id", *POI_ATTRIBUTES, utc_midnight("load_date").alias("eff_from")
    )


def build_poi_history(staging: DataFrame) -> DataFrame:
    """Build the POI history from all loads. A POI missing from a load keeps its current version."""
    return build_history(_prepare_listings(staging), POI_CHANGE_RULES)


def get_latest_listings(staging: DataFrame) -> DataFrame:
    """Return the latest listing for each POI, giving its current attributes without building the history."""
    return latest(
        _prepare_listings(staging),
        POI_CHANGE_RULES.keys,
        ["eff_from", *POI_CHANGE_RULES.tiebreak],
    )


def compute_category_shares(pois: DataFrame) -> DataFrame:
    """Return the count and percentage of POIs per category, sorted by count descending."""
    category_counts = pois.groupBy("poi_category").agg(F.count("*").alias("poi_count"))
    with_total = category_counts.withColumn(
        "total", category_counts.agg(F.sum("poi_count")).scalar()
    )
    shares = with_total.withColumn(
        "pct", rounded_ratio("poi_count", "total", times=100)
    )
    return shares.drop("total").orderBy(F.desc("poi_count"))


def poi_history(lake: Lake) -> ChangeTarget:
    return ChangeTarget(lake, "silver.poi_history", POI_CHANGE_RULES)


def backfill_pois(lake: Lake, staging: DataFrame) -> None:
    """Merge any number of loads into the history in one pass."""
    poi_history(lake).merge(_prepare_listings(staging))


def refresh_pois(lake: Lake, staging: DataFrame, load_date: date) -> dict[str, int]:
    """Merge new and changed POIs from the next load, validate the history and return its version counts."""
    history = poi_history(lake)
    changes = get_latest_listings(staging.filter(F.col("load_date") == load_date))
    with scratch_scope(lake.spark):
        if history.exists():
            is_after_load_date = (F.col("change_month") >= load_date.replace(day=1)) & (
                F.col("change_date") > load_date
            )
            if not history.journal.read().filter(is_after_load_date).isEmpty():
                raise ValueError(
                    f"The POI history already holds a load later than {load_date}"
                )
            changes = materialize(
                filter_changed_records(changes, history.read(), POI_CHANGE_RULES)
            )
        if not history.exists() or not changes.isEmpty():
            history.merge(changes)
    counts = validate_and_count_versions(history.read(), POI_CHANGE_RULES.keys)
    log.info("POI history after the load of %s: %s", load_date, counts)
    return counts
