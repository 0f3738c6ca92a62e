"""Aggregate and rank attributed costs by hex cell, and find hotspot zones of adjacent high-cost cells."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.hexgrid import LOCAL, REGIONAL, point_to_cell, cell_centre
from lakewright.functions.money import exact_mean, exact_sum, rounded_ratio
from lakewright.functions.sphere import is_valid_coordinate
from lakewright.operators.ranking import rank_descending
from lakewright.operators.zones import with_zone_id
from lakewright.runtime.scratch import materialize
from lakewright.storage.lake import Lake
from lakewright.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

_CATEGORY_YEAR_KEYS = ("asset_category", "billing_year")


def cost_density(
    attributed_lines: DataFrame, resolutions: Sequence[int] = (REGIONAL, LOCAL)
) -> DataFrame:
    """Aggregate costs by cell, category, year and region, with rank and decile per resolution, category and year.

    All resolutions are computed in a single pass over the cost lines.
    """
    cell_metrics = (
        attributed_lines.filter(is_valid_coordinate())
        .withColumn("cell_resolution", F.explode(F.lit(list(resolutions))))
        .groupBy(
            point_to_cell(F.col("cell_resolution")).alias("cell_id"),
            *_CATEGORY_YEAR_KEYS,
            "region",
            "cell_resolution",
        )
        .agg(
            exact_sum("cost_amount").alias("total_cost"),
            F.count("asset_id").alias("asset_count"),
            F.count_if("is_overspend").alias("overspend_count"),
            F.count_if("is_anomaly").alias("anomaly_count"),
            exact_mean("cost_variance_pct").alias("avg_variance_pct"),
            F.count_distinct("supplier_id").alias("unique_suppliers"),
        )
    )
    ranked = rank_descending(
        cell_metrics,
        ["cell_resolution", *_CATEGORY_YEAR_KEYS],
        "total_cost",
        ["cell_id", "region"],
        tiles=10,
    )
    latitude, longitude = cell_centre("cell_id")
    return ranked.select(
        *cell_metrics.columns,
        rounded_ratio("total_cost", F.col("asset_count").cast("double")).alias(
            "cost_per_asset"
        ),
        latitude.alias("centroid_lat"),
        longitude.alias("centroid_lng"),
        F.col("rank").alias("cost_rank"),
        F.col("tile").alias("cost_decile"),
    )


def _filter_top_decile_regional_cells(density: DataFrame) -> DataFrame:
    return density.filter(
        (F.col("cell_resolution") == REGIONAL) & (F.col("cost_decile") == 1)
    )


def top_decile_cells(density: DataFrame, year: int) -> DataFrame:
    """Return each category's top-decile regional cells for a year, ordered by total cost descending."""
    top_cells = _filter_top_decile_regional_cells(density).filter(
        F.col("billing_year") == year
    )
    report = top_cells.select(
        "cell_id",
        "asset_category",
        "region",
        "billing_year",
        "total_cost",
        "asset_count",
        "cost_per_asset",
        "centroid_lat",
        "centroid_lng",
        "cost_rank",
        "cost_decile",
    )
    return report.orderBy(F.desc_nulls_last("total_cost"))


def find_hotspot_zones(density: DataFrame) -> DataFrame:
    """Return the size and cost of each connected zone of top-decile regional cells, per category and year."""
    totals = [
        exact_sum("total_cost").alias("total_cost"),
        F.sum("asset_count").alias("asset_count"),
    ]
    top_cells = (
        _filter_top_decile_regional_cells(density)
        .filter("billing_year IS NOT NULL")
        .groupBy(*_CATEGORY_YEAR_KEYS, "cell_id")
        .agg(*totals)
    )
    labelled_cells = with_zone_id(materialize(top_cells), _CATEGORY_YEAR_KEYS)
    return labelled_cells.groupBy(*_CATEGORY_YEAR_KEYS, "zone_id").agg(
        F.count("*").alias("cell_count"), *totals
    )


def density_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("gold.cost_density", "billing_year", "cell_resolution")


def build_cost_map(lake: Lake, attributed_lines: DataFrame) -> int:
    """Overwrite the cost density table for both resolutions and return its row count."""
    density_table(lake).overwrite(cost_density(attributed_lines))
    row_count = density_table(lake).read().count()
    log.info("The cost map has %d rows", row_count)
    return row_count
