"""The five attribution rules for operating costs. Each adds columns without dropping any cost lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.money import (
    exact_difference,
    exact_product,
    finite,
    rounded_ratio,
)
from lakewright.functions.times import month_in_any_form
from lakewright.operators.joins import join_dimension
from lakewright.operators.rows import computed_once
from lakewright.storage.lake import Lake
from lakewright.storage.tables import SnapshotTable

# Thresholds for flagging overspend (percent above benchmark) and anomalies (standard deviations from the mean).
OVERSPEND_PERCENT = 5
ANOMALY_STDDEV_THRESHOLD = 3
# Maps each age band to its exclusive upper bound in years.
AGE_BANDS = {
    "New (0-4 yrs)": 5,
    "Mid-life (5-9 yrs)": 10,
    "Mature (10-19 yrs)": 20,
    "End-of-life (20+ yrs)": None,
}

_PEER_GROUP_KEYS = ("asset_category", "region")


def with_billing_period(lines: DataFrame) -> DataFrame:
    """Add billing_month, billing_year and billing_qtr. All are null if billing_period cannot be parsed."""
    parsed = computed_once(lines, "billing_month", month_in_any_form("billing_period"))
    return parsed.withColumns(
        {
            "billing_year": F.year("billing_month"),
            "billing_qtr": F.quarter("billing_month"),
        }
    )


def with_cost_centre(lines: DataFrame, centres: DataFrame) -> DataFrame:
    """Look up each line's cost centre by category and region. Unmatched lines get the id 'UNASSIGNED'."""
    centres = centres.select(
        *_PEER_GROUP_KEYS,
        "cost_centre_id",
        "cost_centre_name",
        "division",
        "budget_code"
    )
    return join_dimension(lines, centres, _PEER_GROUP_KEYS, ["line_id"]).fillna(
        {"cost_centre_id": "UNASSIGNED"}
    )


def with_benchmark(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Add benchmark_cost (quantity times the supplier's contract rate), the variance from it, and is_overspend."""
    rate_col = "benchmark_rate_per_unit"
    variance_pct = F.when(
        F.col("benchmark_cost") > 0,
        rounded_ratio("cost_variance", "benchmark_cost", times=100),
    )
    return (
        join_dimension(
            lines,
            terms.select("supplier_id", "contract_type", rate_col),
            ["supplier_id"],
            ["line_id"],
        )
        .withColumn("cost_amount", finite("cost_amount"))
        .transform(
            computed_once,
            "benchmark_cost",
            exact_product(finite("quantity"), finite(rate_col)),
        )
        .transform(
            computed_once,
            "cost_variance",
            exact_difference("cost_amount", "benchmark_cost"),
        )
        .transform(computed_once, "cost_variance_pct", variance_pct)
        .withColumn("is_overspend", F.col("cost_variance_pct") > OVERSPEND_PERCENT)
    )


def with_anomaly_score(lines: DataFrame) -> DataFrame:
    """Add each cost's z-score within its category and region, and an is_anomaly flag.

    There are only a few very large groups, so their statistics are aggregated and joined back; a window
    would shuffle each group into a single task.
    """
    cost = finite("cost_amount")
    all_equal = (F.count(cost) > 1) & (F.min(cost) == F.max(cost))
    group_stats = lines.groupBy(*_PEER_GROUP_KEYS).agg(
        F.avg(cost).alias("mean_cost"),
        F.when(all_equal, 0.0).otherwise(F.stddev_samp(cost)).alias("std_cost"),
    )
    z_score = F.when(
        F.col("std_cost") > 0, (cost - F.col("mean_cost")) / F.col("std_cost")
    ).otherwise(0.0)
    scored = join_dimension(
        lines, group_stats, _PEER_GROUP_KEYS, ["line_id"], null_safe=True
    ).withColumn("z_score", z_score)
    return scored.withColumn("is_anomaly", F.abs("z_score") > ANOMALY_STDDEV_THRESHOLD)


def with_asset_age(lines: DataFrame, year: int) -> DataFrame:
    """Add asset_age_years and age_category as of ``year``. Both are null if install_year is missing."""
    age = F.col("asset_age_years")
    bands = [
        F.when(age.isNotNull() if limit is None else age < limit, label)
        for label, limit in AGE_BANDS.items()
    ]
    with_age = lines.withColumn(
        "asset_age_years", F.try_subtract(F.lit(year), "install_year")
    )
    return with_age.withColumn("age_category", F.coalesce(*bands))


def attribute_costs(
    lines: DataFrame, centres: DataFrame, terms: DataFrame, year: int
) -> DataFrame:
    """Apply all five rules in one plan. The lines are not shuffled as long as the reference tables are small."""
    return (
        lines.transform(with_anomaly_score)
        .transform(with_billing_period)
        .transform(with_cost_centre, centres)
        .transform(with_benchmark, terms)
        .transform(with_asset_age, year)
    )


def attributed_costs(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table(
        "gold.attributed_costs", "billing_year", "asset_category"
    )


def build_attribution(
    lake: Lake, lines: DataFrame, centres: DataFrame, terms: DataFrame, year: int
) -> None:
    """Apply all rules to the cost lines from the unified view and overwrite the gold table."""
    attributed = attribute_costs(lines, centres, terms, year)
    attributed_costs(lake).overwrite(
        attributed.withColumn("load_ts", F.current_timestamp())
    )
