"""Reports on attributed costs. asset_count is the number of cost lines with a non-null asset_id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.money import exact_mean, exact_sum, finite, rounded_ratio

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def _sort_by_year_and_cost_desc(report: DataFrame) -> DataFrame:
    return report.orderBy(
        F.desc_nulls_last("billing_year"), F.desc_nulls_last("total_cost")
    )


def summarise_by_category(attributed: DataFrame) -> DataFrame:
    """Summarise cost, overspend and anomalies by category, year and region."""
    report = attributed.groupBy("asset_category", "billing_year", "region").agg(
        exact_sum("cost_amount").alias("total_cost"),
        F.count("asset_id").alias("asset_count"),
        exact_mean("cost_variance_pct").alias("avg_variance_pct"),
        F.count_if("is_overspend").alias("overspend_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    )
    return _sort_by_year_and_cost_desc(report)


def summarise_by_age_band(attributed: DataFrame, year: int) -> DataFrame:
    """Summarise one year's costs by age band and category for replacement planning."""
    year_costs = attributed.filter(F.col("billing_year") == year)
    report = year_costs.groupBy("age_category", "asset_category").agg(
        F.count("asset_id").alias("asset_count"),
        exact_mean("cost_amount").alias("avg_cost"),
        exact_sum("cost_amount").alias("total_cost"),
        F.count_if("is_overspend").alias("overspend_assets"),
    )
    return report.orderBy("age_category", F.desc_nulls_last("total_cost"))


def centre_budgets(attributed: DataFrame) -> DataFrame:
    """Return total cost, distinct asset count and cost variance per cost centre and year."""
    report = attributed.groupBy(
        "cost_centre_id", "cost_centre_name", "division", "billing_year"
    ).agg(
        exact_sum("cost_amount").alias("total_cost"),
        F.count_distinct("asset_id").alias("unique_assets"),
        exact_sum("cost_variance").alias("total_variance"),
    )
    return _sort_by_year_and_cost_desc(report)


def top_overspenders(attributed: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top supplier and category pairs by total cost above benchmark, counting only overspent lines."""
    overspent = attributed.filter("is_overspend")
    report = overspent.groupBy("supplier_id", "asset_category").agg(
        F.count("*").alias("invoice_count"),
        exact_sum("cost_amount").alias("total_billed"),
        exact_sum("benchmark_cost").alias("total_benchmark"),
        exact_sum("cost_variance").alias("total_variance"),
        exact_sum("cost_variance_pct").alias("percent_sum"),
    )
    avg_overspend_pct = rounded_ratio(
        "percent_sum", F.col("invoice_count").cast("double")
    )
    report = report.withColumn("avg_overspend_pct", avg_overspend_pct).drop(
        "percent_sum"
    )
    return report.orderBy(
        F.desc("total_variance"), "supplier_id", "asset_category"
    ).limit(limit)


def top_anomalies(attributed: DataFrame, since_year: int, limit: int = 50) -> DataFrame:
    """Return the anomalies with the highest signed z-scores from ``since_year`` onwards."""
    anomalies = attributed.filter(
        F.col("is_anomaly") & (F.col("billing_year") >= since_year)
    ).select(
        "line_id",
        "asset_id",
        "asset_category",
        "supplier_id",
        "cost_amount",
        "benchmark_cost",
        "cost_variance",
        "cost_variance_pct",
        "z_score",
        "region",
        "billing_period",
    )
    return anomalies.orderBy(F.desc("z_score"), "line_id").limit(limit)


def estimate_cost_percentiles(lines: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 costs per category and region using mergeable sketches."""
    percentiles = F.percentile_approx(
        "cost_amount", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        lines.filter(finite("cost_amount").isNotNull())
        .groupBy("asset_category", "region")
        .agg(F.count("*").alias("line_count"), percentiles.alias("found"))
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )
