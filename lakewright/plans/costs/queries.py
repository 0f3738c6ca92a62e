"""Cost job and report entry points over a source data directory. Jobs run in a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.hexgrid import REGIONAL
from lakewright.plans.calendar import REPORTING_DAY
from lakewright.plans.costs import attribution, maps, models, reports
from lakewright.sources.tables import read_table
from lakewright.storage.lake import Lake

REPORTING_YEAR = REPORTING_DAY.year

_BENCHMARK_COLUMNS = (
    "benchmark_cost",
    "cost_variance",
    "cost_variance_pct",
    "is_overspend",
)


def _read_cost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cost_feed")


def _read_supplier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supplier_terms")


def _get_attributed_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    centres = read_table(spark, data_dir, "cost_centres")
    return attribution.attribute_costs(
        _read_cost_lines(spark, data_dir),
        centres,
        _read_supplier_terms(spark, data_dir),
        REPORTING_YEAR,
    )


def billing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost line's raw billing period with its parsed month, year and quarter."""
    return attribution.with_billing_period(
        _read_cost_lines(spark, data_dir).select("line_id", "billing_period")
    )


def supplier_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cost line with its supplier's contract rate."""
    benchmarked = attribution.with_benchmark(
        _read_cost_lines(spark, data_dir), _read_supplier_terms(spark, data_dir)
    )
    return benchmarked.select(
        "line_id", "supplier_id", "cost_amount", "contract_type", *_BENCHMARK_COLUMNS
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost line's z-score and anomaly flag within its category and region."""
    scored = attribution.with_anomaly_score(_read_cost_lines(spark, data_dir))
    return scored.select("line_id", "mean_cost", "std_cost", "z_score", "is_anomaly")


def attributed_costs(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Build the gold cost table with all five attribution rules applied and return the results per line."""
    lake = Lake.scratch(spark)
    centres = read_table(spark, data_dir, "cost_centres")
    attribution.build_attribution(
        lake,
        _read_cost_lines(spark, data_dir),
        centres,
        _read_supplier_terms(spark, data_dir),
        year,
    )
    line_columns = (
        "line_id",
        "asset_id",
        "asset_category",
        "region",
        "supplier_id",
        "cost_amount",
    )
    period_columns = ("billing_month", "billing_year", "billing_qtr")
    centre_columns = ("cost_centre_id", "cost_centre_name", "division", "budget_code")
    anomaly_columns = ("z_score", "is_anomaly")
    age_columns = ("asset_age_years", "age_category")
    attributed = attribution.attributed_costs(lake).read()
    return attributed.select(
        *line_columns,
        *period_columns,
        *centre_columns,
        *_BENCHMARK_COLUMNS,
        *anomaly_columns,
        *age_columns
    )


def costs_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cost, overspend and anomalies by category, year and region."""
    return reports.summarise_by_category(_get_attributed_costs(spark, data_dir))


def costs_by_age(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR - 1
) -> DataFrame:
    """Summarise costs by asset age band and category for ``year`` (default: the last full year)."""
    return reports.summarise_by_age_band(_get_attributed_costs(spark, data_dir), year)


def centre_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cost, distinct asset count and cost variance per cost centre and year."""
    return reports.centre_budgets(_get_attributed_costs(spark, data_dir))


def top_overspenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 supplier and category pairs by total overspend."""
    return reports.top_overspenders(_get_attributed_costs(spark, data_dir))


def top_anomalies(
    spark: SparkSession, data_dir: str, since_year: int = REPORTING_YEAR - 2
) -> DataFrame:
    """Return the top 50 cost anomalies by z-score from ``since_year`` onwards."""
    return reports.top_anomalies(_get_attributed_costs(spark, data_dir), since_year)


def cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 costs per category and region."""
    return reports.estimate_cost_percentiles(_read_cost_lines(spark, data_dir))


def cost_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of ranked costs per regional and local cell."""
    lake = Lake.scratch(spark)
    maps.build_cost_map(lake, _get_attributed_costs(spark, data_dir))
    return maps.density_table(lake).read()


def top_decile_cells(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR - 1
) -> DataFrame:
    """Return each category's regional cells in the top cost decile for ``year`` (default: the last full year)."""
    year_costs = _get_attributed_costs(spark, data_dir).filter(
        F.col("billing_year") == year
    )
    return maps.top_decile_cells(maps.cost_density(year_costs, [REGIONAL]), year)


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent top-decile regional cells into high-spend zones."""
    return maps.find_hotspot_zones(
        maps.cost_density(_get_attributed_costs(spark, data_dir), [REGIONAL])
    )


def imputed_install_years(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Train a model on the cost lines and predict an install year for every asset."""
    return models.impute_install_years(
        Lake.scratch(spark),
        _read_cost_lines(spark, data_dir),
        _read_supplier_terms(spark, data_dir),
        year,
    )


def overspend_risks(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Train on earlier cost lines and predict the probability that each line in ``year`` exceeds its benchmark."""
    return models.score_overspend_risk(
        Lake.scratch(spark),
        _read_cost_lines(spark, data_dir),
        _read_supplier_terms(spark, data_dir),
        year,
    )
