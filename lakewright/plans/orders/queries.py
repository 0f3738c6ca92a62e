"""Order pipeline jobs and reports over a directory of source tables. Jobs run in a new scratch lake."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.times import DAY, start_of_day
from lakewright.operators.rows import split_by_boundaries, union_by_name
from lakewright.plans.calendar import REPORTING_DAY
from lakewright.plans.orders import checks, layers, reports
from lakewright.runtime.scratch import materialize
from lakewright.sources.tables import read_table
from lakewright.storage.lake import Lake, to_sql_name

DROP_FOLDER = "order_drops/"

# Maps each table and view in the catalog report to the monetary column to sum.
_CATALOG_MEASURES = {
    "bronze.orders_raw": "amount",
    "silver.orders": "amount",
    "gold.orders_curated": "amount",
    "gold.orders_daily_summary": "completed_revenue",
    "reporting.v_today_orders": "amount",
    "reporting.v_revenue_by_channel": "completed_revenue",
    "reporting.v_failed_orders": "amount",
}
# The physical name differs because silver.orders is already the target table of the file dataset with that name.
_PHYSICAL_TABLE_NAMES = {"silver.orders": "silver.sales_orders"}


def _read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    path = F.col("file_path")
    return read_table(spark, data_dir, "landing_files").filter(
        path.startswith(DROP_FOLDER) & path.endswith(".csv")
    )


def _get_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.get_latest_orders(
        layers.order_lines(_read_order_files(spark, data_dir))
    )


def _get_curated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.curate_orders(
        _get_latest_orders(spark, data_dir),
        read_table(spark, data_dir, "order_masters"),
    )


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files into the bronze table and return its standard columns."""
    lake = Lake.scratch(spark)
    fields = StructType.fromDDL(layers.ORDER_FIELDS).names
    layers.load_bronze(lake, _read_order_files(spark, data_dir))
    bronze = layers.bronze_orders(lake).read()
    return bronze.select(
        "source_file", "line_no", *fields, "ingest_ts", "ingest_date", "row_hash"
    )


def silver_orders(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Upsert order files into silver in two increments, split at the start of ``today``, and return the table."""
    lake = Lake.scratch(spark)
    for increment in split_by_boundaries(
        _read_order_files(spark, data_dir), "modified_ts", start_of_day(today)
    ):
        layers.upsert_silver(lake, layers.order_lines(increment))
    return layers.silver_orders(lake).read().drop("source_file", "line_no")


def curated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the curated table of orders enriched with customer and product attributes."""
    lake = Lake.scratch(spark)
    layers.overwrite_curated_orders(
        lake,
        _get_latest_orders(spark, data_dir),
        read_table(spark, data_dir, "order_masters"),
    )
    return layers.curated_orders(lake).read().drop("load_ts")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order job end to end and return the daily business metrics."""
    lake = Lake.scratch(spark)
    layers.process_order_files(
        lake,
        _read_order_files(spark, data_dir),
        read_table(spark, data_dir, "order_masters"),
    )
    return layers.daily_summary(lake).read().drop("load_ts")


def catalog_figures(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Run the order job twice and query each catalog object's row count and total amount in SQL after each run.

    The first run excludes the last four days of files; the second includes all files.
    """
    lake = Lake.scratch(spark)
    prefix = f"lake{uuid4().hex[:8]}_"
    run_metrics = []
    files = _read_order_files(spark, data_dir)
    master_data = read_table(spark, data_dir, "order_masters")
    for run_no, input_files in enumerate(
        [files.filter(F.col("modified_ts") < start_of_day(today - 3 * DAY)), files], 1
    ):
        layers.process_order_files(lake, input_files, master_data)
        if run_no == 1:
            reports.publish_catalog(lake, today, prefix)
        queries = [
            f"""SELECT {run_no} AS run_no, '{name}' AS object_name,
                '{"view" if name.startswith("reporting.") else "table"}' AS object_kind,
                count(*) AS row_count, sum({amount_column}) AS amount_total
            FROM {to_sql_name(_PHYSICAL_TABLE_NAMES.get(name, name), prefix)}"""
            for name, amount_column in _CATALOG_MEASURES.items()
        ]
        run_metrics.append(materialize(spark.sql(" UNION ALL ".join(queries))))
    return union_by_name(run_metrics)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order lines and return one row per line and violated rule."""
    lines = materialize(layers.order_lines(_read_order_files(spark, data_dir)))
    invalid_lines = checks.quarantine_invalid_lines(
        Lake.scratch(spark), lines, read_table(spark, data_dir, "order_masters")
    )
    return invalid_lines.select(
        "source_file",
        "line_no",
        F.explode("broken_rules").alias("rule_name"),
        "order_id",
    )


def todays_orders(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return today's orders with customer and product attributes."""
    return reports.todays_orders(_get_curated_orders(spark, data_dir), today)


def failed_orders(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return failed orders from the past week, sorted by amount descending."""
    return reports.failed_orders(_get_curated_orders(spark, data_dir), today)


def revenue_by_channel(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return daily revenue, order count and fulfilment time by channel for the last 30 days."""
    return reports.revenue_by_channel(
        layers.build_daily_summary(_get_curated_orders(spark, data_dir)), today
    )
