"""Load orders from landed CSV files through the bronze, silver and curated tables into the daily summary."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.money import exact_sum
from lakewright.functions.records import cast_fields
from lakewright.functions.text import code, fingerprint
from lakewright.functions.times import iso_date, utc_date
from lakewright.operators.joins import join_dimension
from lakewright.operators.rows import latest
from lakewright.operators.schemas import flatten_record
from lakewright.runtime.concurrency import run_together
from lakewright.runtime.scratch import cached, scratch_scope
from lakewright.sources.files import as_text_files, read_files
from lakewright.sources.lines import TextFiles
from lakewright.sources.records import CsvDialect, get_header_names, read_records
from lakewright.storage.evolving import evolved
from lakewright.storage.lake import Lake
from lakewright.storage.ledger import Ledger, FileLedger
from lakewright.storage.merges import upsert
from lakewright.storage.tables import (
    RESERVED_COLUMNS,
    AppendTable,
    SnapshotTable,
    generate_batch_name,
)

log = logging.getLogger(__name__)

ORDER_FIELDS = """
    order_id string, customer_id string, product_id string, amount double, status string,
    order_date_str string, channel string, region string, fulfilled_date date"""
ARRIVAL_ORDER = ("ingest_ts", "source_file", "line_no")
# The statuses in which an order counts as fulfilled.
FULFILLED_STATUSES = ("DELIVERED", "COMPLETED")


def order_lines(files: DataFrame) -> DataFrame:
    """Parse order files, skipping corrupt lines and adding audit columns. Columns are matched by name, not position."""
    return _parse_order_records(
        read_records(files, CsvDialect()).filter("record IS NOT NULL")
    ).drop("corrupt_line")


def _parse_order_records(
    records: DataFrame, extra_fields: Collection[str] = ()
) -> DataFrame:
    typed = records.select(
        "source_file",
        "line_no",
        *cast_fields("record", ORDER_FIELDS, from_strings=True),
        F.col("modified_ts").alias("ingest_ts"),
        utc_date("modified_ts").alias("ingest_date"),
        F.expr("IF(record IS NULL, raw_line, NULL) AS corrupt_line"),
        "record",
    )
    hashed = typed.withColumn(
        "row_hash", fingerprint("order_id", "customer_id", "status", "amount")
    )
    return flatten_record(
        hashed,
        extra_fields,
        RESERVED_COLUMNS,
        known=StructType.fromDDL(ORDER_FIELDS).names,
    )


def cleanse_order_lines(lines: DataFrame) -> DataFrame:
    """Drop bronze lines with no order ID, trim foreign keys, uppercase codes, round amounts to cents and parse dates."""
    return lines.filter("order_id IS NOT NULL").select(
        "order_id",
        F.trim("customer_id").alias("customer_id"),
        F.trim("product_id").alias("product_id"),
        F.round("amount", 2).alias("amount"),
        code("status").alias("status"),
        iso_date("order_date_str").alias("order_date"),
        code("channel").alias("channel"),
        code("region").alias("region"),
        "fulfilled_date",
        code("status").isin(*FULFILLED_STATUSES).alias("is_fulfilled"),
        *ARRIVAL_ORDER,
    )


def get_latest_orders(lines: DataFrame) -> DataFrame:
    """Cleanse bronze lines and return the latest record for each order, as stored in the silver table."""
    return latest(cleanse_order_lines(lines), ["order_id"], ARRIVAL_ORDER)


def select_master_data(
    master_data: DataFrame, entity: str, class_suffix: str = "class"
) -> DataFrame:
    """Select the ID, name and class of customers or products, prefixing the column names with ``entity``."""
    dimension = master_data.filter(F.col("master_kind") == entity).select(
        "master_id", "master_name", "master_class"
    )
    return dimension.toDF(f"{entity}_id", f"{entity}_name", f"{entity}_{class_suffix}")


def curate_orders(orders: DataFrame, master_data: DataFrame) -> DataFrame:
    """Enrich silver orders with customer and product attributes and days to fulfil. Unmatched orders are retained."""
    joined = join_dimension(
        orders,
        select_master_data(master_data, "customer", "tier"),
        ["customer_id"],
        ["order_id"],
    )
    joined = join_dimension(
        joined,
        select_master_data(master_data, "product", "category"),
        ["product_id"],
        ["order_id"],
    )
    return joined.selectExpr(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_tier",
        "product_id",
        "product_name",
        "product_category",
        "amount",
        "status",
        "order_date",
        "channel",
        "region",
        "fulfilled_date",
        "is_fulfilled",
        "IF(is_fulfilled, datediff(fulfilled_date, order_date), NULL) AS days_to_fulfil",
    )


def build_daily_summary(curated: DataFrame) -> DataFrame:
    """Aggregate daily metrics by region, channel, category and tier. A metric with no contributing orders is null."""
    return curated.groupBy(
        "order_date", "region", "channel", "product_category", "customer_tier"
    ).agg(
        F.count("*").alias("order_count"),
        exact_sum(F.expr("IF(status = 'COMPLETED', amount, NULL)")).alias(
            "completed_revenue"
        ),
        exact_sum(F.expr("IF(status = 'PENDING', amount, NULL)")).alias(
            "pending_revenue"
        ),
        F.expr("nullif(count_if(status = 'FAILED'), 0)").alias("failed_orders"),
        F.avg("days_to_fulfil").alias("avg_fulfilment_days"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def bronze_orders(lake: Lake) -> AppendTable:
    return lake.append_table("bronze.orders_raw", "ingest_date")


def corrupt_lines_table(lake: Lake) -> AppendTable:
    return lake.append_table("quarantine.corrupt_order_lines")


def silver_orders(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("silver.sales_orders", "order_date", keys=["order_id"])


def curated_orders(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("gold.orders_curated", "order_date")


def daily_summary(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("gold.orders_daily_summary", "order_date")


def load_bronze(lake: Lake, files: DataFrame) -> int:
    """Append new files to the bronze table, evolving its schema for new columns, and return the loaded row count.

    Corrupt lines are quarantined, and every file is recorded in ``FileLedger``. A file without a valid
    order header is recorded with that error, adds no columns and does not block other files.
    """
    bronze = bronze_orders(lake)
    batch = generate_batch_name()
    dialect = CsvDialect()
    file_ledger = FileLedger(bronze)
    expected_columns = StructType.fromDDL(ORDER_FIELDS).names
    has_unknown_header = F.isnotnull("first_line") & ~F.arrays_overlap(
        dialect.column_names(), F.lit(expected_columns)
    ).eqNullSafe(True)
    header_error = dialect.header_fault().when(
        has_unknown_header, "The first line names no order column"
    )
    with scratch_scope(lake.spark):
        new_files = TextFiles.open(file_ledger.new_among(files))
        header_names = get_header_names(
            TextFiles(new_files.files.filter(header_error.isNull())),
            dialect,
            known=expected_columns,
        )
        with cached(
            _parse_order_records(read_records(new_files, dialect), header_names)
        ) as lines:
            corrupt_lines = lines.select(
                "source_file", "line_no", "corrupt_line"
            ).dropna()
            write_audit_records = partial(
                run_together,
                lake.spark,
                files=partial(
                    file_ledger.record,
                    new_files.files.select(
                        "file_path", "modified_ts", header_error.alias("error")
                    ),
                    batch,
                ),
                lines=partial(corrupt_lines_table(lake).append, corrupt_lines, batch),
            )
            valid_lines = lines.filter("corrupt_line IS NULL").drop("corrupt_line")
            bronze.append_after(
                write_audit_records, evolved(lake, bronze, valid_lines), batch
            )
    row_count = bronze.read([batch]).count()
    log.info("Loaded %d order lines", row_count)
    return row_count


def upsert_silver(lake: Lake, lines: DataFrame) -> None:
    """Upsert bronze lines into silver, retaining other orders. An order whose date changes moves to the new partition."""
    upsert(silver_orders(lake), get_latest_orders(lines), ARRIVAL_ORDER)


def overwrite_curated_orders(
    lake: Lake, orders: DataFrame, master_data: DataFrame
) -> None:
    curated_orders(lake).overwrite(
        curate_orders(orders, master_data).withColumn("load_ts", F.current_timestamp())
    )


def process_order_files(lake: Lake, files: DataFrame, master_data: DataFrame) -> None:
    """Load text files through all four tables. Each step is idempotent, so an interrupted job is safe to rerun."""
    load_bronze(lake, files)
    ledger = Ledger(bronze_orders(lake))
    pending = ledger.pending(["silver"])
    upsert_silver(lake, bronze_orders(lake).read(pending["silver"]))
    ledger.mark(pending)
    overwrite_curated_orders(lake, silver_orders(lake).read(), master_data)
    daily_summary(lake).overwrite(
        build_daily_summary(curated_orders(lake).read()).withColumn(
            "load_ts", F.current_timestamp()
        )
    )


def read_landed_order_files(lake: Lake, landing_folder: str) -> DataFrame:
    return as_text_files(read_files(lake.spark, landing_folder, "*.csv"))


def run_order_job(lake: Lake, landing_folder: str, master_data: DataFrame) -> None:
    """Run the order job end to end, from the CSV files under ``landing_folder`` to the daily summary."""
    process_order_files(
        lake, read_landed_order_files(lake, landing_folder), master_data
    )
