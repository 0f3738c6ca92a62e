"""Ingest each operating-cost feed into its own bronze table and expose a unified view."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.text import fingerprint
from lakewright.operators.rows import union_by_name
from lakewright.operators.schemas import conform_columns
from lakewright.runtime.concurrency import JobResults, run_isolated
from lakewright.runtime.scratch import materialize, scratch_scope
from lakewright.runtime.small_tables import create_literal_df
from lakewright.sources.files import read_files, scan_locations
from lakewright.sources.lines import with_first_line
from lakewright.sources.tables import SCHEMAS
from lakewright.storage.evolving import append_evolving
from lakewright.storage.lake import Lake
from lakewright.storage.ledger import FileLedger
from lakewright.storage.tables import AppendTable, generate_batch_name

log = logging.getLogger(__name__)

# Maps each feed's asset category to its source file format.
FEED_FORMATS = {
    "power_supply": "csv",
    "poles": "csv",
    "underground_cable": "parquet",
    "right_of_way": "csv",
}
UNIFIED_VIEW = "operating_costs"

# RFC 4180 CSV: embedded quotes are doubled and quoted values may span lines. Setting nullValue to an unused
# sentinel makes an unquoted empty value parse as null and a quoted empty value as ''.
_READER_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\0",
    "mergeSchema": "true",
}
_HASH_COLUMNS = ("asset_id", "latitude", "longitude", "cost_amount", "supplier_id")
_UNIFIED_SCHEMA = (
    f"{SCHEMAS['cost_feed']}, ingest_date date, source_path string, row_hash string"
)


@dataclass(frozen=True)
class Feed:
    """A landing directory for one asset category's bills. Each CSV file has its own header."""

    category: str
    path: str
    file_format: str
    reader_options: Mapping[str, str] = field(default_factory=dict)


def get_standard_feeds(base_dir: str) -> list[Feed]:
    """Return the four standard feeds, each in a subdirectory named after its category."""
    return [
        Feed(category, f"{base_dir}/{category}", file_format)
        for category, file_format in FEED_FORMATS.items()
    ]


def feed_table(lake: Lake, category: str) -> AppendTable:
    return lake.append_table(f"bronze.costs_{category}", "ingest_date")


def read_feed(feed: Feed, files: DataFrame) -> DataFrame:
    """Read one or more of a feed's files and union them by column name.

    CSV files with the same header are read together. Known columns are cast to their expected types, which
    avoids a schema inference pass.
    """
    spark = files.sparkSession
    schema = StructType.fromDDL(SCHEMAS["cost_feed"])
    reader = spark.read.format(feed.file_format).options(
        **{**_READER_OPTIONS, **feed.reader_options}
    )
    file_headers = (
        with_first_line(files)
        if feed.file_format == "csv"
        else files.withColumn("first_line", F.lit(""))
    )
    paths_by_header = defaultdict(list)
    for header_hash, location in file_headers.select(
        F.xxhash64("first_line"), "location"
    ).collect():
        paths_by_header[header_hash].append(location)
    dfs = [
        conform_columns(scan_locations(reader.load, paths), schema, "cast")
        for paths in paths_by_header.values()
    ]
    return union_by_name([create_literal_df(spark, [], schema), *dfs])


def load_feed(lake: Lake, feed: Feed, run_date: date) -> int:
    """Append a feed's new files to its bronze table and return the row count for ``run_date`` across all runs."""
    table = feed_table(lake, feed.category)
    batch_name = generate_batch_name()
    ledger = FileLedger(table)
    audit_columns = {
        "asset_category": F.lit(feed.category),
        "ingest_ts": F.current_timestamp(),
        "ingest_date": F.lit(run_date),
        "source_path": F.lit(feed.path),
        "row_hash": fingerprint(*_HASH_COLUMNS),
    }
    with scratch_scope(lake.spark):
        files = read_files(lake.spark, feed.path).filter("file_size > 0")
        new_files = materialize(
            ledger.new_among(
                files.selectExpr("location AS file_path", "modified_ts", "location")
            )
        )
        if not new_files.isEmpty():
            ledger.record(new_files.drop("location"), batch_name)
            append_evolving(
                lake,
                table,
                read_feed(feed, new_files).withColumns(audit_columns),
                batch_name,
            )
    return (
        table.read().filter(F.col("ingest_date") == run_date).count()
        if table.exists()
        else 0
    )


def read_unified_costs(
    lake: Lake, categories: Sequence[str] = tuple(FEED_FORMATS)
) -> DataFrame:
    """Union the existing feed tables and select the standard columns."""
    empty_df = create_literal_df(lake.spark, [], _UNIFIED_SCHEMA)
    tables = [feed_table(lake, category) for category in categories]
    return union_by_name(
        [empty_df, *[table.read() for table in tables if table.exists()]]
    ).select(*empty_df.columns)


def ingest_feeds(lake: Lake, feeds: Sequence[Feed], run_date: date) -> JobResults[int]:
    """Load all feeds, register the unified view and return row counts by feed. Failures are isolated per feed."""
    load_results = run_isolated(
        lake.spark,
        {feed.category: partial(load_feed, lake, feed, run_date) for feed in feeds},
    )
    read_unified_costs(lake, [feed.category for feed in feeds]).createOrReplaceTempView(
        UNIFIED_VIEW
    )
    log.info(
        "Loaded %d cost lines: %s",
        sum(load_results.results.values()),
        load_results.results,
    )
    return load_results
