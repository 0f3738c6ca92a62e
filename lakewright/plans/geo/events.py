"""Ingest network events from landed JSON files into the bronze and silver tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakewright.functions.hexgrid import FINE, point_to_cell, cell_ring
from lakewright.functions.records import cast_field
from lakewright.functions.sphere import is_valid_coordinate
from lakewright.functions.text import concat_md5
from lakewright.functions.times import utc_date, utc_text
from lakewright.operators.rows import latest
from lakewright.operators.schemas import with_rescued_data
from lakewright.sources.files import as_text_files, stream_files
from lakewright.sources.records import read_records
from lakewright.sources.tables import EVENT_FIELDS, SCHEMAS
from lakewright.storage.declared import TableSchema
from lakewright.storage.lake import Lake
from lakewright.storage.merges import upsert
from lakewright.storage.tables import AppendTable, SnapshotTable
from lakewright.streaming.runner import configure_scan_parallelism, start_foreach_batch

REQUIRED_COLUMNS = ("event_id", "device_id", "latitude", "longitude", "event_ts")
ARRIVAL_ORDER = ("source_modified", "source_file", "source_line")
LOCATION_KEYS = ("cell_id", "cell_site_id")

SILVER_SCHEMA = TableSchema(
    f"{SCHEMAS['network_events']}, cell_id string, ingest_date date, cell_resolution int, cell_ring array<string>",
    required=REQUIRED_COLUMNS,
    defaults={"cell_resolution": FINE},
)

_BRONZE_SCHEMA = f"{SCHEMAS['network_events']}, ingest_ts timestamp, row_hash string, ingest_date date"


def build_raw_event_schema(run_date: date) -> TableSchema:
    """Build the raw event schema, which requires non-null IDs, coordinates and event timestamp."""
    ddl = f"{SCHEMAS['network_events']}, cell_resolution int, ingest_date date"
    return TableSchema(
        ddl, REQUIRED_COLUMNS, {"cell_resolution": FINE, "ingest_date": run_date}
    )


def parse_event_files(files: DataFrame) -> DataFrame:
    """Parse JSON event files into one row per line, with lineage columns.

    Unknown fields and type mismatches are kept in rescued_data; malformed lines are kept in raw_line.
    """
    fields = {
        field.name: cast_field("record", field).alias(field.name)
        for field in StructType.fromDDL(EVENT_FIELDS)
    }
    return with_rescued_data(read_records(files), fields).selectExpr(
        *fields,
        "source_file",
        "line_no AS source_line",
        "modified_ts AS source_modified",
        "rescued_data",
        "IF(record IS NULL, raw_line, NULL) AS raw_line",
    )


def bronze_events_table(lake: Lake) -> AppendTable:
    return lake.append_table("bronze.network_events", "ingest_date")


def start_bronze_stream(
    lake: Lake,
    source_stream: DataFrame,
    drain: bool = False,
    ingest_ts: Column | None = None,
    parse: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> StreamingQuery:
    """Stream events into bronze exactly once, applying ``parse`` to each micro-batch and adding a row hash.

    ``ingest_ts`` defaults to the current timestamp. Backfills can override it, e.g. with the file modification time.
    """
    bronze = bronze_events_table(lake)
    bronze.widen(StructType.fromDDL(_BRONZE_SCHEMA))

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        timestamped = parse(batch_df).withColumn(
            "ingest_ts", F.current_timestamp() if ingest_ts is None else ingest_ts
        )
        row_hash = concat_md5(
            "event_id", "device_id", "cell_site_id", utc_text("event_ts")
        )
        bronze.append(
            timestamped.withColumns(
                {"ingest_date": utc_date("ingest_ts"), "row_hash": row_hash}
            ),
            batch_id,
        )

    return start_foreach_batch(
        lake, "network_events_bronze", source_stream, append_batch, "30 seconds", drain
    )


def ingest_event_files(
    lake: Lake,
    source_dir: str,
    drain: bool = False,
    files_per_batch: int = 500,
    name_glob: str = "*.json",
) -> StreamingQuery:
    """Stream JSON event files of any size from ``source_dir`` into the bronze table, ingesting each file once."""

    def parse_batch(batch_files: DataFrame) -> DataFrame:
        configure_scan_parallelism(batch_files)
        return parse_event_files(batch_files)

    files = as_text_files(
        stream_files(lake.spark, source_dir, name_glob, files_per_batch)
    )
    return start_bronze_stream(lake, files, drain, parse=parse_batch)


def read_bronze(lake: Lake) -> DataFrame:
    return bronze_events_table(lake).read()


def stream_bronze(lake: Lake) -> DataFrame:
    return bronze_events_table(lake).stream()


def clean_events(raw_events: DataFrame) -> DataFrame:
    """Keep the latest valid record per event_id by arrival order, and add cell_id and ingest_date.

    Validation runs before deduplication so that an invalid duplicate never replaces a valid record.
    """
    valid_events = raw_events.filter(
        "event_id IS NOT NULL AND device_id IS NOT NULL AND event_ts IS NOT NULL"
    ).filter(is_valid_coordinate())
    deduplicated = latest(valid_events, ["event_id"], ARRIVAL_ORDER)
    return deduplicated.withColumns(
        {"cell_id": point_to_cell(FINE), "ingest_date": utc_date("source_modified")}
    )


def silver_events_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table(
        "silver.network_events", "ingest_date", keys=["event_id"]
    )


def transform_to_silver(raw_events: DataFrame) -> DataFrame:
    """Clean the events, add each event's seven-cell ring and conform them to the silver schema."""
    return SILVER_SCHEMA.accepted(
        clean_events(raw_events).withColumn("cell_ring", cell_ring("cell_id"))
    )


def load_silver(lake: Lake, raw_events: DataFrame) -> None:
    """Clean the given bronze rows and upsert them into the silver table."""
    upsert(silver_events_table(lake), transform_to_silver(raw_events), ARRIVAL_ORDER)
