"""Source table schemas and readers. Each table is a file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.sources.files import NO_FILE_AGE_LIMIT_OPTIONS

EVENT_FIELDS = """
    event_id string, device_id string, cell_site_id string, latitude double, longitude double,
    event_type string, signal_strength double, event_ts timestamp, technology string, data_usage_mb double"""

SCHEMAS = {
    "network_events": f"{EVENT_FIELDS}, source_file string, source_line int, source_modified timestamp",
    "cell_sites": """
        cell_site_id string, latitude double, longitude double, voronoi_polygon_wkt string,
        sub_voronoi_polygon_wkt string, site_type string, technology_band string, region string""",
    "poi_staging": """
        poi_id string, poi_name string, poi_category string, latitude double, longitude double,
        poi_type string, load_date date""",
    "campaigns": """
        campaign_id string, campaign_name string, geo_radius_km double, cell_resolution int,
        target_segments array<string>, start_date date, end_date date, run_date date, is_active boolean""",
    "topic_messages": """
        topic string, msg_partition int, msg_offset bigint, msg_ts timestamp, msg_key binary, msg_value binary""",
    "landing_files": "file_path string, modified_ts timestamp, file_text string",
    "order_masters": "master_id string, master_kind string, master_name string, master_class string",
    "cost_feed": """
        line_id bigint, asset_id string, latitude double, longitude double, cost_amount double,
        supplier_id string, billing_period string, region string, quantity double, install_year int,
        asset_category string""",
    "cost_centres": """
        region string, asset_category string, cost_centre_id string, cost_centre_name string,
        division string, budget_code string""",
    "supplier_terms": """
        supplier_id string, benchmark_rate_per_unit double, contract_type string, invoice_type string,
        filename_pattern string, field_patterns_json string, is_active boolean""",
    "invoice_files": "file_path string, modified_ts timestamp, page_texts array<string>, scan_texts array<string>",
    "asset_register": """
        asset_id string, billing_period date, supplier_id string, asset_type string, region string,
        theoretical_monthly_cost double""",
    "land_use_areas": "area_id bigint, land_use string, perimeter_wkt string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 500
) -> DataFrame:
    """Read a source table as a stream. The braces make the path a glob, so it can match a file or a directory."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
