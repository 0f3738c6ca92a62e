"""Job entry points for schedulers. Each takes a lake and scalar options; ``data`` is the source table directory.

The CLI exposes every function here as a subcommand, with underscores replaced by hyphens.
"""

import json
import pkgutil
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from lakewright.functions.times import DAY, utc_date
from lakewright.operators import history
from lakewright.operators.quality import summarize_health
from lakewright.plans.costs import attribution, feeds, maps, models
from lakewright.plans.files import columns, datasets, drift, ingestion
from lakewright.plans.files import targets as file_targets
from lakewright.plans.geo import campaigns, events, pois, segments, traffic
from lakewright.plans.invoices import standard_fields, variance
from lakewright.plans.messages import landing, monitoring, multiplexer, replay, routes
from lakewright.plans.messages import targets as message_targets
from lakewright.plans.orders import checks, delivery, layers, reports
from lakewright.plans.transactions import gold, silver
from lakewright.runtime.small_tables import parse_name_list
from lakewright.sources.broker import Subscription
from lakewright.sources.tables import read_table
from lakewright.storage.clustering import cluster_table
from lakewright.storage.lake import Lake
from lakewright.streaming.runner import await_streams


def seed_control_tables(lake: Lake) -> None:
    """Seed the control tables with the standard topic routes and file datasets."""
    routes.save_routes(lake)
    datasets.save_datasets(lake)


def sql(lake: Lake, statement: str) -> DataFrame:
    """Run SQL over the lake; the table silver.orders is called silver_orders."""
    if layers.daily_summary(lake).exists():
        reports.publish_catalog(lake)
    else:
        lake.register_tables()
    return lake.spark.sql(statement)


def ingest_events(lake: Lake, folder: str, drain: bool = False) -> None:
    """Stream JSON event files into the bronze table."""
    events.ingest_event_files(lake, folder, drain).awaitTermination()


def check_events(lake: Lake) -> DataFrame:
    """Report missing ids, duplicates and freshness of the bronze events."""
    return summarize_health(events.read_bronze(lake), "event_id", "ingest_ts")


def count_site_traffic(lake: Lake, drain: bool = False) -> None:
    """Aggregate the bronze event stream into hourly counts per cell site."""
    traffic.start_site_traffic_stream(
        lake, events.stream_bronze(lake), drain
    ).awaitTermination()


def clean_events(lake: Lake, since: date = date.min) -> None:
    """Upsert bronze events ingested on or after the given date into silver."""
    events.load_silver(
        lake, events.read_bronze(lake).filter(f"ingest_date >= DATE '{since}'")
    )


def cluster_events(lake: Lake, since: date, z_order: bool = False) -> None:
    """Compact silver events ingested on or after the given date and cluster them by location."""
    cluster_table(
        events.silver_events_table(lake),
        events.LOCATION_KEYS,
        f"ingest_date >= DATE '{since}'",
        z_order,
    )


def refresh_pois(lake: Lake, data: str, load_date: date) -> dict[str, int]:
    """Merge one staged load into the POI history."""
    return pois.refresh_pois(
        lake, read_table(lake.spark, data, "poi_staging"), load_date
    )


def audit_history(lake: Lake, table: str, keys: str) -> DataFrame:
    """Log a history table's counts and list the keys with inconsistent versions."""
    return history.audit_with_counts(
        lake.snapshot_table(table, "crnt_flag").read(), parse_name_list(keys)
    )


def segment_events(lake: Lake, data: str) -> None:
    """Rebuild the gold segments from the silver events and the current POIs."""
    current_pois = history.current_versions(pois.poi_history(lake).read())
    sites = read_table(lake.spark, data, "cell_sites")
    segments.build_gold(
        lake, events.silver_events_table(lake).read(), current_pois, sites
    )


def update_audience_history(lake: Lake, since: date) -> None:
    """Merge silver events ingested on or after the given date into the audience history."""
    new_events = (
        events.silver_events_table(lake).read().filter(f"ingest_date >= DATE '{since}'")
    )
    segments.update_audience_history(lake, new_events, pois.poi_history(lake).read())


def run_campaigns(lake: Lake, data: str, run_date: date) -> dict[str, object]:
    """Build audiences for the campaigns due on the run date."""
    campaign_configs = read_table(lake.spark, data, "campaigns")
    return campaigns.run_campaigns(
        lake, segments.gold_segments_table(lake).read(), campaign_configs, run_date
    )


def land_topics(
    lake: Lake,
    servers: str,
    topics: str,
    starting_offsets: str = "latest",
    security_file: str = "",
    drain: bool = False,
) -> None:
    """Ingest Kafka topics into the landing layer. The security file is a JSON object of client settings."""
    security = json.loads(Path(security_file).read_text()) if security_file else {}
    subscription = Subscription(
        servers, parse_name_list(topics), starting_offsets, security=security
    )
    landing.consume_topics(lake, subscription, drain).awaitTermination()


def multiplex_messages(lake: Lake, drain: bool = False) -> None:
    """Stream landed CDC messages into the multiplexer."""
    multiplexer.start_multiplexer_stream(lake, drain).awaitTermination()


def route_changes(lake: Lake) -> dict[str, list[str]]:
    """Merge pending multiplexer rows into their target tables."""
    return message_targets.run_routing_job(lake).raise_failures()


def replay_dead_letters(lake: Lake) -> int:
    """Replay and merge the dead-letter messages that the current routes can process."""
    return replay.replay_dead_letters(lake)


def show_backlog(lake: Lake) -> DataFrame:
    """Report the backlog of pending changes in the multiplexer."""
    return monitoring.compute_backlog(
        message_targets.get_pending_status(lake), datetime.now(timezone.utc)
    )


def show_throughput(lake: Lake) -> DataFrame:
    """Report the changes merged per hour over the last 24 hours."""
    now = datetime.now(timezone.utc)
    return monitoring.compute_throughput(
        message_targets.get_status_since(lake, now - DAY), now
    )


def validate_transactions(lake: Lake, drain: bool = False) -> None:
    """Stream landed transactions into the silver table."""
    silver.start_silver_stream(lake, drain).awaitTermination()


def aggregate_transactions(lake: Lake, drain: bool = False) -> None:
    """Stream updates to the daily fact table and the account dimension."""
    gold.start_gold_stream(lake, drain).awaitTermination()


def reconcile_transactions(lake: Lake) -> DataFrame:
    """Reconcile the daily fact totals against the silver transactions."""
    return gold.reconcile_facts(
        lake,
        silver.silver_transactions_table(lake).read(),
        gold.daily_facts(lake).read(),
    )


def ingest_datasets(lake: Lake, folder: str, drain: bool = False) -> None:
    """Stream the files of all active datasets into the file multiplexer."""
    await_streams(ingestion.ingest_landing_folder(lake, folder, drain)).raise_failures()


def retry_files(lake: Lake, folder: str, dataset: str) -> None:
    """Reprocess a dataset's failed files."""
    ingestion.reprocess_failed(lake, folder, dataset)


def merge_dataset_streams(lake: Lake, drain: bool = False) -> None:
    """Stream every active dataset from the file multiplexer into its target table."""
    await_streams(file_targets.start_merge_streams(lake, drain)).raise_failures()


def process_datasets(lake: Lake, folder: str) -> None:
    """Load new files for all active datasets through the multiplexer into their target tables."""
    file_targets.run_file_job(lake, folder).raise_failures()


def onboard_dataset(lake: Lake, folder: str, dataset: str) -> DataFrame:
    """Load a dataset's new files into a table with inferred column types, and profile it."""
    config = datasets.find_dataset(lake, dataset)
    columns.load_typed(lake, config, ingestion.landed_files(lake, folder, config))
    return columns.profile_fields(lake, config)


def load_dataset(lake: Lake, folder: str, dataset: str) -> None:
    """Append a dataset's new files to its own bronze table for a later batch merge."""
    config = datasets.find_dataset(lake, dataset)
    file_targets.load_bronze(lake, config, ingestion.landed_files(lake, folder, config))


def log_file_drift(lake: Lake, folder: str, dataset: str, day: date) -> DataFrame:
    """Log schema drift (added, dropped or retyped columns) in a dataset's files for the given day."""
    config = datasets.find_dataset(lake, dataset)
    files = ingestion.landed_files(lake, folder, config).filter(
        utc_date("modified_ts") == day
    )
    return drift.log_drift(
        lake, ingestion.dataset_records(files, config), f"{dataset}-{day}"
    )


def archive_dataset(lake: Lake, folder: str, dataset: str, day: date) -> None:
    """Append a dataset's files for the given day to a table whose schema evolves to one string column per field."""
    config = datasets.find_dataset(lake, dataset)
    files = ingestion.landed_files(lake, folder, config).filter(
        utc_date("modified_ts") == day
    )
    drift.append_widening(lake, config, files, f"files-{day}")


def merge_datasets(lake: Lake, dataset: str = "") -> None:
    """Merge bronze tables into their target tables, for one dataset or all active datasets."""
    if dataset:
        file_targets.merge_dataset(lake, dataset)
    else:
        file_targets.merge_all_datasets(lake).raise_failures()


def land_deliveries(
    lake: Lake, source: str, folder: str, run_date: date, decrypt: str
) -> DataFrame:
    """Decrypt delivered files into a landing folder using the function specified as 'module:name'."""
    return delivery.land_deliveries(
        lake, source, folder, run_date, pkgutil.resolve_name(decrypt)
    )


def process_orders(lake: Lake, folder: str, data: str) -> None:
    """Run the order pipeline end to end, from landed files to the daily summary."""
    layers.run_order_job(lake, folder, read_table(lake.spark, data, "order_masters"))


def check_orders(lake: Lake, data: str, ingest_date: date) -> DataFrame:
    """Quarantine the bronze order lines that fail validation for the given ingest date."""
    order_lines = (
        layers.bronze_orders(lake).read().filter(f"ingest_date = DATE '{ingest_date}'")
    )
    return checks.quarantine_invalid_lines(
        lake, order_lines, read_table(lake.spark, data, "order_masters")
    )


def ingest_costs(lake: Lake, folder: str, run_date: date) -> dict[str, int]:
    """Ingest the four cost feeds for the run date."""
    return feeds.ingest_feeds(
        lake, feeds.get_standard_feeds(folder), run_date
    ).raise_failures()


def attribute_costs(lake: Lake, data: str, year: int) -> None:
    """Rebuild the attributed costs from the loaded feeds."""
    cost_centres, terms = (
        read_table(lake.spark, data, name)
        for name in ("cost_centres", "supplier_terms")
    )
    attribution.build_attribution(
        lake, feeds.read_unified_costs(lake), cost_centres, terms, year
    )


def map_costs(lake: Lake) -> int:
    """Rebuild the cost map from the attributed costs."""
    return maps.build_cost_map(lake, attribution.attributed_costs(lake).read())


def train_cost_models(lake: Lake, data: str, year: int) -> DataFrame:
    """Train the install-year and overspend models and list all training runs."""
    cost_lines = feeds.read_unified_costs(lake)
    terms = read_table(lake.spark, data, "supplier_terms")
    models.impute_install_years(lake, cost_lines, terms, year)
    models.score_overspend_risk(lake, cost_lines, terms, year)
    return models.model_runs(lake).read()


def extract_invoices(lake: Lake, folder: str, codecs: str) -> DataFrame:
    """Extract the standard fields from a folder of PDFs using the Codecs specified as 'module:name'."""
    return standard_fields.extract_folder(lake, folder, pkgutil.resolve_name(codecs))


def analyse_contracts(
    lake: Lake, folder: str, data: str, codecs: str
) -> dict[str, int]:
    """Load a folder of invoices using supplier-specific patterns and compare them with the contracts."""
    terms, asset_register = (
        read_table(lake.spark, data, name)
        for name in ("supplier_terms", "asset_register")
    )
    return variance.analyse_folder(
        lake, folder, pkgutil.resolve_name(codecs), terms, asset_register
    )
