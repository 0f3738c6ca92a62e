"""The control table that maps each topic to its target table. Adding a topic only requires a new row."""

from collections.abc import Iterable
from dataclasses import dataclass

from lakewright.runtime.small_tables import load_settings, settings_to_df
from lakewright.storage.lake import Lake
from lakewright.storage.tables import SnapshotTable


@dataclass(frozen=True)
class Route:
    """Routing configuration for one topic.

    ``business_key_cols`` is comma-separated. ``target_columns`` is a DDL schema of the payload fields
    to store as typed columns.
    """

    topic: str
    target_table: str
    scd_type: str
    business_key_cols: str
    is_active: bool = True
    target_columns: str | None = None


ORDERS_ROUTE = Route(
    "events.orders",
    "orders",
    "SCD1",
    "order_id",
    target_columns="""customer_id string, product_id string, quantity int, amount double, status string,
        order_ts timestamp""",
)
ACCOUNTS_ROUTE = Route(
    "events.accounts",
    "dim_accounts",
    "SCD2",
    "account_id",
    target_columns="customer_id string, region string, account_type string, status string",
)
LOYALTY_ROUTE = Route(
    "events.loyalty", "loyalty", "SCD1", "customer_id", is_active=False
)
# Default routes used to seed a new lake.
STANDARD_ROUTES = (
    ORDERS_ROUTE,
    Route("events.payments", "payments", "SCD2", "payment_id"),
    ACCOUNTS_ROUTE,
    Route("events.products", "dim_products", "SCD1", "product_id"),
    Route("events.shipments", "shipments", "SCD3", "shipment_id"),
    LOYALTY_ROUTE,
)


def route_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table("control.topic_routes")


def save_routes(lake: Lake, routes: Iterable[Route] = STANDARD_ROUTES) -> None:
    """Upsert routes into the control table, keyed by topic."""
    routes_df = settings_to_df(lake.spark, routes, Route)
    route_table(lake).replace_keys(routes_df.select("topic"), routes_df)


def load_active_routes(lake: Lake) -> list[Route]:
    return load_settings(route_table(lake).read().filter("is_active"), Route)
