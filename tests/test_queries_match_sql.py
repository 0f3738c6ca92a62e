"""Check every query that has a SQL equivalent against the result of running that SQL in DuckDB."""

import importlib
import inspect
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from lakewright.plans.cross_checks import find_cross_check_files, load_cross_check_sql
from lakewright.plans.messages.queries import accepted_changes
from tests.support import (
    assert_rows,
    collect_rows,
    get_physical_plan,
    run_sql,
    written_plans,
)

SCALE_FACTOR = "sf0.01"
PACKAGES = ("geo", "messages", "transactions", "files", "orders", "costs", "invoices")
MODULES = [
    importlib.import_module(f"lakewright.plans.{package}.queries")
    for package in PACKAGES
]
QUERIES_WITH_SQL = {
    name: query
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in find_cross_check_files()
}
# Maps each sorted report to (first sort column, descending). Nulls sort as the lowest value.
SORTED_BY = {
    "current_poi_list": ("poi_category", False),
    "poi_category_shares": ("poi_count", True),
    "recent_orders": ("order_ts", True),
    "current_accounts": ("account_id", False),
    "account_trail": ("eff_from", False),
    "route_status": ("topic", False),
    "failed_orders": ("amount", True),
    "revenue_by_channel": ("order_date", True),
    "costs_by_category": ("billing_year", True),
    "costs_by_age": ("age_category", False),
    "centre_budgets": ("billing_year", True),
    "top_overspenders": ("total_variance", True),
    "top_anomalies": ("z_score", True),
    "top_decile_cells": ("total_cost", True),
    "variance_summary": ("avg_variance_pct", True),
}
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"


@pytest.fixture(scope="module")
def plans(spark) -> Iterator[list[str]]:
    with written_plans() as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def running(request, spark, data_root, plans) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since each spends most of its time between small Spark jobs."""

    def run_query(name: str) -> tuple[DataFrame, list[tuple]]:
        result_df = QUERIES_WITH_SQL[name](spark, str(data_root / SCALE_FACTOR))
        return result_df, collect_rows(result_df)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(running, data_root, name):
    result_df, rows = running[name].result()
    columns, expected = run_sql(load_cross_check_sql(name), data_root / SCALE_FACTOR)
    assert result_df.columns == columns
    assert_rows(rows, expected)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(result_df))
    if name in SORTED_BY:
        sort_column, descending = SORTED_BY[name]
        column_index = columns.index(sort_column)
        sort_keys = [(row[column_index] is not None, row[column_index]) for row in rows]
        assert sort_keys == sorted(sort_keys, reverse=descending)


def test_write_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(plans):
    assert [
        match[0]
        for plan in plans
        if (match := re.search(f".*({UNSCALABLE_OPERATOR_PATTERN}).*", plan))
    ] == []


def test_time_filters_are_pushed_down_to_scans(spark, data_root, plans):
    data_dir = str(data_root / SCALE_FACTOR)
    assert "GreaterThanOrEqual(source_modified" in get_physical_plan(
        QUERIES_WITH_SQL["device_signal"](spark, data_dir)
    )
    recent_df = accepted_changes(
        spark, data_dir, wanted="msg_ts >= TIMESTAMP '2025-06-15'"
    )
    assert "GreaterThanOrEqual(msg_ts" in get_physical_plan(recent_df)


def test_point_in_polygon_join_shuffles_events_once(spark, data_root):
    plan = get_physical_plan(
        QUERIES_WITH_SQL["containing_sites"](spark, str(data_root / SCALE_FACTOR))
    )
    assert plan.count("Exchange hashpartitioning") == 1
