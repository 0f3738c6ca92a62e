"""Helpers for building test data, injecting failures and comparing results."""

import math
import os
import pkgutil
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.runtime.small_tables import create_literal_df
from lakewright.sources.tables import SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(schema: str, *rows: Sequence) -> DataFrame:
    return create_literal_df(SparkSession.active(), rows, schema)


def _make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def source(table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with a source table's schema. Columns omitted from a row are null."""
    return SparkSession.active().createDataFrame(
        _make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_source_file(data_dir: Path, table_name: str, *rows: dict) -> None:
    """Append rows to a source table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_file(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def set_age(path: Path, days: int) -> None:
    os.utime(path, (path.stat().st_mtime - days * 86_400,) * 2)


@contextmanager
def fails_once(target: str) -> Iterator[None]:
    """Patch ``target`` to raise, simulating a job crash, and assert that the block calls it and fails."""
    with patch(
        target, side_effect=InterruptedError("stopped for the test")
    ) as mock_target, pytest.raises(Exception):
        yield
    assert mock_target.called


@contextmanager
def fails_after(target: str) -> Iterator[None]:
    """Like ``fails_once``, but simulate the crash after ``target`` has completed."""
    original_func = pkgutil.resolve_name(target)

    def call_then_raise(*args: object) -> None:
        original_func(*args)
        raise InterruptedError("stopped for the test")

    with patch(target, call_then_raise), pytest.raises(Exception) as exc_info:
        yield
    assert "stopped for the test" in str(exc_info.value) or "Failed: " in str(
        exc_info.value
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change which rows are compared."""
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order and normalizing timestamps to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*[column.to_pylist() for column in table.columns])
    ]


def values(df: DataFrame, column: str | None = None) -> list:
    """Collect one column (the first by default) as a list, preserving row order."""
    return [row[0] for row in collect_rows(df if column is None else df.select(column))]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(changed: Mapping[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    for key, value in changed.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            conf.unset(key)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet, by any thread, while the block runs."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_and_write), settings(
        {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield plans


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(rows)
                if isinstance(rows, DataFrame)
                else (tuple(map(_normalize_value, row)) for row in rows)
            ),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the source tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert actual_df.columns == expected_columns
    assert_rows(actual_df, expected_rows)
