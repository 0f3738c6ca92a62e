"""Convert small tables between Python objects and DataFrames, such as the control tables that configure a job's plans."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, fields
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONTROL_TABLE_ROWS = 10_000

Setting = TypeVar("Setting")


def collect_settings(df: DataFrame, description: str) -> list[Row]:
    """Collect a control table to the driver. Raise rather than truncate if it exceeds ``MAX_CONTROL_TABLE_ROWS``."""
    settings = df.take(MAX_CONTROL_TABLE_ROWS + 1)
    if len(settings) > MAX_CONTROL_TABLE_ROWS:
        raise ValueError(f"There are more than {MAX_CONTROL_TABLE_ROWS} {description}")
    return settings


def load_settings(df: DataFrame, setting_cls: type[Setting]) -> list[Setting]:
    """Load a control table as dataclass instances, using field defaults for missing columns and nulls."""
    columns = [field.name for field in fields(setting_cls) if field.name in df.columns]
    return [
        setting_cls(
            **{name: value for name, value in row.asDict().items() if value is not None}
        )
        for row in collect_settings(df.select(*columns), f"{setting_cls.__name__} rows")
    ]


def parse_name_list(text: str) -> tuple[str, ...]:
    """Split a comma-separated setting into trimmed, non-empty names."""
    return tuple(name.strip() for name in text.split(",") if name.strip())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so its size is known and it needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def settings_to_df(
    spark: SparkSession, settings: Iterable[Setting], setting_cls: type[Setting]
) -> DataFrame:
    """Convert dataclass instances with string and boolean fields to a control table DataFrame."""
    schema = ", ".join(
        f"{field.name} {'boolean' if field.type is bool else 'string'}"
        for field in fields(setting_cls)
    )
    return create_literal_df(spark, map(astuple, settings), schema)
