"""Schema drift handling: compare and merge schemas, conform records and rescue mismatched data."""

import hashlib
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakewright.functions.columns import matching_labels
from lakewright.functions.records import (
    field_text,
    fields_as_json,
    non_null_field_names,
    is_string_field,
    cast_field,
)
from lakewright.operators.rows import computed_once

CONFORM_MODES = ("merge", "drop", "cast")
# Maximum number of columns a single load can add to a table. Overflow fields are stored in one JSON column.
MAX_COLUMNS = 1_000


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between an incoming and a stored schema. ``retyped`` maps a column to its old and new type."""

    added: list[str]
    dropped: list[str]
    retyped: dict[str, tuple[str, str]]

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.retyped)


def compare_schemas(stored: StructType, incoming: StructType) -> SchemaDrift:
    """Compare top-level columns by case-sensitive name, ignoring order and nullability."""
    old, new = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (stored, incoming)
    )
    return SchemaDrift(
        added=[name for name in new if name not in old],
        dropped=[name for name in old if name not in new],
        retyped={
            name: (old[name], new[name])
            for name in new
            if old.get(name, new[name]) != new[name]
        },
    )


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Type changes raise, as existing files cannot be read as another type."""
    drift = compare_schemas(stored, incoming)
    if drift.retyped:
        raise TypeError(
            f"Cast these columns to their stored types first: {drift.retyped}"
        )
    return StructType([*stored, *[incoming.toNullable()[name] for name in drift.added]])


def conform_columns(df: DataFrame, target_schema: StructType, mode: str) -> DataFrame:
    """Conform a DataFrame to a schema: 'merge' keeps new columns, 'drop' removes them, 'cast' casts shared ones."""
    if mode not in CONFORM_MODES:
        raise ValueError(f"The mode must be one of {CONFORM_MODES}, not {mode!r}")
    drift = compare_schemas(target_schema, df.schema)
    if mode == "drop":
        return df.drop(*drift.added)
    if mode == "cast":
        return df.withColumns(
            {
                name: F.col(name).try_cast(target_schema[name].dataType)
                for name in drift.retyped
            }
        )
    return df


def with_typed_fields(
    records: DataFrame, schema: str, from_strings: bool = False
) -> DataFrame:
    """Extract one typed column from ``record`` for each field of a DDL schema; see ``cast_field``."""
    fields = StructType.fromDDL(schema)
    record = F.col("record")
    typed_struct = F.struct(
        *[cast_field(record, field, from_strings).alias(field.name) for field in fields]
    )
    return (
        computed_once(records, "_typed", typed_struct)
        .select("*", "_typed.*")
        .drop("_typed")
    )


def conform_records(records: DataFrame, target_schema: str) -> DataFrame:
    """Replace ``record`` with the columns of a DDL schema. Extra fields are dropped and failed casts become null."""
    return with_typed_fields(records, target_schema, from_strings=True).drop("record")


def with_rescued_data(
    records: DataFrame, fields: Mapping[str, Column], ignored: Collection[str] = ()
) -> DataFrame:
    """Add the typed columns in ``fields`` and rescue any ``record`` values they do not capture.

    Also adds rescued_fields, the sorted names of unknown and type-mismatched fields, and rescued_data,
    those fields as a JSON object, or null if there are none.
    """

    def filter_non_null(field_names: Column) -> Column:
        return F.filter(
            field_names, lambda name: field_text("record", name).isNotNull()
        )

    known_fields = matching_labels(dict.fromkeys([*fields, *ignored], F.lit(True)))
    unknown_fields = filter_non_null(
        F.array_except(F.map_keys("record.text"), known_fields)
    )
    # Sharing a projection with a lambda makes Spark's codegen split the fields into several small methods.
    # Otherwise it would generate a single method too large for the JVM to JIT-compile.
    projected = records.withColumns(
        {"_typed": F.struct(*fields.values()), "_unknown": unknown_fields}
    )
    typed = computed_once(projected, "_typed", F.col("_typed"))
    columns = typed.schema["_typed"].dataType.names
    null_checks = {
        field: F.col("_typed")[name].isNull()
        for field, name in zip(fields, columns)
        if field not in ignored
    }
    rescued_fields = F.coalesce(
        F.sort_array(
            F.concat("_unknown", filter_non_null(matching_labels(null_checks)))
        ),
        F.array(),
    )
    rescued_data = F.when(
        F.size("rescued_fields") > 0, fields_as_json("record", "rescued_fields")
    )
    rescued = computed_once(typed, "rescued_fields", rescued_fields)
    return rescued.select(
        *records.columns,
        "_typed.*",
        "rescued_fields",
        rescued_data.alias("rescued_data"),
    )


def rescue_records(records: DataFrame, schema: str) -> DataFrame:
    """Replace ``record`` with the columns of a DDL schema, rescuing mismatched values instead of coercing them.

    Adds is_corrupt and the columns from ``with_rescued_data``. For corrupt records, rescued_data is the raw line.
    """

    def extract_strict(field: StructField) -> Column:
        value = cast_field("record", field)
        expects_string = isinstance(field.dataType, StringType)
        return (
            F.when(is_string_field("record", field.name), value)
            if expects_string
            else value
        ).alias(field.name)

    rescued = with_rescued_data(
        records,
        {field.name: extract_strict(field) for field in StructType.fromDDL(schema)},
    )
    rescued_data = F.expr("IF(record IS NULL, raw_line, rescued_data)")
    return rescued.withColumns(
        {"is_corrupt": F.isnull("record"), "rescued_data": rescued_data}
    ).drop("record")


def field_to_column_name(field: str, reserved_names: Collection[str] = ()) -> str:
    """Return the column name for a record field, leaving unreserved lowercase identifiers unchanged.

    Other names are sanitized and suffixed with a hash of the original to avoid collisions, because Spark
    treats 'Email' and 'email' as the same column.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]*", field) and field not in reserved_names:
        return field
    sanitized = re.sub(r"[^a-z0-9]+", "_", field.lower()).strip("_") or "field"
    return f"{sanitized}_{hashlib.md5(field.encode()).hexdigest()[:6]}"


def most_frequent_names(names: DataFrame) -> list[str]:
    """Return the ``MAX_COLUMNS`` most frequent values of a single-column DataFrame, sorted by name."""
    name_counts = names.toDF("name").dropna().groupBy("name").count()
    return sorted(
        row[0] for row in name_counts.orderBy(F.desc("count"), "name").take(MAX_COLUMNS)
    )


def get_field_names(records: DataFrame) -> list[str]:
    """Return the names of non-null top-level fields, limited by ``most_frequent_names``."""
    return most_frequent_names(
        records.select(F.explode(non_null_field_names("record")))
    )


def flatten_record(
    records: DataFrame,
    fields: Collection[str],
    reserved_names: Collection[str] = (),
    known: Collection[str] = (),
) -> DataFrame:
    """Flatten ``record`` into one string column per field; see ``field_to_column_name``.

    If the field count reaches ``MAX_COLUMNS``, overflow fields are stored as JSON in other_fields.
    The ``known`` fields are excluded from it because they already have columns.
    """
    used_names = {*records.columns, *reserved_names, "other_fields"}
    columns = [
        field_text("record", field).alias(field_to_column_name(field, used_names))
        for field in fields
    ]
    if len(fields) >= MAX_COLUMNS:
        overflow_fields = F.array_except(
            non_null_field_names("record"), F.lit([*fields, *known])
        )
        columns.append(fields_as_json("record", overflow_fields).alias("other_fields"))
    return records.select("*", *columns).drop("record")
