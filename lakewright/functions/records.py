"""Typed access to semi-structured records with no fixed schema.

A record is a struct with two fields. ``text`` maps each top-level field name to its value (strings
unchanged, other types as JSON text with numeric digits preserved). ``json`` holds the raw JSON object
and is null for CSV, where every value is a string. Field names are case-sensitive. A value that cannot be
cast to the target type becomes null without affecting other fields.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.functions.money import parse_decimal
from lakewright.functions.times import iso_date, iso_timestamp

JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

_JSON_LITERAL_PATTERN = r"\A(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*)\z)"
_JSON_SAFE_PATTERN = r"\A[ !#-\[\]-~]*\z"


def make_record(text: Column, json: Column | None = None) -> Column:
    return F.struct(text.alias("text"), F.lit(json).cast("string").alias("json"))


def field_text(record: ColumnOrName, name: str | Column) -> Column:
    """Return a string field unchanged and any other type as JSON text; null if the field is missing or null."""
    return as_column(record)["text"][name]


def is_string_field(record: ColumnOrName, name: str | Column) -> Column:
    """Check whether a non-null field was a JSON string.

    Only the VARIANT type can distinguish 12 from "12", but building a VARIANT costs more than the entire
    initial parse. It is therefore used only for values that look like another type and may have been quoted.
    """
    text = field_text(record, name)
    json = as_column(record)["json"]
    occurs_quoted = json.contains(F.concat(F.lit('"'), text, F.lit('"')))
    variant = F.try_parse_json(json).cast("map<string,variant>")[name]
    # An object with duplicate keys cannot be parsed as a VARIANT.
    is_string = F.coalesce(F.schema_of_variant(variant) == "STRING", occurs_quoted)
    # Outside a conditional branch, Spark would eagerly build the VARIANT for every row once two fields share it.
    is_quoted = F.when(occurs_quoted | json.contains("\\"), is_string).otherwise(False)
    return json.isNull() | ~text.rlike(_JSON_LITERAL_PATTERN) | is_quoted


def field_json_type(record: ColumnOrName, name: str | Column) -> Column:
    """Return the JSON type of a non-null field: 'string', 'number', 'boolean', 'object' or 'array'."""
    type_by_first_char = F.expr(
        "map('t', 'boolean', 'f', 'boolean', '{', 'object', '[', 'array')"
    )
    literal_type = F.coalesce(
        type_by_first_char[F.substring(field_text(record, name), 1, 1)], F.lit("number")
    )
    return F.when(is_string_field(record, name), "string").otherwise(literal_type)


def cast_field(
    record: ColumnOrName, field: StructField, from_strings: bool = False
) -> Column:
    """Cast a field to its declared type.

    Integral types reject fractions and exponents, and dates and timestamps must be valid ISO 8601.
    With ``from_strings``, numbers and booleans are also parsed from strings, as in CSV.
    """
    target_type = field.dataType
    text = field_text(record, field.name)
    if isinstance(target_type, StringType):
        return text
    if isinstance(target_type, TimestampType):
        return iso_timestamp(text)
    if isinstance(target_type, DateType):
        return iso_date(text)

    if isinstance(target_type, IntegralType):
        literal = quoted = F.regexp_substr(text, F.lit(r"\A[+-]?\d+\z"))
    elif isinstance(target_type, FractionalType):
        literal = F.when(F.abs(text.try_cast("double")) < math.inf, text)
        quoted = parse_decimal(text)
    elif isinstance(target_type, BooleanType):
        literal = quoted = F.regexp_substr(text, F.lit(r"(?i)\A(?:true|false)\z"))
    else:
        return F.try_variant_get(
            F.try_parse_json(text), "$", target_type.simpleString()
        )
    value = F.when(~is_string_field(record, field.name), literal.try_cast(target_type))
    return value.otherwise(quoted.try_cast(target_type)) if from_strings else value


def cast_fields(
    record: ColumnOrName, schema: str, from_strings: bool = False
) -> list[Column]:
    """Return one typed, aliased column per field of a DDL schema; see ``cast_field``."""
    record = as_column(record)
    return [
        cast_field(record, field, from_strings).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]


def non_null_field_names(record: ColumnOrName) -> Column:
    """Return the sorted names of the non-null fields."""
    names = F.array_distinct(F.map_keys(as_column(record)["text"]))
    return F.sort_array(
        F.filter(names, lambda name: field_text(record, name).isNotNull())
    )


def fields_as_json(record: ColumnOrName, names: ColumnOrName) -> Column:
    """Serialize the named fields to a JSON object, preserving their original values."""

    def quote_string(text: Column) -> Column:
        escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
        return F.when(
            text.rlike(_JSON_SAFE_PATTERN), F.concat(F.lit('"'), text, F.lit('"'))
        ).otherwise(escaped)

    def serialize_field(name: Column) -> Column:
        text = field_text(record, name)
        return F.concat(
            quote_string(name),
            F.lit(":"),
            F.when(is_string_field(record, name), quote_string(text)).otherwise(text),
        )

    return F.concat(
        F.lit("{"), F.array_join(F.transform(names, serialize_field), ","), F.lit("}")
    )


def _normalize_json_number(text: Column) -> Column:
    """Return a JSON number in canonical form: no exponent if it fits a decimal, no trailing fractional zeros."""
    decimal = text.try_cast("decimal(38,18)")
    double = text.try_cast("double")
    plain = F.when(~text.rlike("[eE]"), text).when(
        decimal == double, decimal.cast("string")
    )
    trimmed = F.when(
        plain.contains("."), F.rtrim(F.rtrim(plain, F.lit("0")), F.lit("."))
    ).otherwise(plain)
    return F.when(double == 0, "0").otherwise(F.coalesce(trimmed, F.lower(text)))


def content_hash(record: ColumnOrName, ignoring: str) -> Column:
    """Return an MD5 hash of the record's canonicalized fields, excluding the field named by ``ignoring``.

    Field order, JSON whitespace, null fields and number formatting (10, 10.0, 1e1) do not affect the hash.
    """

    def canonicalize(name: Column, text: Column) -> Column:
        tagged_string = F.concat(F.lit("'"), text)
        return (
            F.when(~text.rlike(_JSON_LITERAL_PATTERN), tagged_string)
            .when(is_string_field(record, name), tagged_string)
            .when(
                text.rlike(r"\A[\[{]"),
                F.coalesce(F.to_json(F.try_parse_json(text)), text),
            )
            .when(text.rlike(r"\d[eE]|[.-]\d*0\z"), _normalize_json_number(text))
            .otherwise(text)
        )

    content = F.map_filter(
        as_column(record)["text"],
        lambda name, text: text.isNotNull() & (name != ignoring),
    )
    return F.md5(
        F.to_json(
            F.sort_array(F.map_entries(F.transform_values(content, canonicalize)))
        )
    )
