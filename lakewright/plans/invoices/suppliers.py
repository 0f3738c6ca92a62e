"""Extraction driven by each supplier's settings: which files are theirs, and a pattern for each field.

The settings become literal patterns in the plan. Each is then compiled once per task, whereas a
joined pattern column would be compiled again for nearly every row, and documents are never shuffled.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakewright.functions.money import parse_decimal
from lakewright.functions.text import strip_whitespace
from lakewright.functions.times import us_date, us_month
from lakewright.operators.joins import anti_join_existing
from lakewright.operators.rows import computed_once
from lakewright.operators.schemas import field_to_column_name
from lakewright.plans.invoices.documents import concat_pages
from lakewright.runtime.small_tables import collect_settings
from lakewright.storage.evolving import append_evolving
from lakewright.storage.lake import Lake
from lakewright.storage.tables import BATCH, AppendTable

log = logging.getLogger(__name__)

COMMON_FIELDS = (
    "invoice_number",
    "invoice_date",
    "billing_period",
    "total_amount",
    "meter_id",
    "purchase_order",
)

# Ignore ASCII case, and let only a line feed end a line, as in most other regular expression dialects.
_REGEX_FLAGS = "(?id)"
_METADATA_COLUMNS = ("file_path", "supplier_id", "invoice_type", "load_ts", BATCH)
_FIELD_PARSERS = {
    "invoice_date": us_date,
    "billing_period": us_month,
    "total_amount": lambda text: parse_decimal(F.translate(text, ",$", "")),
}


@dataclass(frozen=True)
class SupplierConfig:
    """An active supplier's usable settings, and what is wrong with the rest.

    ``field_patterns`` is None if they cannot be read at all; such a supplier's files give no invoices.
    """

    supplier_id: str
    invoice_type: str
    filename_pattern: str | None
    field_patterns: dict[str, str] | None
    faults: list[str]


@dataclass(frozen=True)
class ExtractionReport:
    extracted: int
    unmatched_files: int
    unreadable_files: int
    faulty_settings: dict[str, list[str]]


def _parse_json_object(text: str | None) -> dict | None:
    try:
        value = {} if text is None else json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def load_active_suppliers(terms: DataFrame) -> list[SupplierConfig]:
    """The checked settings of the active suppliers, by id. A bad pattern is left out and never fails a job."""
    compile_pattern = getattr(
        terms.sparkSession._jvm, "java.util.regex.Pattern"
    ).compile

    @cache
    def group_count(pattern: str | None) -> int | None:
        """As judged by the engine that will run the pattern; None if it is empty or invalid."""
        try:
            return (
                compile_pattern(pattern).matcher("").groupCount() if pattern else None
            )
        except IllegalArgumentException:
            return None

    def checked(row: Row) -> SupplierConfig:
        claims_files = group_count(row.filename_pattern) is not None
        faults = [] if claims_files else ["filename_pattern is missing or invalid"]
        given, usable = _parse_json_object(row.field_patterns_json), None
        if given is None:
            faults.append("field_patterns_json is not a JSON object")
        else:
            usable = {
                field: text
                for field, text in given.items()
                if isinstance(text, str) and group_count(text)
            }
            faults += [
                f"the pattern for {field} is invalid"
                for field in given
                if field not in usable
            ]
        return SupplierConfig(
            row.supplier_id,
            row.invoice_type,
            row.filename_pattern if claims_files else None,
            usable,
            faults,
        )

    active = collect_settings(
        terms.filter("is_active").fillna({"invoice_type": "UNKNOWN"}),
        "active suppliers",
    )
    return sorted(map(checked, active), key=lambda supplier: supplier.supplier_id)


def route_documents(
    documents: DataFrame, suppliers: Sequence[SupplierConfig]
) -> DataFrame:
    """Add file_name, match_count (the suppliers whose pattern it contains) and the lowest such supplier_id."""
    name = F.col("file_name")
    claims = [
        F.when(
            F.rlike(name, F.lit(_REGEX_FLAGS + supplier.filename_pattern)),
            supplier.supplier_id,
        )
        for supplier in suppliers
        if supplier.filename_pattern
    ]
    return (
        documents.withColumn("file_name", F.substring_index("file_path", "/", -1))
        .transform(
            computed_once,
            "claims",
            F.array_compact(F.array(*claims).cast("array<string>")),
        )
        .withColumns(
            {
                "supplier_id": F.array_min("claims"),
                "match_count": F.size("claims").cast("long"),
            }
        )
        .drop("claims")
    )


def _build_supplier_case(
    settings: dict[str, str], value_for: Callable[[str], Column]
) -> Column:
    """``value_for(setting)`` for the setting of each row's supplier, built once per distinct setting."""
    sharing: dict[str, list[str]] = {}
    for supplier_id, setting in settings.items():
        sharing.setdefault(setting, []).append(supplier_id)
    cases = [
        F.when(F.col("supplier_id").isin(ids), value_for(setting))
        for setting, ids in sharing.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("string"))


def extract_invoices(
    routed: DataFrame, suppliers: Sequence[SupplierConfig]
) -> DataFrame:
    """One typed invoice per readable, claimed document, with a column for every field that any supplier has."""
    patterns = {
        each.supplier_id: each.field_patterns
        for each in suppliers
        if each.field_patterns is not None
    }

    def first_group(pattern: str) -> Column:
        return F.get(F.regexp_extract_all("_text", F.lit(_REGEX_FLAGS + pattern), 1), 0)

    more_fields = sorted(
        {field for fields in patterns.values() for field in fields}.difference(
            COMMON_FIELDS
        )
    )
    invoices = routed.filter(
        F.col("supplier_id").isin(list(patterns)) & F.isnotnull("page_texts")
    ).select(
        "file_path",
        "supplier_id",
        _build_supplier_case(
            {each.supplier_id: each.invoice_type for each in suppliers}, F.lit
        ).alias("invoice_type"),
        concat_pages("page_texts").alias("_text"),
    )
    for field in (*COMMON_FIELDS, *more_fields):
        of_field = {
            supplier_id: fields[field]
            for supplier_id, fields in patterns.items()
            if field in fields
        }
        found = strip_whitespace(_build_supplier_case(of_field, first_group))
        invoices = computed_once(
            invoices, field_to_column_name(field, _METADATA_COLUMNS), found
        )
    return invoices.withColumns(
        {field: read(field) for field, read in _FIELD_PARSERS.items()}
    ).drop("_text")


def invoice_table(lake: Lake) -> AppendTable:
    return lake.append_table("silver.invoices")


def load_invoices(
    lake: Lake, documents: DataFrame, terms: DataFrame
) -> ExtractionReport:
    """Append the invoices of documents that the table does not hold yet, widening it for new fields."""
    table = invoice_table(lake)
    suppliers = load_active_suppliers(terms)
    if table.exists():
        documents = anti_join_existing(documents, table.read().select("file_path"))
    routed = route_documents(documents, suppliers)
    invoices = extract_invoices(routed, suppliers).withColumn(
        "load_ts", F.current_timestamp()
    )
    extracted = table.read([append_evolving(lake, table, invoices)]).count()
    unmatched, unreadable = routed.selectExpr(
        "count_if(supplier_id IS NULL)", "count_if(page_texts IS NULL)"
    ).first()
    faults = {
        supplier.supplier_id: supplier.faults
        for supplier in suppliers
        if supplier.faults
    }
    report = ExtractionReport(extracted, unmatched, unreadable, faults)
    log.log(
        logging.WARNING if unmatched or unreadable or faults else logging.INFO,
        "Invoice extraction: %s",
        report,
    )
    return report
