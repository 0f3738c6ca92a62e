"""Regex patterns and a batch extraction job for the eight fields that most invoices label consistently."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName
from lakewright.functions.times import utc_date
from lakewright.operators.rows import computed_once
from lakewright.plans.invoices.documents import (
    Codecs,
    is_scan,
    read_new_documents,
    concat_pages,
)
from lakewright.runtime.concurrency import run_together
from lakewright.runtime.scratch import materialize
from lakewright.storage.lake import Lake
from lakewright.storage.tables import AppendTable, SnapshotTable

_CODE_PATTERN = "([a-z0-9-]+)"
_DATE_PATTERN = "([0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{2,4})"
_NAME_PATTERN = r"([a-z &,.]++)(?![^\r\n])"
_AMOUNT_PATTERN = r"\$?([0-9,]+(?:\.[0-9]+)?)"

# Label and value patterns for each field. A space in a label matches zero or more spaces or tabs.
STANDARD_FIELDS = {
    "invoice_number": (r"Invoice (?:No\.?|Number|#)", _CODE_PATTERN),
    "invoice_date": ("Invoice Date", _DATE_PATTERN),
    "due_date": ("Due Date", _DATE_PATTERN),
    "supplier_name": ("(?:From|Vendor)", _NAME_PATTERN),
    "account_number": (r"Account (?:No\.?|Number|#)", _CODE_PATTERN),
    "subtotal": ("Sub Total", _AMOUNT_PATTERN),
    "gst_amount": ("GST", _AMOUNT_PATTERN),
    "total_amount": ("Total (?:Amount|Due|Payable)", _AMOUNT_PATTERN),
}


def extract_standard_fields(text: ColumnOrName) -> list[Column]:
    """Extract each field's first match, or null. Label and value must be on one line; amounts are cast to double."""
    columns = []
    for name, (label, value_pattern) in STANDARD_FIELDS.items():
        prefix_pattern = f"{label} (?:[:-] )?".replace(" ", r"[ \t]*")
        raw_value = F.nullif(
            F.regexp_extract(text, f"(?i){prefix_pattern}{value_pattern}", 1), F.lit("")
        )
        value = (
            F.replace(raw_value, F.lit(",")).try_cast("double")
            if value_pattern == _AMOUNT_PATTERN
            else F.trim(raw_value)
        )
        columns.append(value.alias(name))
    return columns


def extract_documents(documents: DataFrame) -> DataFrame:
    """Return one row per PDF: SUCCESS with the extraction method, page count and fields, or FAILED with the error."""
    pdfs = computed_once(
        documents.filter(F.lower("file_path").endswith(".pdf")), "is_scan", is_scan()
    )
    with_pages = pdfs.withColumn("pages", F.expr("IF(is_scan, scan_texts, page_texts)"))
    error_expr = """CASE WHEN page_texts IS NULL THEN 'The document could not be opened'
        WHEN pages IS NULL THEN 'The scan could not be recognised' END"""
    if "read_error" in documents.columns:
        error_expr += " || coalesce(': ' || read_error, '')"
    return with_pages.withColumn("text", concat_pages("pages")).select(
        "file_path",
        F.expr("IF(pages IS NULL, 'FAILED', 'SUCCESS') AS status"),
        F.expr(
            "IF(pages IS NULL, NULL, IF(is_scan, 'OCR', 'TEXT')) AS extraction_method"
        ),
        F.array_size("pages").alias("page_count"),
        *extract_standard_fields("text"),
        F.expr(error_expr).alias("error"),
    )


def extracted_invoices(lake: Lake) -> AppendTable:
    return lake.append_table("bronze.extracted_invoices", "ingest_date")


def failed_invoices_table(lake: Lake) -> SnapshotTable:
    """Return the quarantine table, which has one row per document whose latest extraction failed."""
    return lake.snapshot_table("quarantine.invoices", keys=["file_path"])


def extract_batch(
    lake: Lake, documents: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Extract documents in one pass, append successes to bronze, update the quarantine table and return all results."""
    results = materialize(extract_documents(documents))
    now = F.current_timestamp()
    timestamped = results.withColumns(
        {"extracted_at": now, "ingest_date": utc_date(now)}
    )
    has_failed = F.col("status") == "FAILED"
    run_together(
        lake.spark,
        failed=partial(
            failed_invoices_table(lake).replace_keys,
            results.select("file_path"),
            timestamped.filter(has_failed),
        ),
        extracted=partial(
            extracted_invoices(lake).append, timestamped.filter(~has_failed), batch_id
        ),
    )
    return results


def extract_folder(lake: Lake, folder: str, codecs: Codecs) -> DataFrame:
    """Run ``extract_batch`` on the PDFs under ``folder`` that have not been extracted yet."""
    return extract_batch(
        lake, read_new_documents(folder, codecs, extracted_invoices(lake))
    )
