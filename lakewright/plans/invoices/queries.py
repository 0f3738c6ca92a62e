"""Invoice jobs and reports over a directory of source tables. Each job runs in a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.invoices import standard_fields, suppliers, variance
from lakewright.plans.invoices.documents import concat_pages
from lakewright.sources.tables import read_table
from lakewright.storage.lake import Lake


def _read_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_files")


def _read_supplier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supplier_terms")


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_register")


def _get_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    active_suppliers = suppliers.load_active_suppliers(
        _read_supplier_terms(spark, data_dir)
    )
    return suppliers.extract_invoices(
        suppliers.route_documents(
            _read_invoice_files(spark, data_dir), active_suppliers
        ),
        active_suppliers,
    )


def parsed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight standard fields from the embedded text of every readable document."""
    readable = (
        _read_invoice_files(spark, data_dir)
        .filter("page_texts IS NOT NULL")
        .withColumn("text", concat_pages("page_texts"))
    )
    return readable.select(
        "file_path", *standard_fields.extract_standard_fields("text")
    )


def extracted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the standard fields from every PDF, digital or scanned, and return successes and failures."""
    return standard_fields.extract_batch(
        Lake.scratch(spark), _read_invoice_files(spark, data_dir)
    )


def document_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assigned supplier and the number of suppliers that match its file name."""
    routed = suppliers.route_documents(
        _read_invoice_files(spark, data_dir),
        suppliers.load_active_suppliers(_read_supplier_terms(spark, data_dir)),
    )
    return routed.select("file_path", "file_name", "supplier_id", "match_count")


def supplier_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoice table using each supplier's field patterns and return the common columns."""
    lake = Lake.scratch(spark)
    suppliers.load_invoices(
        lake,
        _read_invoice_files(spark, data_dir),
        _read_supplier_terms(spark, data_dir),
    )
    invoices = suppliers.invoice_table(lake).read()
    return invoices.select(
        "file_path", "supplier_id", "invoice_type", *suppliers.COMMON_FIELDS
    )


def asset_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the contract analysis end to end and return the variance for each invoice and asset pair."""
    lake = Lake.scratch(spark)
    variance.analyse_documents(
        lake,
        _read_invoice_files(spark, data_dir),
        _read_supplier_terms(spark, data_dir),
        _register(spark, data_dir),
    )
    return variance.analysis_table(lake).read()


def variance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise contract variance by supplier, invoice type and billing period."""
    return variance.variance_summary(
        variance.asset_variances(
            _get_invoices(spark, data_dir), _register(spark, data_dir)
        )
    )


def invoice_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each invoice with the total contract cost of its supplier's assets for the billing period."""
    return variance.invoice_variances(
        _get_invoices(spark, data_dir), _register(spark, data_dir)
    )
