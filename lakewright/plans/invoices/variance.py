"""Variance analysis of invoice totals against the contract cost of the billed assets."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.money import (
    exact_difference,
    exact_product,
    exact_sum,
    finite,
)
from lakewright.operators.joins import join_dimension
from lakewright.plans.invoices.documents import Codecs, read_new_documents
from lakewright.plans.invoices.suppliers import invoice_table, load_invoices
from lakewright.storage.lake import Lake
from lakewright.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

# Maximum variance, as a fraction of the contract cost, that requires no action.
VARIANCE_TOLERANCE = 0.05

_CONTRACT_KEYS = ("supplier_id", "billing_period")
_RECALCULATE_COUNT_EXPR = (
    "count_if(contract_action = 'RECALCULATE') AS recalculate_count"
)


def _with_variance_and_action(
    df: DataFrame, actual_col: str, theoretical_col: str
) -> DataFrame:
    """Add cost_variance, variance_pct (a fraction) and contract_action.

    The tolerance check compares amounts rather than their ratio, so exactly 5% is within tolerance.
    """
    variance_ratio = F.col("variance_pct")
    within_tolerance = F.abs("cost_variance") <= F.abs(
        exact_product(theoretical_col, F.lit(VARIANCE_TOLERANCE))
    )
    action = (
        F.when(within_tolerance, "WITHIN_TOLERANCE")
        .when(variance_ratio > 0, "RECALCULATE")
        .otherwise("UNDERBILLED")
    )
    return (
        df.withColumn("cost_variance", exact_difference(actual_col, theoretical_col))
        .withColumn("variance_pct", F.try_divide("cost_variance", theoretical_col))
        .withColumn("contract_action", F.when(variance_ratio.isNotNull(), action))
    )


def asset_variances(invoices: DataFrame, register: DataFrame) -> DataFrame:
    """Compare each invoice's full total with the contract cost of each asset for its supplier and billing period."""
    invoice_totals = invoices.select(
        "file_path",
        *_CONTRACT_KEYS,
        "invoice_number",
        "invoice_type",
        finite("total_amount").alias("actual_invoiced_cost"),
    )
    assets = register.withColumn("theoretical_cost", finite("theoretical_monthly_cost"))
    invoice_assets = join_dimension(
        invoice_totals, assets, _CONTRACT_KEYS, ["file_path"], how="inner"
    ).select(
        "file_path",
        "asset_id",
        *_CONTRACT_KEYS,
        "invoice_number",
        "invoice_type",
        "asset_type",
        "region",
        "theoretical_cost",
        "actual_invoiced_cost",
    )
    return _with_variance_and_action(
        invoice_assets, "actual_invoiced_cost", "theoretical_cost"
    )


def invoice_variances(invoices: DataFrame, register: DataFrame) -> DataFrame:
    """Compare each invoice with its supplier's total contract cost for the period, keeping unmatched invoices."""
    contracts = register.groupBy(*_CONTRACT_KEYS).agg(
        F.count("*").alias("asset_count"),
        exact_sum(finite("theoretical_monthly_cost")).alias("theoretical_total"),
    )
    joined = join_dimension(
        invoices.select("file_path", *_CONTRACT_KEYS, "total_amount"),
        contracts,
        _CONTRACT_KEYS,
        ["file_path"],
    )
    return _with_variance_and_action(
        joined.fillna({"asset_count": 0}), "total_amount", "theoretical_total"
    ).drop("cost_variance")


def variance_summary(variances: DataFrame) -> DataFrame:
    """Aggregate asset variances by supplier, invoice type and billing period, largest mean variance first."""
    # Round to nine decimal places first so floating-point error does not affect how exact ties are rounded.
    mean_percent = F.round(F.round(F.avg("variance_pct") * 100, 9), 2)
    return (
        variances.groupBy("supplier_id", "invoice_type", "billing_period")
        .agg(
            F.count("*").alias("contract_lines"),
            exact_sum("theoretical_cost").alias("total_theoretical"),
            exact_sum("actual_invoiced_cost").alias("total_actual"),
            mean_percent.alias("avg_variance_pct"),
            F.expr(_RECALCULATE_COUNT_EXPR),
        )
        .orderBy(F.desc_nulls_last("avg_variance_pct"))
    )


def analysis_table(lake: Lake) -> SnapshotTable:
    return lake.snapshot_table(
        "gold.contract_analysis", "contract_action", "billing_period"
    )


def analyse_documents(
    lake: Lake, documents: DataFrame, terms: DataFrame, register: DataFrame
) -> dict[str, int]:
    """Load new invoices, fully refresh the analysis table, and return its total and RECALCULATE row counts."""
    load_invoices(lake, documents, terms)
    table = analysis_table(lake)
    table.overwrite(asset_variances(invoice_table(lake).read(), register))
    counts = (
        table.read()
        .selectExpr("count(*) AS total_count", _RECALCULATE_COUNT_EXPR)
        .first()
    )
    log.info(
        "%d of %d contract lines need recalculation",
        counts.recalculate_count,
        counts.total_count,
    )
    return counts.asDict()


def analyse_folder(
    lake: Lake, folder: str, codecs: Codecs, terms: DataFrame, register: DataFrame
) -> dict[str, int]:
    """Run ``analyse_documents`` on all new files under ``folder``, using embedded text only (no OCR)."""
    documents = read_new_documents(
        folder, Codecs(codecs.read_text), invoice_table(lake), name_glob="*"
    )
    return analyse_documents(lake, documents, terms, register)
