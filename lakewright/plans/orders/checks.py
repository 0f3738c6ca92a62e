"""Data quality checks on raw order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.quality import Rule, broken_rules
from lakewright.plans.orders.layers import select_master_data
from lakewright.storage.lake import Lake
from lakewright.storage.tables import AppendTable

ORDER_RULES = (
    Rule("order_id_required", "required", "order_id"),
    Rule("order_id_pattern", "pattern", "order_id", pattern="SO[0-9]{10}"),
    Rule("amount_range", "range", "amount", minimum=0, maximum=1_000_000),
    Rule("customer_exists", "reference", "customer_id", reference="customer"),
    Rule("product_exists", "reference", "product_id", reference="product"),
    Rule("order_id_duplicate", "unique", "order_id", within="source_file"),
)


def order_quarantine_table(lake: Lake) -> AppendTable:
    return lake.append_table("quarantine.order_lines")


def quarantine_invalid_lines(
    lake: Lake,
    lines: DataFrame,
    master_data: DataFrame,
    rules: Sequence[Rule] = ORDER_RULES,
) -> DataFrame:
    """Append bronze lines that fail validation to the quarantine table and return them with ``broken_rules``."""
    references = {
        entity: select_master_data(master_data, entity).select(f"{entity}_id")
        for entity in ("customer", "product")
    }
    invalid_lines = broken_rules(
        lines, rules, ["source_file", "line_no"], references
    ).filter("size(broken_rules) > 0")
    table = order_quarantine_table(lake)
    return table.read(
        [table.append(invalid_lines.withColumn("quarantine_ts", F.current_timestamp()))]
    )
