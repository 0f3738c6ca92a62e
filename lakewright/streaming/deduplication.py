"""Exact deduplication of redelivered rows, however late they arrive, without unbounded streaming state.

An index next to the table has one directory per day, listing the batches that contain that day. Each
micro-batch reads only the batches for its own days, so its cost does not grow with the age of the stream.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from lakewright.operators.joins import anti_join_existing
from lakewright.runtime.filesystem import Folder
from lakewright.storage.tables import (
    AppendTable,
    collect_distinct_values,
    null_safe_isin,
)


def _get_day_index(table: AppendTable) -> Folder:
    return Folder(table.spark, f"{table.path}_days")


def _list_batches_for_days(
    table: AppendTable, days: Collection[date | None]
) -> list[str]:
    entries = (
        _get_day_index(table).find(f"{{{','.join(map(str, days))}}}/*") if days else []
    )
    return sorted(
        filter(table.has_batch, {entry.partition("/")[2] for entry in entries})
    )


def read_days(
    table: AppendTable, day_col: str, days: Collection[date | None]
) -> DataFrame:
    """Read the rows that ``append_new_rows`` has written for the given days."""
    return table.read(_list_batches_for_days(table, days)).filter(
        null_safe_isin(day_col, days)
    )


def append_new_rows(
    table: AppendTable,
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    batch_name: str,
) -> DataFrame:
    """Append the rows whose keys are not yet in the table, and return the committed batch.

    ``df`` must already be deduplicated. ``day_col`` is a partition column that must have the same value
    in a duplicate as in the original row.
    """
    days = collect_distinct_values(df, day_col)
    index = _get_day_index(table)
    if existing_batches := _list_batches_for_days(table, days):
        df = anti_join_existing(
            df,
            table.read(existing_batches)
            .filter(null_safe_isin(day_col, days))
            .select(*keys),
        )
    for day in days:
        index.make(f"{day}/{batch_name}")
    return table.read([table.append(df, batch_name)])
