"""Shared helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def concat_matching_labels(
    conditions: Mapping[str, Column], separator: str = "|"
) -> Column:
    """Concatenate the labels whose condition is true, in the given order. Return '' if none match."""
    return F.concat_ws(
        separator,
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return a non-null array of the labels whose condition is true, in the given order."""
    candidates = [
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    ]
    return F.array_remove(F.array(*candidates).cast("array<string>"), "")
