"""Enforce declared table schemas, NOT NULL constraints and column defaults, none of which Parquet enforces."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.columns import matching_labels
from lakewright.operators.schemas import conform_columns
from lakewright.storage.tables import AppendTable


@dataclass(frozen=True)
class TableSchema:
    """A DDL schema, its non-nullable columns, and default values for columns missing from the input."""

    columns: str
    required: Sequence[str] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    def check(self, df: DataFrame) -> DataFrame:
        """Conform rows to the declared schema and add the validation columns missing_columns and accepted.

        Defaults are applied only to accepted rows.
        """
        schema = StructType.fromDDL(self.columns)
        omitted_columns = [name for name in schema.names if name not in df.columns]
        filled_df = df.withColumns(
            {name: F.lit(self.defaults.get(name)) for name in omitted_columns}
        )
        typed_df = conform_columns(filled_df.select(*schema.names), schema, "cast")
        return (
            typed_df.withColumn(
                "missing_columns",
                matching_labels({name: F.isnull(name) for name in self.required}),
            )
            .withColumn("accepted", F.size("missing_columns") == 0)
            .withColumns(
                {
                    name: F.when(F.col("accepted"), F.col(name))
                    for name in omitted_columns
                }
            )
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass validation, conformed to the declared schema."""
        return self.check(df).filter("accepted").drop("missing_columns", "accepted")

    def load(
        self, table: AppendTable, df: DataFrame, batch_name: str | None = None
    ) -> DataFrame:
        """Create the table if needed, append the accepted rows and return validation results for all rows."""
        table.append(self.accepted(df), batch_name)
        return self.check(df)
