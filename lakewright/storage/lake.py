"""The data lake root directory, where jobs store their tables, streaming checkpoints and models."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import SparkSession

from lakewright.runtime.filesystem import Folder
from lakewright.runtime.scratch import scratch_path
from lakewright.storage.tables import AppendTable, SnapshotTable, open_table


def to_sql_name(name: str, prefix: str = "") -> str:
    """What SQL calls a table or view: 'silver.orders' is ``<prefix>silver_orders``."""
    return prefix + re.sub(r"\W", "_", name, flags=re.ASCII)


@dataclass(frozen=True)
class Lake:
    """A session and a root folder. The table 'silver.orders' lives in ``<root>/silver/orders``."""

    spark: SparkSession
    root: str
    _sql_prefixes: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared checkpoint directory, for running a job with no prior state."""
        return cls(spark, scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name.replace('.', '/')}"

    def append_table(self, name: str, *partition_by: str) -> AppendTable:
        return AppendTable(
            self.spark, self.path(name), partition_by, partial(self._register, name)
        )

    def snapshot_table(
        self, name: str, *partition_by: str, keys: Sequence[str] = ()
    ) -> SnapshotTable:
        return SnapshotTable(
            self.spark,
            self.path(name),
            partition_by,
            partial(self._register, name),
            keys,
        )

    def register_tables(self, prefix: str = "") -> None:
        """Register every table as a temporary view named by ``to_sql_name``. No metastore is required.

        Subsequent writes through this object refresh the views and register any new tables. Call this
        again to pick up writes from other applications.
        """
        self._sql_prefixes.add(prefix)
        for table_dir in Folder(self.spark, self.root).find("*/*"):
            self._register(table_dir.replace("/", "."))

    def _register(self, name: str) -> None:
        if self._sql_prefixes and (table := open_table(self.spark, self.path(name))):
            for prefix in self._sql_prefixes:
                table.read().createOrReplaceTempView(to_sql_name(name, prefix))
