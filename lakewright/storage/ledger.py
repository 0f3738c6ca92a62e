"""Track which files have been ingested into a table and which of its batches each consumer has processed."""

from collections.abc import Collection, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.joins import anti_join_existing, semi_join
from lakewright.runtime.scratch import materialize
from lakewright.runtime.small_tables import create_literal_df
from lakewright.storage.tables import BATCH, AppendTable

_ENTRY_SCHEMA = "consumer string, batch string"


class Ledger:
    """A processing log with one entry per consumer and processed batch of a source table.

    Tracking whole batches keeps the cost independent of row count, never rewrites the source, and
    lets the next run read only the pending batch directories.
    """

    def __init__(self, source: AppendTable):
        self._source = source
        self._entries = AppendTable(source.spark, f"{source.path}_ledger")

    def entries(self) -> DataFrame:
        """Return the ledger entries, with columns consumer, batch and processed_ts."""
        if self._entries.exists():
            return self._entries.read()
        return create_literal_df(
            self._source.spark, [], f"{_ENTRY_SCHEMA}, processed_ts timestamp"
        )

    def pending(self, consumers: Collection[str]) -> dict[str, list[str]]:
        """Return the unprocessed batches for each consumer, omitting consumers that have none."""
        batches = self._source.batches()
        if not (batches and self._entries.exists()):
            return {consumer: batches for consumer in sorted(consumers) if batches}
        consumer_col = F.explode(F.lit(list(consumers)).cast("array<string>")).alias(
            "consumer"
        )
        pairs_df = create_literal_df(
            self._source.spark, zip(batches), "batch string"
        ).select(consumer_col, "batch")
        pending_pairs = pairs_df.join(
            self.entries(), ["consumer", "batch"], "left_anti"
        ).collect()
        pending_by_consumer: dict[str, list[str]] = {}
        for consumer, batch in sorted(pending_pairs):
            pending_by_consumer.setdefault(consumer, []).append(batch)
        return pending_by_consumer

    def mark(
        self,
        processed: Mapping[str, Collection[str]],
        processed_ts: datetime | None = None,
    ) -> None:
        """Record the batches that each consumer has processed."""
        processed_ts = processed_ts or datetime.now(timezone.utc)
        entries = [
            (consumer, batch, processed_ts)
            for consumer, batches in processed.items()
            for batch in batches
        ]
        if entries:
            self._entries.append(
                create_literal_df(
                    self._source.spark,
                    entries,
                    f"{_ENTRY_SCHEMA}, processed_ts timestamp",
                )
            )


class FileLedger:
    """An ingestion log with one entry per source file, used to detect new files without scanning the table.

    A file is identified by file_path and modified_ts. Its entry is written before its data batch and takes
    effect only once that batch is committed, so a failure in between neither loses nor duplicates data.
    """

    def __init__(self, table: AppendTable):
        self._table = table
        self._files = AppendTable(table.spark, f"{table.path}_files")

    def read(self) -> DataFrame:
        committed_batches_df = create_literal_df(
            self._table.spark, zip(self._table.batches()), f"{BATCH} string"
        )
        return semi_join(self._files.read(with_batch=True), committed_batches_df).drop(
            BATCH
        )

    def new_among(self, files: DataFrame) -> DataFrame:
        if not self._files.exists():
            return files
        return anti_join_existing(
            files, materialize(self.read().select("file_path", "modified_ts"))
        )

    def record(self, files: DataFrame, batch_name: str) -> None:
        """Record the source files, including any extra columns, of a batch that is about to be appended."""
        self._files.append(files, batch_name)
