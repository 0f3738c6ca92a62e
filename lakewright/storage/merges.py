"""Merge batches into tables. All merges are idempotent and tolerate out-of-order batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.text import fingerprint
from lakewright.functions.times import floor_time, start_of_day, utc_date
from lakewright.operators.history import ChangeRules, build_history, current_versions
from lakewright.operators.joins import join_on, join_dimension, anti_join
from lakewright.operators.rows import union_by_name
from lakewright.runtime.scratch import materialize, scratch_scope
from lakewright.storage.lake import Lake
from lakewright.storage.tables import BATCH, DATA_FILE, SnapshotTable

MERGE_TYPES = ("SCD1", "SCD2")

_VERSION_COLUMNS = ("eff_to", "crnt_flag", "row_hash", "inserted_at", "updated_at")
_JOURNAL_COLUMNS = ("change_date", "change_month")

MERGE_COLUMNS = ("eff_from", "is_deleted", *_VERSION_COLUMNS, *_JOURNAL_COLUMNS)


def upsert(
    table: SnapshotTable,
    newest: DataFrame,
    order: Sequence[str],
    stored: DataFrame | None = None,
) -> None:
    """Insert rows with new keys, and update existing rows if the incoming row is strictly newer by ``order``.

    ``newest`` must be unique on the table's keys. The table is searched once, and only key ranges with a
    replaced row are rewritten. Callers that need the previous values should materialize ``newest`` and the
    result of ``table.find`` on its keys, and pass that result as ``stored``.
    """
    keys = table.keys
    with table.write_lock, scratch_scope(table.spark):
        if not table.exists():
            return table.overwrite(newest)
        if stored is None:
            newest = materialize(newest)
            stored = table.find(newest.select(*keys))
        joined_df = join_on(
            newest,
            stored.select(*keys, F.struct(*order).alias("_stored"), DATA_FILE),
            keys,
            "left",
        )
        is_newer = F.isnull("_stored") | (F.struct(*order) > F.col("_stored"))
        upserts_df = materialize(joined_df.filter(is_newer).drop("_stored"))
        if not upserts_df.isEmpty():
            table.replace_keys(
                upserts_df.select(*keys), upserts_df.drop(DATA_FILE), found=upserts_df
            )


class ChangeTarget:
    """A CDC target table that holds each key's latest state (SCD1) or its full version history (SCD2).

    A late-arriving change can turn an earlier no-op into a version, so all changes are also kept in a journal
    table. A merge replays each affected key only from its earliest change in the batch, starting from
    the version in effect at that time, and writes only the versions that differ. In-order changes
    therefore need no replay. The table is searched once per merge, between the batch's minimum and
    maximum keys, and only the key ranges that change are rewritten.
    """

    def __init__(
        self, lake: Lake, name: str, rules: ChangeRules, merge_type: str = "SCD2"
    ):
        if merge_type not in MERGE_TYPES:
            raise ValueError(f"Unknown merge type {merge_type!r} for {name}")
        self.name, self.rules = name, rules
        self.keeps_history = merge_type == "SCD2"
        self.table = lake.snapshot_table(
            name, "crnt_flag", keys=[*rules.keys, "eff_from"]
        )
        self.journal = lake.append_table(f"{name}_journal", "change_month")

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        """Read the table: the change columns plus eff_to, crnt_flag, row_hash, inserted_at and updated_at."""
        return self.table.read()

    def merge(self, changes_df: DataFrame, batch_name: str | None = None) -> None:
        """Apply changes, which must have non-null keys. Expired and new versions are committed atomically."""
        change_date = utc_date("eff_from")
        # The journal is partitioned by month; the date enables Parquet data skipping within a partition.
        dated_df = changes_df.withColumns(
            {"change_date": change_date, "change_month": F.trunc(change_date, "month")}
        )
        with self.table.write_lock, scratch_scope(self.table.spark):
            batch_name = self.journal.append(dated_df, batch_name)
            if self.table.exists():
                self._revise(self.journal.read([batch_name]), batch_name)
            else:
                audit_columns = dict.fromkeys(
                    ("inserted_at", "updated_at"), F.current_timestamp()
                )
                self.table.overwrite(
                    self._versions(self.journal.read()).withColumns(audit_columns)
                )

    def _versions(self, changes_df: DataFrame) -> DataFrame:
        history_df = build_history(changes_df.drop(*_JOURNAL_COLUMNS), self.rules)
        versions_df = history_df if self.keeps_history else current_versions(history_df)
        return versions_df.withColumn("row_hash", fingerprint(*self.rules.tracked))

    def _of_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return join_dimension(
            df,
            keys_df,
            self.rules.keys,
            spread_by=["eff_from", *self.rules.tiebreak],
            how="inner",
        )

    def _overtaken(
        self, keys_df: DataFrame, base_df: DataFrame, min_date: date, batch_name: str
    ) -> DataFrame:
        """Return changes from other batches that must be replayed because this batch has an earlier change."""
        journal_df = (
            self.journal.read(with_batch=True)
            .filter(F.col(BATCH) != batch_name)
            .drop(BATCH)
        )
        is_recent = (F.col("change_month") >= min_date.replace(day=1)) & (
            F.col("change_date") >= min_date
        )
        replay_df = (
            self._of_keys(journal_df.filter(is_recent), keys_df)
            .filter("eff_from >= _since")
            .drop("_since")
        )
        if self.keeps_history:
            return replay_df
        # SCD1 stores no expired versions, so a replayed key with no base version is rebuilt from the full journal.
        keys = self.rules.keys
        rebuild_df = materialize(
            anti_join(replay_df.select(*keys).distinct(), base_df.select(*keys))
        )
        return (
            replay_df
            if rebuild_df.isEmpty()
            else union_by_name([replay_df, self._of_keys(journal_df, rebuild_df)])
        )

    def _differences(self, replayed_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Return the versions that a replay inserts, updates or removes. Removed versions have a null crnt_flag."""
        join_keys = [*self.rules.keys, "eff_from"]
        content = F.struct("eff_to", "row_hash", *self.rules.tiebreak)
        now = F.current_timestamp()
        existing_df = affected_df.select(
            *join_keys, "inserted_at", DATA_FILE, content.alias("_stored")
        )
        return (
            replayed_df.join(existing_df, join_keys, "full")
            .filter(~content.eqNullSafe(F.col("_stored")))
            .withColumns(
                {"inserted_at": F.coalesce("inserted_at", now), "updated_at": now}
            )
            .drop("_stored")
        )

    def _revise(self, changes_df: DataFrame, batch_name: str) -> None:
        replay_from = floor_time(F.min("eff_from"), self.rules.period)
        keys_df = materialize(
            changes_df.groupBy(*self.rules.keys).agg(replay_from.alias("_since"))
        )
        leading_key = F.col(self.rules.keys[0])
        min_date, low, high = keys_df.agg(
            utc_date(F.min("_since")), F.min(leading_key), F.max(leading_key)
        ).first()
        if min_date is None:
            return
        is_unexpired = F.col("eff_to") >= start_of_day(min_date)
        candidates_df = self.table.read(with_files=True).filter(
            leading_key.between(low, high) & is_unexpired
        )
        affected_df = materialize(
            self._of_keys(candidates_df.drop("file_bytes"), keys_df).filter(
                "eff_to >= _since"
            )
        )
        base_df = affected_df.filter("eff_from < _since").drop(
            "_since", DATA_FILE, *_VERSION_COLUMNS
        )
        replayed_df = self._versions(
            union_by_name(
                [
                    changes_df,
                    base_df,
                    self._overtaken(keys_df, base_df, min_date, batch_name),
                ]
            )
        )

        diff_df = materialize(self._differences(replayed_df, affected_df))
        if not diff_df.isEmpty():
            versions_df = diff_df.filter(F.isnotnull("crnt_flag")).drop(DATA_FILE)
            self.table.replace_keys(
                diff_df.select(*self.table.keys), versions_df, found=diff_df
            )
