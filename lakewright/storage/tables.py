"""Two plain Parquet table formats with atomic commits, so that a failed job never exposes a partial write.

Every write goes to its own directory, ``<table>/write_batch=<name>/<partitions>/``, and files are never modified
or deleted afterwards. An ``AppendTable`` consists of all its batch directories. A ``SnapshotTable`` consists of
the partition directories listed in its pointer file. Like streaming checkpoints, both require a file system with
atomic renames. Multiple applications may append to an existing table; all other writes require a single writer.
"""

import threading
from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timezone
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakewright.functions.columns import ColumnOrName
from lakewright.operators.joins import semi_join, anti_join
from lakewright.operators.schemas import merge_schemas
from lakewright.runtime.filesystem import Folder, escape_glob
from lakewright.runtime.small_tables import create_literal_df
from lakewright.sources.files import NO_FILE_AGE_LIMIT_OPTIONS

BATCH = "write_batch"
DATA_FILE = "data_file"

_KEY_RANGE = "key_range"
_SCHEMA = "_schemas/{:010d}.json"
_POINTER = "_pointer/{:010d}.json"
# Spark writes '' and null to the same partition directory, so '' is encoded as this sentinel.
_EMPTY_STRING_SENTINEL = "__EMPTY_TEXT__"
# Strings that may be too long for a directory name once escaped share this partition and are stored in its files.
_LONG_TEXT = "__LONG_TEXT__"
_LONGEST_NAME_BYTES = 64
_WRITE_LOCKS: dict[str, threading.RLock] = {}

RESERVED_COLUMNS = (BATCH, DATA_FILE, _KEY_RANGE, "file_bytes")


def generate_batch_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def null_safe_isin(column: str, values: Collection) -> Column:
    """Build a literal IN predicate, which allows partition pruning. ``values`` may include null."""
    is_in_values = F.col(column).isin([value for value in values if value is not None])
    return is_in_values | F.col(column).isNull() if None in values else is_in_values


def collect_distinct_values(df: DataFrame, column: str) -> list:
    return [row[0] for row in df.select(column).distinct().collect()]


def build_partition_filter(df: DataFrame, column: str) -> Column:
    """Build a filter matching the values of a partition column that occur in ``df``."""
    return null_safe_isin(column, collect_distinct_values(df, column))


def get_partition_dir(data_file: str) -> str:
    """Return the partition directory of a data file URI, relative to the table root."""
    return unquote(
        data_file[data_file.rindex(f"/{BATCH}=") + 1 : data_file.rindex("/")]
    )


class _ParquetTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        on_change: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._changed = on_change
        self._folder = Folder(spark, path)
        self.write_lock = _WRITE_LOCKS.setdefault(path, threading.RLock())

    def _text_partitions(self, schema: StructType) -> list[str]:
        return [
            name
            for name in self.partition_by
            if isinstance(schema[name].dataType, StringType)
        ]

    def _respelled(self, df: DataFrame, old: str, new: str) -> DataFrame:
        string_columns = self._text_partitions(df.schema)
        replacements = {
            name: F.expr(f"IF(`{name}` = '{old}', '{new}', `{name}`)")
            for name in string_columns
        }
        return df.withColumns(replacements) if string_columns else df

    def _writable(self, df: DataFrame) -> DataFrame:
        if reserved := [name for name in df.columns if name in RESERVED_COLUMNS]:
            raise ValueError(f"These column names are reserved: {reserved}")
        return self._respelled(df, "", _EMPTY_STRING_SENTINEL)

    def _newest(self, template: str) -> dict:
        if not (num_versions := self._folder.count_numbered(template)):
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._folder.read_json(template.format(num_versions - 1))

    def _describe(
        self, template: str, schema: StructType, **extra_metadata: object
    ) -> None:
        metadata = {
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            **extra_metadata,
        }
        self._folder.write_json(
            template.format(self._folder.count_numbered(template)), metadata
        )
        self._changed()

    def _schema_on_disk(self, schema: StructType) -> StructType:
        data_fields = [field for field in schema if field.name not in self.partition_by]
        partition_fields = [
            StructField(BATCH, StringType()),
            *[schema[name] for name in self.partition_by],
        ]
        return StructType(data_fields + partition_fields)

    def _scan(self, schema: StructType, dirs: Collection[str]) -> DataFrame:
        if not dirs:
            return create_literal_df(
                self.spark, [], self._schema_on_disk(schema.toNullable())
            )
        reader = self.spark.read.schema(self._schema_on_disk(schema)).option(
            "basePath", self.path
        )
        return self._respelled(
            reader.parquet(*[escape_glob(self._folder / name) for name in dirs]),
            _EMPTY_STRING_SENTINEL,
            "",
        )


class AppendTable(_ParquetTable):
    """An append-only table that supports additive schema evolution and can be read as a stream."""

    def exists(self) -> bool:
        return self._folder.has(_SCHEMA.format(0))

    def schema(self) -> StructType:
        return StructType.fromJson(self._newest(_SCHEMA)["schema"])

    def widen(self, schema: StructType) -> None:
        """Create the table, or add any missing columns to its schema. New columns are null for existing rows."""
        with self.write_lock:
            current_schema = self.schema() if self.exists() else StructType()
            if (
                merged_schema := merge_schemas(current_schema, schema)
            ) != current_schema:
                self._describe(_SCHEMA, merged_schema)

    def batches(self) -> list[str]:
        return [
            name.removeprefix(f"{BATCH}=") for name in self._folder.find(f"{BATCH}=*")
        ]

    def has_batch(self, batch_name: str) -> bool:
        return self._folder.has(f"{BATCH}={batch_name}")

    def is_empty(self) -> bool:
        file_glob = f"{'*/' * len(self.partition_by)}part-*"
        return not any(
            self._folder.find(f"{BATCH}={batch_name}/{file_glob}")
            for batch_name in self.batches()
        )

    def _write(self, df: DataFrame, target_dir: str) -> None:
        """Stage rows, then publish them. Rebalancing avoids small files and splits skewed partitions across tasks."""
        df = self._writable(df)
        staging_dir = f"_drafts/{uuid4().hex}"
        self.widen(df.schema)
        df.hint("rebalance", *self.partition_by).write.partitionBy(
            *self.partition_by
        ).parquet(self._folder / staging_dir)
        self._folder.publish(staging_dir, target_dir)

    def append(self, df: DataFrame, batch_name: str | None = None) -> str:
        """Append rows as one batch and return its name. Appending an already committed batch is a no-op."""
        batch_name = batch_name or generate_batch_name()
        if not self.has_batch(batch_name):
            self._write(df, f"{BATCH}={batch_name}")
            self._changed()
        return batch_name

    def append_after(
        self, before_commit: Callable[[], object], df: DataFrame, batch_name: str
    ) -> None:
        """Stage rows, call ``before_commit``, then commit. A retried batch reuses its first attempt's staged rows."""
        if not self.has_batch(batch_name):
            pending_dir = f"_held/{batch_name}"
            if not self._folder.has(pending_dir):
                self._folder.make("_held")
                self._write(df, pending_dir)
            before_commit()
            self._folder.publish(pending_dir, f"{BATCH}={batch_name}")
            self._changed()

    def read(
        self, batches: Collection[str] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the given batches (all by default). ``with_batch`` adds a column with each row's batch name."""
        schema = self.schema()
        df = self._scan(
            schema, [""] if batches is None else [f"{BATCH}={name}" for name in batches]
        )
        return df.select(*schema.names, *([BATCH] if with_batch else []))

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream using its current schema. Each file is processed once, regardless of age."""
        schema = self.schema()
        reader = self.spark.readStream.schema(self._schema_on_disk(schema)).options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._respelled(
            reader.parquet(self.path), _EMPTY_STRING_SENTINEL, ""
        ).select(*schema.names)


class SnapshotTable(_ParquetTable):
    """A table that replaces partitions atomically by writing new directories and then committing a new pointer file.

    With ``keys``, each partition is further split into sorted key ranges of the session's advisory partition
    size. An update to nearby keys then reads and rewrites only a few ranges, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        on_change: Callable[[], None] = lambda: None,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by, on_change)
        self.keys = tuple(keys)
        self._levels = (*self.partition_by, _KEY_RANGE) if keys else self.partition_by

    def _write(self, df: DataFrame, order: Sequence[ColumnOrName]) -> list[str]:
        """Write and return new partition directories. With ``order``, sort within partitions without a shuffle."""
        df = self._writable(df)
        batch_dir = f"{BATCH}={generate_batch_name()}"
        for name in self._text_partitions(df.schema):
            is_long = F.octet_length(name) > _LONGEST_NAME_BYTES
            partition_value = F.when(is_long, _LONG_TEXT).otherwise(F.col(name))
            df = df.withColumns(
                {f"_long_{name}": F.when(is_long, F.col(name)), name: partition_value}
            )
        if not order and self.keys:
            df = df.repartitionByRange(*self.partition_by, *self.keys)
            order = self.keys
        elif not order:
            df = df.hint("rebalance", *self.partition_by)
        if self.keys:
            df = df.withColumn(_KEY_RANGE, F.spark_partition_id())
        if order:
            df = df.sortWithinPartitions(*self._levels, *order)
        df.write.partitionBy(*self._levels).parquet(self._folder / batch_dir)
        return self._partitions_of(batch_dir)

    def _partitions_of(self, batch_glob: str) -> list[str]:
        return self._folder.find(batch_glob + "/*=*" * len(self._levels))

    def exists(self) -> bool:
        return self._folder.has(_POINTER.format(0))

    def read(
        self, partitions: Collection[str] | None = None, with_files: bool = False
    ) -> DataFrame:
        """Read a snapshot of the given partition directories (all by default), isolated from later writes.

        ``with_files`` adds the URI of each row's file as data_file and its size as file_bytes.
        """
        metadata = self._newest(_POINTER)
        schema = StructType.fromJson(metadata["schema"])
        partitions = metadata["partitions"] if partitions is None else partitions
        path_segments = {
            segment for directory in partitions for segment in directory.split("/")
        }
        overflow_columns = [
            name
            for name in self.partition_by
            if f"{name}={_LONG_TEXT}" in path_segments
        ]
        overflow_fields = [
            StructField(f"_long_{name}", StringType()) for name in overflow_columns
        ]
        restore_exprs = {
            name: f"coalesce(`_long_{name}`, `{name}`) AS `{name}`"
            for name in overflow_columns
        }
        columns = [restore_exprs.get(name, f"`{name}`") for name in schema.names]
        if with_files:
            path, size = (
                ("_metadata.file_path", "_metadata.file_size")
                if partitions
                else ("''", "0L")
            )
            columns += [f"{path} AS {DATA_FILE}", f"{size} AS file_bytes"]
        return self._scan(
            StructType([*schema, *overflow_fields]), partitions
        ).selectExpr(*columns)

    def files(self, condition: Column | str | None = None) -> dict[str, int]:
        """Return the URIs and sizes of the files containing a row that matches ``condition``."""
        df = self.read(with_files=True)
        matched_df = df if condition is None else df.filter(condition)
        return dict(matched_df.select(DATA_FILE, "file_bytes").distinct().collect())

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on all of its columns, with file metadata.

        ``keys`` should be materialized. The scan is limited to the min/max range of the leading key, so
        Parquet skips the key ranges outside it.
        """
        key_col = F.col(keys.columns[0])
        low, high, has_null = keys.agg(
            F.min(key_col), F.max(key_col), F.bool_or(key_col.isNull())
        ).first()
        is_in_range = (
            key_col.between(low, high) | key_col.isNull()
            if has_null
            else key_col.between(low, high)
        )
        return semi_join(self.read(with_files=True).filter(is_in_range), keys)

    def superseded_partitions(self) -> list[str]:
        """Return the directories that the current snapshot no longer references. Earlier readers may still use them."""
        with self.write_lock:
            unused_dirs = set(self._partitions_of(f"{BATCH}=*")).difference(
                self._newest(_POINTER)["partitions"]
            )
        return [self._folder / name for name in sorted(unused_dirs)]

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's data and schema."""
        with self.write_lock:
            self._describe(_POINTER, df.schema, partitions=self._write(df, order=()))

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        order: Sequence[ColumnOrName] = (),
    ) -> None:
        """Atomically replace partition directories with ``df``, creating the table or evolving its schema as needed."""
        with self.write_lock:
            retained_dirs = []
            if self.exists():
                empty_df = self.read(partitions=[])
                schema = merge_schemas(empty_df.schema, df.schema)
                df = empty_df.unionByName(df, allowMissingColumns=True).select(
                    *schema.names
                )
                retained_dirs = sorted(
                    set(self._newest(_POINTER)["partitions"]).difference(partitions)
                )
            self._describe(
                _POINTER,
                df.schema,
                partitions=[*retained_dirs, *self._write(df, order)],
            )

    def append(self, df: DataFrame) -> None:
        self.replace_partitions([], df)

    def _replace(
        self,
        found: DataFrame,
        filter_retained: Callable[[DataFrame], DataFrame],
        df: DataFrame,
    ) -> None:
        if affected_dirs := {
            get_partition_dir(file)
            for file in collect_distinct_values(
                found.dropna(subset=DATA_FILE), DATA_FILE
            )
        }:
            df = filter_retained(self.read(affected_dirs)).unionByName(
                df, allowMissingColumns=True
            )
        self.replace_partitions(affected_dirs, df)

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Atomically delete the rows where ``condition`` is true and insert ``df``."""
        with self.write_lock:
            if not self.exists():
                return self.overwrite(df)
            matched_df = self.read(with_files=True).filter(condition)
            self._replace(
                matched_df,
                lambda existing: existing.filter(~condition.eqNullSafe(True)),
                df,
            )

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, found: DataFrame | None = None
    ) -> None:
        """Atomically delete the rows that match ``keys`` and insert ``df``. ``keys`` should be materialized.

        Callers that have already read the rows to delete can pass them, with their data_file column, as
        ``found`` to avoid a second lookup.
        """
        with self.write_lock:
            if not self.exists():
                return self.overwrite(df)
            self._replace(
                self.find(keys) if found is None else found,
                lambda existing: anti_join(existing, keys),
                df,
            )


def open_table(spark: SparkSession, path: str) -> AppendTable | SnapshotTable | None:
    """Open the table at ``path`` for reading, or return None if it does not exist."""
    for table_cls, template in ((AppendTable, _SCHEMA), (SnapshotTable, _POINTER)):
        if (table := table_cls(spark, path)).exists():
            return table_cls(spark, path, table._newest(template)["partition_by"])
    return None
