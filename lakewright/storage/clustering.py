"""Compact and cluster table partitions so that filters on the clustering keys skip most files."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.operators.rows import union_by_name
from lakewright.storage.tables import SnapshotTable, get_partition_dir

TARGET_FILE_BYTES = 512 * 1024 * 1024

_Z_BITS = 8


def _compute_z_value(df: DataFrame, keys: Sequence[str]) -> Column:
    """Interleave the bits of each key's quantile bucket into a Z-value that preserves locality across all keys."""
    sample = (
        df.select(*keys, F.xxhash64(*df.columns).alias("_draw"))
        .orderBy("_draw")
        .take((1 << _Z_BITS) - 1)
    )
    dilated = [
        sum((bucket >> bit & 1) << bit * len(keys) for bit in range(_Z_BITS))
        for bucket in range(1 << _Z_BITS)
    ]
    dilated_bits = F.expr(f"array({', '.join(f'{value}L' for value in dilated)})")

    def bucketize(key: str) -> Column:
        bounds = F.lit([row[key] for row in sample]).cast(
            f"array<{df.schema[key].dataType.simpleString()}>"
        )
        return F.size(F.filter(bounds, lambda bound: bound < F.col(key)))

    return sum(
        F.shiftleft(dilated_bits[bucketize(key)], offset)
        for offset, key in enumerate(reversed(keys))
    )


def cluster_table(
    table: SnapshotTable,
    keys: Sequence[str],
    partition_filter: Column | str | None = None,
    z_order: bool = False,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the selected partitions (all by default) into files sorted by the clustering keys.

    A partition within the target size becomes one file; a larger one is split into key ranges of about
    that size. ``z_order`` weights all keys (up to seven) equally instead of prioritizing the first. Row values
    and other partitions' files are unchanged, and readers see the old files until the rewrite is committed.
    """

    def get_partition_values(directory: str) -> tuple[str, ...]:
        return tuple(directory.split("/")[1:-1])

    with table.write_lock:
        dir_bytes, partition_bytes = Counter(), Counter()
        for file, size in (
            table.files(partition_filter) if table.exists() else {}
        ).items():
            dir_bytes[get_partition_dir(file)] += size
            partition_bytes[get_partition_values(get_partition_dir(file))] += size
        if not dir_bytes:
            return
        large_dirs = {
            path
            for path in dir_bytes
            if partition_bytes[get_partition_values(path)] > target_file_bytes
        }
        sort_columns = [
            *([_compute_z_value(table.read(dir_bytes), keys)] if z_order else []),
            *keys,
        ]

        output_dfs = []
        if small_dirs := dir_bytes.keys() - large_dirs:
            output_dfs.append(
                table.read(small_dirs).repartition(
                    len(partition_bytes), *table.partition_by
                )
            )
        if large_dirs:
            df = table.read(large_dirs)
            num_ranges = math.ceil(
                sum(dir_bytes[path] for path in large_dirs) / target_file_bytes
            )
            # Use the row hash as the last range column so that even a single hot key can be split across files.
            output_dfs.append(
                df.repartitionByRange(
                    num_ranges,
                    *table.partition_by,
                    *sort_columns,
                    F.xxhash64(*df.columns),
                )
            )
        table.replace_partitions(dir_bytes, union_by_name(output_dfs), sort_columns)
