"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lakewright.runtime.filesystem import Folder

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakewright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lakewright/{sc.applicationId}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write everything materialized inside the block to a new directory, and delete that directory on exit.

    DataFrames used after the block must not depend on data materialized inside it.
    """
    path = scratch_path(spark, "scope")
    token = _SCOPE.set(path)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        Folder(spark, path).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to truncate its lineage and give Spark accurate size statistics."""
    scope_dir = _SCOPE.get()
    path = (
        f"{scope_dir}/step-{uuid4().hex}"
        if scope_dir
        else scratch_path(rows.sparkSession, "step")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse inside the block and unpersist it on exit. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
