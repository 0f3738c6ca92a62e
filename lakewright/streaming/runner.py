"""Run streaming queries whose micro-batches can be replayed idempotently."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakewright.runtime.concurrency import JobResults
from lakewright.runtime.filesystem import Folder
from lakewright.runtime.scratch import scratch_scope
from lakewright.storage.lake import Lake
from lakewright.storage.tables import AppendTable

log = logging.getLogger(__name__)

_FILES_PER_BATCH = 10_000
_TASKS_PER_CORE = 4
# Applied to the stream's own session. Micro-batches are cached only briefly: compression costs more than
# parsing, and a small batch should be coalesced instead of keeping every shuffle partition.
_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def create_stream_writer(
    lake: Lake, name: str, df: DataFrame, interval: str, drain: bool
) -> DataStreamWriter:
    """Create a named, checkpointed writer that triggers at an interval, or drains the backlog and stops."""
    writer = df.writeStream.queryName(f"{name} in {lake.root}")
    writer = writer.option("checkpointLocation", lake.path(f"checkpoints.{name}"))
    return (
        writer.trigger(availableNow=True)
        if drain
        else writer.trigger(processingTime=interval)
    )


def start_foreach_batch(
    lake: Lake,
    name: str,
    df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    interval: str,
    drain: bool,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_name)`` for each micro-batch.

    ``batch_name`` is stable across replays and unique across batches and checkpoints, so tables can
    skip batches that are already committed. Scratch files are cleaned up after each batch.
    """
    checkpoint = Folder(lake.spark, lake.path(f"checkpoints.{name}"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for setting, value in _BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(setting, value)
        query_id = checkpoint.read_json("metadata")["id"]
        with scratch_scope(lake.spark):
            handler(batch_df, f"{query_id}-{batch_id:010d}")

    return (
        create_stream_writer(lake, name, df, interval, drain)
        .foreachBatch(process_batch)
        .start()
    )


def configure_scan_parallelism(batch_df: DataFrame) -> None:
    """Configure the stream's own session to split file scans into several tasks per core.

    Spark targets one task per core but often creates a few more. When rows are expensive to process, the
    other cores sit idle until those extra tasks finish.
    """
    spark = batch_df.sparkSession
    spark.conf.set(
        "spark.sql.files.minPartitionNum",
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def tail_table(
    lake: Lake,
    name: str,
    table: AppendTable,
    condition: Column,
    handler: Callable[[DataFrame, str], object],
    interval: str,
    drain: bool,
) -> StreamingQuery:
    """Process the rows matching ``condition`` as they are appended to a table; see ``start_foreach_batch``.

    An empty table triggers no micro-batch, so the handler is called once directly to create the outputs.
    """
    if table.is_empty():
        handler(table.read(), f"{name}-empty")
    return start_foreach_batch(
        lake,
        name,
        table.stream(_FILES_PER_BATCH).filter(condition),
        handler,
        interval,
        drain,
    )


def await_streams(started: JobResults[StreamingQuery]) -> JobResults[StreamingQuery]:
    """Wait for all queries to terminate. The returned failures include both startup and runtime errors."""
    terminated: JobResults[StreamingQuery] = JobResults(failures=dict(started.failures))
    for name, query in started.results.items():
        try:
            query.awaitTermination()
            terminated.results[name] = query
        except Exception as error:
            log.error("%s stopped: %s", name, error)
            terminated.failures[name] = error
    return terminated
