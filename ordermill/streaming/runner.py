"""Utilities for starting and monitoring streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.streaming import StreamingQuery

from ordermill.session import is_local_mode, session_settings
from ordermill.sources import folders

Queries = dict[str, StreamingQuery]

# Use RocksDB for state that grows with the input and must be stored on disk, not on the heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_COMMON_STREAM_SETTINGS = {
    # Update mode emits rows as data arrives, so a no-data micro-batch has nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Enables data skipping on files from earlier batches using Parquet timestamp statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Hadoop already writes checksums on the local filesystem, and the default checkpoint file manager
# spawns several shell commands per file, which takes longer than processing a small batch.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
_POLL_SECONDS = 1


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming job.

    With `catch_up`, the job processes all available data in back-to-back batches and then stops.
    """

    checkpoints: str
    interval: str = "1 minute"
    catch_up: bool = False


def start(
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    schedule: Schedule,
    settings: Mapping[str, str] | None = None,
) -> Queries:
    """Start an update-mode query with `write_batch` as its sink, checkpointed under `name`."""
    checkpoint = f"{schedule.checkpoints}/{name}"
    trigger = (
        {"availableNow": True}
        if schedule.catch_up
        else {"processingTime": schedule.interval}
    )
    writer = (
        stream_df.writeStream.queryName(checkpoint)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    spark = stream_df.sparkSession
    settings = {
        **_COMMON_STREAM_SETTINGS,
        **_get_local_mode_settings(spark, checkpoint),
        **(settings or {}),
    }
    # A query copies the session configuration at startup.
    with session_settings(spark, settings):
        return {name: writer.start()}


def start_queries(*start_fns: Callable[[], Queries]) -> Queries:
    """Start multiple queries, stopping those already running if one fails to start."""
    queries: Queries = {}
    try:
        for start_fn in start_fns:
            queries |= start_fn()
    except BaseException:
        stop(queries)
        raise
    return queries


def await_queries(queries: Queries, on_poll: Callable[[], None] | None = None) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and raise it.

    Awaiting the queries sequentially would hide failures in later ones. `on_poll` is called about
    once per second, and once more after all queries have stopped.
    """
    try:
        while active_queries := [query for query in queries.values() if query.isActive]:
            _raise_if_failed(queries)
            active_queries[0].awaitTermination(_POLL_SECONDS)
            if on_poll:
                on_poll()
        _raise_if_failed(queries)
    finally:
        stop(queries)
        if on_poll:
            on_poll()


def stop(queries: Queries) -> None:
    """Stop all queries. An interrupted micro-batch is replayed on restart."""
    for query in queries.values():
        query.stop()


def current_batch_id(spark: SparkSession) -> Column:
    """Return the current micro-batch ID as a column for use inside a streaming query.

    Spark exposes the ID only to tasks, so each batch reads it with a single-row scalar subquery.
    """
    batch_id_udf = udf(
        lambda: int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
        "bigint",
    )
    return spark.range(1, numPartitions=1).select(batch_id_udf()).scalar()


def _get_local_mode_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return config overrides for local mode with checkpoints on the local filesystem.

    Uses one state partition per core instead of Spark's default of 200, unless set explicitly.
    """
    if not is_local_mode(spark) or folders.scheme(spark, checkpoint) != "file":
        return {}
    partitions_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    return {
        **_LOCAL_CHECKPOINT_SETTINGS,
        partitions_key: spark.conf.get(partitions_key, str(num_cores)),
    }


def _raise_if_failed(queries: Queries) -> None:
    for query in queries.values():
        if error := query.exception():
            raise error
