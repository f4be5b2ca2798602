"""Avoid recomputation with checkpoints, caching and single evaluation of expensive columns."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from ordermill.session import is_local_mode, session_settings
from ordermill.sources.folders import get_hadoop_fs_and_path

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which all executors must be able to access.

    The setting is optional only in local mode, which falls back to a temporary directory
    that is deleted when the process exits.
    """
    sc = spark.sparkContext
    directory = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not directory:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        directory = tempfile.mkdtemp(prefix="ordermill-")
        atexit.register(shutil.rmtree, directory, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared one and delete it when the `with` block exits."""
    directory = new_work_path(spark, purpose)
    file_system, path = get_hadoop_fs_and_path(spark, directory)
    file_system.mkdirs(path)
    try:
        yield directory
    finally:
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame as Parquet files so Spark has accurate size statistics.

    A checkpoint keeps the size that Spark estimated for its plan. In iterative self-joins these
    estimates multiply until merely computing them stalls the job.
    """
    path = new_work_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_for_joins(rows: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint the DataFrame partitioned and sorted so that joins on `keys` don't shuffle it."""
    # A checkpoint preserves its partitioning only if adaptive query execution (AQE) is disabled.
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(rows.repartition(*keys).sortWithinPartitions(*keys))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a `with` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream use.

    Predicate pushdown through a projection inlines the projected expressions into the filter, which
    repeats a parse for every reference. Spark doesn't push these filters below a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))
