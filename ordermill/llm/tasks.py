"""Helpers for running this package's Python functions on Arrow batches in Spark tasks."""

import ctypes
import os
import sys
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.group import GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.plans.hot_keys import get_shuffle_partitions

_C_LIBRARY = ctypes.CDLL(None) if sys.platform == "linux" else None
# Smaller groups free too little memory to justify trimming the allocators.
_LARGE_GROUP_BYTES = 1 << 16


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' PYTHONPATH."""
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths.append(str(Path(__file__).resolve().parents[2]))
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def make_scalar_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a scalar function as an Arrow-optimised UDF with the given return type."""
    add_package_to_worker_path(spark)
    return udf(func, return_type, useArrow=True)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE can't coalesce small but expensive partitions."""
    add_package_to_worker_path(df.sparkSession)
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def apply_to_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each group and return its output columns. Group size must be bounded."""
    return repartition_and_group(df, *keys).applyInArrow(
        lambda group: run_group_function(func, schema, group), from_arrow_schema(schema)
    )


def run_group_function(
    func: Callable[..., dict], schema: pa.Schema, *groups: pa.Table
) -> pa.Table:
    """Return `func(*groups)` as an Arrow table, releasing unused memory after large groups.

    Spark reuses Python workers, and both Arrow and libc retain freed memory. Without trimming, a
    worker would hold the sum of both allocators' peaks through all later jobs on the executor.
    """
    result = pa.table(func(*groups), schema)
    if sum(group.get_total_buffer_size() for group in groups) >= _LARGE_GROUP_BYTES:
        pa.default_memory_pool().release_unused()
        if hasattr(_C_LIBRARY, "malloc_trim"):
            _C_LIBRARY.malloc_trim(ctypes.c_size_t(0))
    return result
