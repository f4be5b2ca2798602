"""Replay a captured table as a stream to backfill or test a streaming job."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from ordermill.plans.reuse import new_work_path
from ordermill.sources import folders

_STORAGE_ORDER_COLUMNS = ("file_modification_time", "file_path", "row_index")


@dataclass(frozen=True)
class Replay:
    """A folder of captured rows and the number of files to read per micro-batch."""

    folder: str
    schema: StructType
    files_per_batch: int

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream that emits each captured row once."""
        return folders.stream_parquet(
            spark, self.folder, self.schema, self.files_per_batch
        )


def prepare_replay(spark: SparkSession, path: str, num_batches: int = 3) -> Replay:
    """Split a Parquet table into roughly `num_batches` micro-batches, in capture order.

    Capture order is storage order: oldest file first, then row position within the file. A file
    stream reads whole files, so a table with too few files is repartitioned and rewritten first.
    """
    df = spark.read.parquet(path)
    num_files = len(df.inputFiles())
    if num_files >= num_batches:
        return Replay(path, df.schema, math.ceil(num_files / num_batches))

    folder = new_work_path(spark, "replay")
    files_per_batch = estimate_files_per_batch(df, num_batches)
    order_columns = (f"_metadata.{name}" for name in _STORAGE_ORDER_COLUMNS)
    indexed_df = df.withColumn("_place", struct(*order_columns))
    repartitioned_df = indexed_df.repartitionByRange(
        num_batches * files_per_batch, "_place"
    )
    repartitioned_df.drop("_place").write.parquet(folder)
    part_files = folders.matching(spark, f"{folder}/part-*")
    folders.set_increasing_mtimes(spark, part_files)
    return Replay(folder, df.schema, math.ceil(len(part_files) / num_batches))


def estimate_files_per_batch(df: DataFrame, num_batches: int) -> int:
    """Estimate the files per batch needed to use all cores, or fewer for a single-split table."""
    num_splits = max(df.rdd.getNumPartitions(), 1)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(num_splits / num_batches), min(num_cores, 4 * num_splits))
