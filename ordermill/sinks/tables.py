"""Parquet tables partitioned by batch id, with one directory per batch.

Writes are idempotent: a retried micro-batch or rerun job overwrites its own directory. Readers
see only directories with a `_SUCCESS` marker. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from ordermill.sinks.writers import BatchOrderError, claim_directory
from ordermill.sources import folders


class BatchTable:
    """An append-only table that exposes each row's batch id as `id_column` on read.

    Files are sorted by `sort_by` so that data skipping stays effective despite outliers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        id_column: str = "batch_id",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.id_column = id_column
        self._read_schema = StructType.fromDDL(f"{schema}, {id_column} bigint")
        self.columns = self._read_schema.names[:-1]
        self._sizes: dict[int, int] = {}

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt with the same id."""
        df = df.select(*self.columns)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        writer = df.write.partitionBy(*self.partition_by)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer = writer.option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self._folder(batch_id))
        self._sizes.pop(batch_id, None)

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        markers = folders.matching(
            self.spark, f"{self.path}/{self.id_column}=*/_SUCCESS"
        )
        return sorted(
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed, without listing the other batches."""
        return folders.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        if batch_ids is None:
            batch_ids = self.batch_ids()
        if not batch_ids:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._read_schema
            )
            return self.spark.range(1).select(*nulls).limit(0)
        reader = self.spark.read.schema(self._read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def size_in_bytes(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches, caching the size of each."""
        for batch_id in set(batch_ids) - self._sizes.keys():
            self._sizes[batch_id] = folders.size_in_bytes(
                self.spark, self._folder(batch_id)
            )
        return sum(self._sizes[batch_id] for batch_id in batch_ids)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{self.id_column}={batch_id}"


class StreamTable(BatchTable):
    """A single-writer table that enforces batch order. Only the latest batch can be overwritten.

    A stream with a new checkpoint starts at batch 0, and would otherwise overwrite old batches.
    """

    _next_batch: int | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the next batch, or overwrite the latest one."""
        claim_directory(self.spark, self.path)
        is_after_last_write = (
            self._next_batch is not None and batch_id >= self._next_batch
        )
        if not is_after_last_write and batch_id < max(
            self.batch_ids(), default=batch_id
        ):
            raise BatchOrderError(self.path, batch_id)
        super().append(df, batch_id)
        self._next_batch = batch_id + 1


class QuarantiningTable:
    """A table that stores accepted and quarantined rows in separate partitions.

    A single write produces both partitions, so the input is read and parsed once, and a batch
    appears in both or in neither.
    """

    def __init__(
        self, spark: SparkSession, path: str, accepted_ddl: str, quarantined_ddl: str
    ):
        self._accepted = StructType.fromDDL(accepted_ddl)
        self._quarantined = StructType.fromDDL(quarantined_ddl)
        dtypes = {
            field.name: field.dataType
            for field in (*self._accepted, *self._quarantined)
        }
        schema = ", ".join(
            f"{name} {dtype.simpleString()}" for name, dtype in dtypes.items()
        )
        self._table = BatchTable(spark, path, f"{schema}, verdict string", ["verdict"])

    def append(self, df: DataFrame, is_accepted: Column, batch_id: int) -> None:
        """Write a batch split by `is_accepted`, nulling columns outside each partition's schema."""
        accepted_only_columns = set(self._accepted.names) - set(self._quarantined.names)
        quarantined_only_columns = set(self._quarantined.names) - set(
            self._accepted.names
        )
        columns = {
            **{name: when(is_accepted, col(name)) for name in accepted_only_columns},
            **{
                name: when(~is_accepted, col(name)) for name in quarantined_only_columns
            },
            "verdict": when(is_accepted, "accepted").otherwise("quarantined"),
        }
        self._table.append(df.withColumns(columns), batch_id)

    def accepted(self) -> DataFrame:
        """Return the accepted rows from all batches."""
        return self._side("accepted", self._accepted)

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows from all batches."""
        return self._side("quarantined", self._quarantined)

    def _side(self, status: str, schema: StructType) -> DataFrame:
        return self._table.read().filter(col("verdict") == status).select(*schema.names)
