"""Topics of unkeyed messages, backed by Kafka or by a folder when no broker is available.

Both implementations return the columns `msg_partition`, `msg_offset`, `msg_time` and `payload`.
"""

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from ordermill.schemas import MESSAGE_SCHEMA
from ordermill.sources import folders

KAFKA_FORMAT = "kafka"

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33
# Lookback for recent messages: a maximum age for Kafka, a file or delivery count for folders.
_RECENT_SECONDS = 3600
_RECENT_ENTRIES = 64


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `batch_limit` is the maximum number of messages per micro-batch. `options` are passed through
    to the connector and can supply credentials, such as `kafka.sasl.jaas.config`.
    """

    servers: str
    name: str
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Publish each row's `payload` at least once; task or delivery retries send duplicates."""
        records = messages.select(col("payload").cast("binary").alias("value"))
        writer = records.write.format(KAFKA_FORMAT).options(
            **self._connection, topic=self.name
        )
        writer.mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._read(spark)

    def recent(self, spark: SparkSession) -> DataFrame:
        """Read the last hour of messages as a sample of the expected stream input."""
        start_ms = int(time.time() - _RECENT_SECONDS) * 1000
        return self._read(
            spark,
            startingTimestamp=start_ms,
            startingOffsetsByTimestampStrategy="latest",
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""
        reader = spark.readStream.format(KAFKA_FORMAT).option(
            "startingOffsets", "earliest"
        )
        if self.batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_limit)
        return self._as_messages(
            reader.options(**self._connection, subscribe=self.name).load()
        )

    def _read(self, spark: SparkSession, **offset_options: str | int) -> DataFrame:
        reader = spark.read.format(KAFKA_FORMAT).options(
            **self._connection, subscribe=self.name
        )
        return self._as_messages(reader.options(**offset_options).load())

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        return records.select(
            col("partition").cast("bigint").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_time"),
            col("value").alias("payload"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Does not support concurrent publishers.

    `batch_limit` is the maximum number of files per micro-batch.
    """

    path: str
    batch_limit: int | None = None

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Atomically append each row's `payload`, unless the named `delivery` already exists.

        Each task writes one partition. Deliveries are numbered sequentially, and each gets its own
        offset range above those of earlier deliveries.
        """
        delivery_paths = folders.matching(
            messages.sparkSession, f"{self.path}/delivery=*"
        )
        deliveries = [
            re.search(r"=(\d+)-([^/]*)$", path).groups() for path in delivery_paths
        ]
        if any(name == delivery for _, name in deliveries):
            return
        seq_num = max((int(seq_num) for seq_num, _ in deliveries), default=0) + 1
        offset = (
            monotonically_increasing_id() % _ROWS_PER_TASK + seq_num * _ROWS_PER_TASK
        )
        records = messages.select(
            spark_partition_id().cast("bigint").alias("msg_partition"),
            offset.alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            col("payload").cast("binary"),
        )
        folders.write_parquet_if_absent(
            records, f"{self.path}/delivery={seq_num}-{delivery or 'unnamed'}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        folders.create(spark, self.path)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def recent(self, spark: SparkSession) -> DataFrame:
        """Read the most recent messages as a sample of the expected stream input."""
        recent_paths = folders.newest(spark, f"{self.path}/[!._]*", _RECENT_ENTRIES)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            *recent_paths, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the oldest file, unless resuming from a checkpoint."""
        folders.create(spark, self.path)
        return folders.stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.batch_limit
        )


Topic = KafkaTopic | FolderTopic
