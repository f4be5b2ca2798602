"""Order stores that hold one row per order id, with all columns from the latest message."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct, unix_micros
from pyspark.sql.types import StructType

from ordermill.functions.times import timestamp_literal
from ordermill.schemas import (
    ARRIVAL_COLUMNS,
    ENVELOPE_SCHEMA,
    ORDER_COLUMNS,
    RECEIVED_ORDER_SCHEMA,
)
from ordermill.sinks.keyed import KeyedTable
from ordermill.sinks.tables import BatchTable
from ordermill.sinks.writers import BATCH_WRITER_ID, get_current_writer_id

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


class ParquetOrderStore(KeyedTable):
    """A Parquet order store that seed jobs, merge jobs and streams can write to, one at a time.

    Each order retains its message's arrival columns, so out-of-order and duplicate batches are
    safe. The store therefore assigns its own batch ids and never overwrites a batch.
    """

    _change_log = BatchTable

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{RECEIVED_ORDER_SCHEMA}, written_by string"
        super().__init__(spark, path, schema, ["order_id"], newest_by=ARRIVAL_COLUMNS)

    def seed(self, orders: DataFrame) -> None:
        """Load existing orders, which must be unique by id.

        Their arrival columns are null, so any message supersedes them.
        """
        seed_df = _with_null_envelope(orders).withColumn("written_by", lit("seed"))
        if self.is_new():
            self.load(seed_df)
        else:
            super().upsert(seed_df, self._unused_batch_id())

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert parsed order messages, ignoring the caller's `batch_id`."""
        writer = (
            "merge"
            if get_current_writer_id(df.sparkSession) == BATCH_WRITER_ID
            else "stream"
        )
        super().upsert(
            df.withColumn("written_by", lit(writer)), self._unused_batch_id()
        )

    def orders(self) -> DataFrame:
        """Return the current orders."""
        return self.read().select(*ORDER_COLUMNS)

    def _unused_batch_id(self) -> int:
        if not self._tracked or self._changes.has_batch(self._tracked.newest + 1):
            self._tracked = self._live_batches(before=None)
        return self._tracked.newest + 1


class CassandraOrderStore:
    """An order store backed by an existing Cassandra table with primary key `order_id`.

    Requires the Spark Cassandra connector on the classpath. `options` are passed through to the
    connector, for example `spark.cassandra.connection.host`.
    """

    def __init__(
        self,
        spark: SparkSession,
        keyspace: str,
        table: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._options = {"keyspace": keyspace, "table": table, **(options or {})}

    def seed(self, orders: DataFrame) -> None:
        """Load existing orders with the Unix epoch as write time so any message supersedes them."""
        self.upsert(
            _with_null_envelope(orders).withColumn("msg_time", timestamp_literal(0)),
            batch_id=0,
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the latest message per order, using the message time as the write time.

        Cassandra applies last-write-wins, so duplicate and out-of-order batches are safe.
        """
        latest_row = max_by(
            struct(*ORDER_COLUMNS, "msg_time"), struct(*ARRIVAL_COLUMNS)
        )
        latest_orders = (
            df.groupBy("order_id").agg(latest_row.alias("order")).select("order.*")
        )
        output = latest_orders.select(
            *ORDER_COLUMNS, unix_micros("msg_time").alias("sent_at")
        )
        writer = output.write.format(CASSANDRA_FORMAT).options(
            **self._options, writetime="sent_at"
        )
        writer.mode("append").save()

    def orders(self) -> DataFrame:
        """Return the current orders."""
        reader = self.spark.read.format(CASSANDRA_FORMAT).options(**self._options)
        return reader.load().select(*ORDER_COLUMNS)


OrderStore = ParquetOrderStore | CassandraOrderStore


def _with_null_envelope(orders: DataFrame) -> DataFrame:
    envelope = StructType.fromDDL(ENVELOPE_SCHEMA)
    return orders.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in envelope}
    )
