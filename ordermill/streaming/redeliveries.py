"""Streaming deduplication of redelivered messages with identical payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand, timestamp_seconds

from ordermill.operators.order_history import payload_digest
from ordermill.operators.orders import has_order_id, type_orders
from ordermill.plans.hot_keys import get_shuffle_partitions
from ordermill.schemas import RECEIVED_ORDER_SCHEMA
from ordermill.sinks.tables import StreamTable
from ordermill.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Queries,
    Schedule,
    current_batch_id,
    start,
)


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `key_columns` across all batches; keys are never evicted from state.

    Streaming deduplication has no map-side combine, so a burst of duplicates would skew onto one
    task. A salted first pass therefore reduces each batch across all tasks. That pass uses the
    batch ID as its event time, so it drops no rows as late and evicts each batch's state with the
    next batch. The input must not already have a watermark.
    """
    spark = df.sparkSession
    temp_columns = {
        "_salt": floor(rand(0) * get_shuffle_partitions(spark)),
        "_batch": timestamp_seconds(current_batch_id(spark) + 1),
    }
    salted_df = df.withColumns(temp_columns).withWatermark("_batch", "0 seconds")
    pre_deduped_df = salted_df.dropDuplicates([*key_columns, *temp_columns]).drop(
        *temp_columns
    )
    return pre_deduped_df.dropDuplicates(list(key_columns))


class DistinctOrders:
    """Appends each distinct payload that has an order ID once to a table at `path`.

    Payloads are compared byte for byte, so corrections are not treated as duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StreamTable(spark, path, RECEIVED_ORDER_SCHEMA)

    def start(self, messages: DataFrame, schedule: Schedule) -> Queries:
        """Start the streaming deduplication query."""
        orders_with_id = type_orders(messages).filter(has_order_id())
        orders = orders_with_id.select(
            *self._table.columns, payload_digest().alias("digest")
        )
        deduped_df = deduplicate_stream(orders, ["digest"])
        return start(
            "distinct_orders",
            deduped_df,
            self._table.append,
            schedule,
            LARGE_STATE_SETTINGS,
        )

    def orders(self) -> DataFrame:
        """Return typed orders with the partition, offset and timestamp of each retained message."""
        return self._table.read()
