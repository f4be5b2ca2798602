"""Monitor consumer lag between the topic and each output.

Each output records its progress with every batch, whether or not a monitor is running. A separate
count-only streaming query tracks the topic size, which works for any topic type and avoids
rereading old messages.
"""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, timestamp_micros

from ordermill.functions.times import SECOND
from ordermill.operators.orders import message_progress_aggs
from ordermill.sinks.tables import BatchTable
from ordermill.sources.topics import Topic
from ordermill.streaming.progress import Extent, ProgressLog
from ordermill.streaming.runner import Queries, Schedule, start, await_queries

log = logging.getLogger(__name__)

OUTPUTS = ("order_store", "sales_changelog")
LAG_RECORD_SCHEMA = (
    "output string, recorded_at timestamp, batch_messages bigint, consumed_messages bigint, "
    "consumed_through timestamp, topic_messages bigint, topic_through timestamp, "
    "lag_messages bigint, lag_seconds double, is_behind boolean"
)


class LagMonitor:
    """Writes a lag record per output and batch under `path`, and warns when an output is behind.

    An output is behind if its backlog exceeds `warn_messages`, or if its latest consumed message
    trails the topic's latest by more than `warn_seconds`. Batches processed while no monitor was
    running are backfilled, with lag measured against the topic at the time of the backfill.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        path: str,
        warn_seconds: float = 300,
        warn_messages: int = 1_000_000,
    ):
        self.spark = spark
        self.warn_seconds = warn_seconds
        self.warn_messages = warn_messages
        self._whole_topic = replace(topic, batch_limit=None)
        self._counting = Schedule(f"{path}/checkpoints", "10 seconds")
        self._counted = ProgressLog(spark, self._counting, "topic_count")
        self._tables = {
            name: BatchTable(spark, f"{path}/{name}", LAG_RECORD_SCHEMA)
            for name in OUTPUTS
        }
        self._topic = self._counted.latest()
        self._progress: dict[str, ProgressLog] = {}
        self._next_batch = {
            name: max(table.batch_ids(), default=-1) + 1
            for name, table in self._tables.items()
        }

    def start(self, schedule: Schedule) -> Queries:
        """Count the topic's messages, and keep counting unless the consumer is in catch-up mode."""
        self._progress = {
            name: ProgressLog(self.spark, schedule, name) for name in OUTPUTS
        }
        await_queries(self._count_topic(catch_up=True))
        return {} if schedule.catch_up else self._count_topic(catch_up=False)

    def record(self) -> None:
        """Write a lag record for each completed output batch that does not have one yet."""
        for output, progress in self._progress.items():
            while consumed := progress.after(batch_id := self._next_batch[output]):
                self._write(output, batch_id, progress.before(batch_id), consumed)
                self._next_batch[output] += 1

    def records(self) -> DataFrame:
        """Return the lag records for all outputs."""
        lag_df = reduce(
            DataFrame.unionByName, (table.read() for table in self._tables.values())
        )
        return lag_df.select("output", "batch_id", *lag_df.columns[1:-1])

    def _count_topic(self, catch_up: bool) -> Queries:
        def write_batch(totals: DataFrame, batch_id: int) -> None:
            (row,) = totals.collect()
            self._topic = Extent(*row)
            self._counted.write(batch_id, self._topic)

        totals = self._whole_topic.stream(self.spark).agg(*message_progress_aggs())
        return start(
            "topic_count",
            totals,
            write_batch,
            replace(self._counting, catch_up=catch_up),
        )

    def _write(
        self, output: str, batch_id: int, previous: Extent, consumed: Extent
    ) -> None:
        topic = self._topic
        lag_messages = max(topic.messages - consumed.messages, 0)
        has_timestamps = topic.newest is not None and consumed.newest is not None
        lag_seconds = (
            max(topic.newest - consumed.newest, 0) / SECOND if has_timestamps else 0.0
        )
        is_behind = lag_seconds > self.warn_seconds or lag_messages > self.warn_messages
        if is_behind:
            log.warning(
                "%s is %d messages and %.0f s behind the topic",
                output,
                lag_messages,
                lag_seconds,
            )
        record = self.spark.range(1, numPartitions=1).withColumns(
            {
                "output": lit(output),
                "recorded_at": current_timestamp(),
                "batch_messages": _bigint_literal(
                    consumed.messages - previous.messages
                ),
                "consumed_messages": _bigint_literal(consumed.messages),
                "consumed_through": timestamp_micros(_bigint_literal(consumed.newest)),
                "topic_messages": _bigint_literal(topic.messages),
                "topic_through": timestamp_micros(_bigint_literal(topic.newest)),
                "lag_messages": _bigint_literal(lag_messages),
                "lag_seconds": lit(lag_seconds),
                "is_behind": lit(is_behind),
            }
        )
        self._tables[output].append(record, batch_id)


def _bigint_literal(value: int | None) -> Column:
    return lit(value).cast("bigint")
