"""Sessionize each customer's orders using a 30-minute inactivity gap.

Spark's `session_window` emits a session only after the watermark has passed it, and drops late
data. This module merges each micro-batch into a table instead, so open sessions are visible
immediately and out-of-order messages can still extend or merge sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros, when

from ordermill.functions.numbers import sum_finite
from ordermill.functions.times import (
    MINUTE,
    truncate_timestamp,
    timestamp_literal,
    micros_between,
)
from ordermill.operators.customers import filter_valid_customer_numbers
from ordermill.operators.orders import is_on_time, type_orders
from ordermill.plans.joins import filter_by_keys
from ordermill.plans.reuse import cached, with_columns_once
from ordermill.sinks.keyed import KeyedTable
from ordermill.streaming.runner import Queries, Schedule, start

SESSION_SCHEMA = (
    "customer_number bigint, session_start timestamp, session_end timestamp, "
    "message_count bigint, sales_amount double"
)


class CustomerSessions:
    """Maintains customer sessions built from on-time orders in a table at `path`."""

    def __init__(self, spark: SparkSession, path: str, gap: int = 30 * MINUTE):
        self.gap = gap
        key_columns = ["customer_number", "session_start"]
        self._table = KeyedTable(
            spark, path, SESSION_SCHEMA, key_columns, sort_by=["session_end"]
        )

    def start(self, messages: DataFrame, schedule: Schedule) -> Queries:
        """Start the streaming query that sessionizes order messages."""
        flagged_orders = with_columns_once(type_orders(messages), on_time=is_on_time())
        orders = filter_valid_customer_numbers(flagged_orders.filter("on_time")).select(
            "customer_number", "created_at", "total"
        )
        return start("customer_sessions", orders, self.apply, schedule)

    def apply(self, orders: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of orders into the sessions table.

        Orders in the same gap-sized time bucket always share a session. Pre-aggregating them
        leaves at most one partial session per bucket, even for a hot key such as a house account.
        """
        partial_sessions = (
            orders.groupBy(
                "customer_number", truncate_timestamp("created_at", self.gap)
            )
            .agg(
                F.min("created_at").alias("session_start"),
                F.max("created_at").alias("session_end"),
                count("*").alias("message_count"),
                sum_finite("total").alias("sales_amount"),
            )
            .select(*self._table.columns)
        )
        with cached(partial_sessions):
            stored_sessions = self._within_reach(partial_sessions, batch_id).withColumn(
                "is_stored", lit(True)
            )
            merged_sessions = self._merge(
                partial_sessions.unionByName(stored_sessions, allowMissingColumns=True)
            )
            # Delete stored rows that no longer start a session: they were merged into another.
            self._table.upsert(
                merged_sessions.filter("opens OR is_stored"),
                batch_id,
                delete=~col("opens"),
            )

    def sessions(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self._table.read()

    def _within_reach(self, partial_sessions: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions that could merge with the partial sessions.

        `session_end` never decreases, so the time filter can't keep an old version while dropping
        a newer one. The filter lets Spark skip files from older batches.
        """
        min_start_micros = (
            partial_sessions.agg(F.min(unix_micros("session_start"))).first()[0] or 0
        )
        versions = self._table.versions(before=batch_id)
        recent_versions = versions.filter(
            col("session_end") >= timestamp_literal(min_start_micros - self.gap)
        )
        return self._table.resolve(
            filter_by_keys(recent_versions, partial_sessions.select("customer_number"))
        )

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        """Flag each session's first row with `opens` and add session aggregates to every row."""
        customer_window = Window.partitionBy("customer_number").orderBy(
            unix_micros("session_start")
        )
        max_previous_end = F.max("session_end").over(
            customer_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = coalesce(
            micros_between(max_previous_end, "session_start") > self.gap, lit(True)
        )
        opened_at = F.max(when(col("opens"), col("session_start"))).over(
            customer_window
        )
        session_window = Window.partitionBy("customer_number", "opened_at")
        aggregates = {
            "session_end": F.max("session_end").over(session_window),
            "message_count": F.sum("message_count").over(session_window),
            "sales_amount": F.sum("sales_amount").over(session_window),
        }
        flagged_sessions = partial_sessions.withColumn(
            "opens", is_new_session
        ).withColumn("opened_at", opened_at)
        return flagged_sessions.withColumns(aggregates)
