"""The order consumer: one stream of orders feeds the order store and the sales changelog."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from ordermill.jobs.changelog import Changelog, append_totals, parquet_changelog
from ordermill.jobs.orders import upsert_orders
from ordermill.operators.orders import type_orders
from ordermill.operators.sales import compare_with_store, aggregate_streaming_sales
from ordermill.plans.reuse import cached
from ordermill.schemas import SALES_GROUP_COLUMNS
from ordermill.sinks.order_store import OrderStore, ParquetOrderStore
from ordermill.sources.topics import Topic
from ordermill.streaming.lag import LagMonitor
from ordermill.streaming.progress import Extent, ProgressLog
from ordermill.streaming.runner import (
    Queries,
    Schedule,
    start,
    start_queries,
    await_queries,
)

log = logging.getLogger(__name__)

WATERMARK_DELAY = "1 hour"


def build_order_stream(messages: DataFrame) -> DataFrame:
    """Parse messages into typed orders with a watermark on `created_at`.

    The watermark only tracks event-time progress. Neither output groups by time, so it drops
    nothing: late orders and orders without a timestamp are still stored and aggregated.
    """
    return type_orders(messages).withWatermark("created_at", WATERMARK_DELAY)


def start_order_store(
    orders: DataFrame, store: OrderStore, rejects_path: str, schedule: Schedule
) -> Queries:
    """Upsert each batch of orders into the store and quarantine messages without an order ID."""
    progress = ProgressLog(orders.sparkSession, schedule, "order_store")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_progress = Extent(*upsert_orders(batch_df, store, rejects_path, batch_id))
        progress.write(batch_id, progress.before(batch_id) + batch_progress)

    return start("order_store", orders, write_batch, schedule)


def start_sales_changelog(
    orders: DataFrame,
    customers: DataFrame,
    changelog: Changelog,
    schedule: Schedule,
    read_recent_messages: Callable[[], DataFrame] | None = None,
    customer_matching: str = "number",
) -> Queries:
    """Append the running total of each group updated by a batch to the changelog.

    Messages with no matching customer are counted in the progress log and trigger a warning.
    """
    progress = ProgressLog(orders.sparkSession, schedule, "sales_changelog")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            totals = batch_df.filter("NOT is_tally").select(
                *SALES_GROUP_COLUMNS, "total_sum_amount"
            )
            append_totals(totals, changelog, batch_id)
            metrics = (
                batch_df.filter("is_tally")
                .select("messages", "newest", "unmatched")
                .collect()
            )
        previous = progress.before(batch_id)
        consumed = Extent(*metrics[0]) if metrics else previous
        progress.write(batch_id, consumed)
        if consumed.unmatched > previous.unmatched:
            log.warning(
                "%(unmatched)d of %(messages)d messages have no customer",
                asdict(consumed),
            )

    sales = aggregate_streaming_sales(
        orders, customers, read_recent_messages, customer_matching
    )
    return start("sales_changelog", sales, write_batch, schedule)


@dataclass(frozen=True)
class OrderConsumer:
    """Runs the order store and sales changelog, which read the topic and recover independently.

    The store runs on `schedule`. The changelog triggers every `sales_interval`, by default as fast
    as possible. Customers, as returned by `read_customers`, are loaded once at startup.
    `customer_matching` sets whether the customer ID join key is compared as 'number' or 'text'.
    """

    topic: Topic
    customers: DataFrame
    store: OrderStore
    rejects_path: str
    changelog: Changelog
    schedule: Schedule
    sales_interval: str = "0 seconds"
    customer_matching: str = "number"

    @classmethod
    def in_folder(
        cls, topic: Topic, customers: DataFrame, folder: str, catch_up: bool = False
    ) -> "OrderConsumer":
        """Create a consumer that stores all its outputs and checkpoints under one folder."""
        return cls(
            topic,
            customers,
            ParquetOrderStore(customers.sparkSession, f"{folder}/orders"),
            f"{folder}/keyless_messages",
            parquet_changelog(customers.sparkSession, f"{folder}/sales_changelog"),
            Schedule(f"{folder}/checkpoints", catch_up=catch_up),
        )

    def run(self, monitor: LagMonitor | None = None) -> None:
        """Consume until stopped or caught up. If one output fails, stop both and raise."""
        spark = self.customers.sparkSession
        orders = build_order_stream(self.topic.stream(spark))
        queries = start_queries(
            lambda: monitor.start(self.schedule) if monitor else {},
            lambda: start_order_store(
                orders, self.store, self.rejects_path, self.schedule
            ),
            lambda: start_sales_changelog(
                orders,
                self.customers,
                self.changelog,
                replace(self.schedule, interval=self.sales_interval),
                lambda: self.topic.recent(spark),
                self.customer_matching,
            ),
        )
        await_queries(queries, monitor.record if monitor else None)

    def summary(self) -> DataFrame:
        """Compare the sales changelog with the order store by source and state."""
        entries = self.changelog.read()
        stored_orders = self.store.orders()
        return compare_with_store(
            entries, stored_orders, self.customers, self.customer_matching
        )

    def unmatched_messages(self) -> int:
        """Return the cumulative count of messages excluded from totals for matching no customer."""
        progress = ProgressLog(
            self.customers.sparkSession, self.schedule, "sales_changelog"
        )
        return progress.latest().unmatched
