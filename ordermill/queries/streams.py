"""Streaming jobs that replay input tables and stop once all available data is processed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ordermill.jobs.changelog import parquet_changelog
from ordermill.jobs.orders import seed_store, upsert_orders
from ordermill.jobs.publish import publish_order_files
from ordermill.operators import sales
from ordermill.operators.orders import is_on_time
from ordermill.plans.reuse import new_work_path
from ordermill.queries.inputs import InputTables
from ordermill.schemas import (
    MESSAGE_SCHEMA,
    ORDER_COLUMNS,
    MESSAGE_POSITION_COLUMNS,
    RECEIVED_ORDER_SCHEMA,
    SALES_GROUP_COLUMNS,
    SALES_TOTAL_SCHEMA,
)
from ordermill.sinks.keyed import KeyedTable
from ordermill.sinks.order_store import ParquetOrderStore
from ordermill.sinks.tables import BatchTable
from ordermill.sources.topics import FolderTopic
from ordermill.streaming import consumer
from ordermill.streaming.consumer import OrderConsumer, build_order_stream
from ordermill.streaming.hourly_sales import HourlySales
from ordermill.streaming.lag import LagMonitor
from ordermill.streaming.latest_sales import LatestOrderSales
from ordermill.streaming.logs import ErrorCounts, FailureAlerts
from ordermill.streaming.redeliveries import DistinctOrders
from ordermill.streaming.runner import Schedule, start, await_queries
from ordermill.streaming.sessions import CustomerSessions
from ordermill.streaming.votes import EarlyVotes, VoteTally


def source_order_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the order topic from the earliest offset and return the raw messages."""
    work_dir, schedule = _prepare_run(spark, "source_order_topic")
    sink = BatchTable(spark, f"{work_dir}/messages", MESSAGE_SCHEMA)
    messages = InputTables(spark, data_dir).order_topic().stream(spark)
    await_queries(start("capture", messages, sink.append, schedule))
    return sink.read().drop("batch_id")


def stream_append_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every streamed message to a table of parsed orders and return its rows."""
    work_dir, schedule = _prepare_run(spark, "stream_append_orders")
    sink = BatchTable(spark, f"{work_dir}/orders", RECEIVED_ORDER_SCHEMA)
    orders = build_order_stream(InputTables(spark, data_dir).stream("order_messages"))
    await_queries(
        start("append_orders", orders.select(*sink.columns), sink.append, schedule)
    )
    return sink.read().select(*MESSAGE_POSITION_COLUMNS, *ORDER_COLUMNS)


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by on-time status to show that the watermark drops no rows."""
    work_dir, schedule = _prepare_run(spark, "stream_watermark")
    schema = "on_time boolean, message_count bigint"
    sink = KeyedTable(spark, f"{work_dir}/counts", schema, ["on_time"])
    orders = build_order_stream(InputTables(spark, data_dir).stream("order_messages"))
    counts = orders.groupBy(is_on_time().alias("on_time")).agg(
        count("*").alias("message_count")
    )
    await_queries(start("watermark", counts, sink.upsert, schedule))
    return sink.read()


def stream_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the running sales total per source and state, without history."""
    inputs = InputTables(spark, data_dir)
    work_dir, schedule = _prepare_run(spark, "stream_running_sales")
    sink = KeyedTable(
        spark, f"{work_dir}/totals", SALES_TOTAL_SCHEMA, SALES_GROUP_COLUMNS
    )
    topic = inputs.order_topic()
    orders = build_order_stream(topic.stream(spark))
    totals = sales.aggregate_streaming_sales(
        orders, inputs.customers(), lambda: topic.recent(spark)
    )
    await_queries(
        start("running_sales", totals.filter("NOT is_tally"), sink.upsert, schedule)
    )
    return sink.read()


def stream_order_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed orders into an empty store and return the stored orders."""
    work_dir, schedule = _prepare_run(spark, "stream_order_store")
    store = ParquetOrderStore(spark, f"{work_dir}/orders")
    orders = build_order_stream(InputTables(spark, data_dir).stream("order_messages"))
    await_queries(
        consumer.start_order_store(
            orders, store, f"{work_dir}/keyless_messages", schedule
        )
    )
    return store.orders()


def stream_into_existing_store(
    spark: SparkSession,
    data_dir: str,
    backlog_end: datetime = datetime(2025, 3, 8, tzinfo=UTC),
) -> DataFrame:
    """Seed a store, merge a backlog, stream the rest and return each order with its writer."""
    inputs = InputTables(spark, data_dir)
    work_dir, schedule = _prepare_run(spark, "stream_into_existing_store")
    store = ParquetOrderStore(spark, f"{work_dir}/orders")
    rejects_path = f"{work_dir}/keyless_messages"
    is_backlog = col("msg_time") < backlog_end
    seed_store(inputs.stored_orders(), store)
    upsert_orders(inputs.orders().filter(is_backlog), store, rejects_path)
    orders = build_order_stream(inputs.stream("order_messages").filter(~is_backlog))
    await_queries(consumer.start_order_store(orders, store, rejects_path, schedule))
    return store.read().select(*ORDER_COLUMNS, "written_by")


def stream_sales_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's running totals to a changelog and return the latest row per group."""
    return _run_sales_changelog(
        InputTables(spark, data_dir), customer_matching="number"
    )


def stream_text_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current changelog totals, joining on customer ids as exact strings."""
    totals = _run_sales_changelog(
        InputTables(spark, data_dir), customer_matching="text"
    )
    return totals.select(*SALES_GROUP_COLUMNS, "total_sum_amount")


def stream_order_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer end to end and return totals from both the changelog and the store."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_path(spark, "stream_order_consumer")
    job = OrderConsumer.in_folder(
        inputs.order_topic(), inputs.customers(), work_dir, catch_up=True
    )
    job.run()
    return job.summary()


def order_files_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order files to a topic, consume it and return the changelog and store totals."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_path(spark, "order_files_to_sales")
    topic = FolderTopic(f"{work_dir}/topic")
    lines_path = inputs.path("order_file_lines")
    publish_order_files(
        spark, lines_path, topic, f"{work_dir}/malformed_lines", "parquet"
    )
    job = OrderConsumer.in_folder(topic, inputs.customers(), work_dir, catch_up=True)
    job.run()
    return job.summary()


def stream_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer end to end and return each sink's consumer lag after every batch."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_path(spark, "stream_consumer_lag")
    topic = inputs.order_topic()
    monitor = LagMonitor(spark, topic, f"{work_dir}/lag")
    OrderConsumer.in_folder(topic, inputs.customers(), work_dir, catch_up=True).run(
        monitor
    )
    return monitor.records()


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales per source and state, routing late orders to a separate output."""
    inputs = InputTables(spark, data_dir)
    work_dir, schedule = _prepare_run(spark, "stream_hourly_sales")
    job = HourlySales(spark, work_dir)
    await_queries(
        job.start(inputs.stream("order_messages"), inputs.customers(), schedule)
    )
    return job.totals()


def stream_latest_order_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals that count only the latest version of each order."""
    inputs = InputTables(spark, data_dir)
    work_dir, schedule = _prepare_run(spark, "stream_latest_order_sales")
    job = LatestOrderSales(spark, work_dir)
    await_queries(
        job.start(inputs.stream("order_messages"), inputs.customers(), schedule)
    )
    return job.totals()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact redeliveries from the order stream and return the deduplicated orders."""
    work_dir, schedule = _prepare_run(spark, "stream_drop_redeliveries")
    job = DistinctOrders(spark, f"{work_dir}/orders")
    await_queries(
        job.start(InputTables(spark, data_dir).stream("order_messages"), schedule)
    )
    return job.orders().select(*MESSAGE_POSITION_COLUMNS, *ORDER_COLUMNS)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed orders by customer and return the sessions."""
    work_dir, schedule = _prepare_run(spark, "stream_customer_sessions")
    job = CustomerSessions(spark, f"{work_dir}/sessions")
    await_queries(
        job.start(InputTables(spark, data_dir).stream("order_messages"), schedule)
    )
    return job.sessions()


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor access logs for failures in five-minute windows and return the active alerts."""
    work_dir, schedule = _prepare_run(spark, "stream_failure_alerts")
    job = FailureAlerts(spark, f"{work_dir}/alerts")
    await_queries(
        job.start(InputTables(spark, data_dir).stream("access_log_lines"), schedule)
    )
    return job.alerts()


def stream_app_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link board's application logs and return hourly counts per error message."""
    work_dir, schedule = _prepare_run(spark, "stream_app_error_counts")
    job = ErrorCounts(spark, f"{work_dir}/counts")
    await_queries(
        job.start(InputTables(spark, data_dir).stream("app_log_lines"), schedule)
    )
    return job.counts()


def stream_vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream votes, deduplicate redelivered requests and return the points per link."""
    work_dir, schedule = _prepare_run(spark, "stream_vote_tally")
    job = VoteTally(spark, f"{work_dir}/points")
    await_queries(
        job.start(InputTables(spark, data_dir).stream("link_votes"), schedule)
    )
    return job.points()


def stream_early_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the post and vote streams and return each post's first-hour vote count."""
    inputs = InputTables(spark, data_dir)
    work_dir, schedule = _prepare_run(spark, "stream_early_votes")
    job = EarlyVotes(spark, work_dir)
    await_queries(
        job.start(
            inputs.stream("link_submissions"), inputs.stream("link_votes"), schedule
        )
    )
    return job.counts()


def _run_sales_changelog(inputs: InputTables, customer_matching: str) -> DataFrame:
    spark, topic = inputs.spark, inputs.order_topic()
    work_dir, schedule = _prepare_run(spark, "sales_changelog")
    changelog = parquet_changelog(spark, f"{work_dir}/sales_changelog")
    queries = consumer.start_sales_changelog(
        build_order_stream(topic.stream(spark)),
        inputs.customers(),
        changelog,
        schedule,
        lambda: topic.recent(spark),
        customer_matching,
    )
    await_queries(queries)
    return sales.get_current_totals(changelog.read())


def _prepare_run(spark: SparkSession, purpose: str) -> tuple[str, Schedule]:
    work_dir = new_work_path(spark, purpose)
    return work_dir, Schedule(f"{work_dir}/checkpoints", catch_up=True)
