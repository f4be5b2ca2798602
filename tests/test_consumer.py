"""Tests for the order consumer: per-batch changelog output, failures, restarts and lag."""

from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql.streaming import DataStreamWriter
from ordermill.jobs.orders import upsert_orders
from ordermill.operators.orders import type_orders
from ordermill.schemas import MESSAGE_SCHEMA
from ordermill.sinks.order_store import ParquetOrderStore
from ordermill.sources.topics import FolderTopic
from ordermill.streaming.consumer import (
    OrderConsumer,
    build_order_stream,
    start_order_store,
    start_sales_changelog,
)
from ordermill.streaming.lag import LagMonitor
from ordermill.streaming.runner import Schedule, stop, await_queries
from tests.builders import (
    customers,
    append_parquet_file,
    make_message_rows,
    messages,
    make_order_payload,
)
from tests.comparison import assert_rows

# Orders in each batch, as (order_id, customer_id, created_at, total) tuples.
BATCHES = [
    [(1, 7, "2025-03-05", 1), (2, 8, "2025-03-05", 2)],
    [(3, 8, "2025-03-06", None), (4, 99, "2025-03-06", 1000)],
    [(1, "7.0", "2020-01-01", 10), (None, 7, None, 100)],
    [(5, 9, "2025-03-09", 5)],
]
CHANGELOG = [
    ("Search", "TX", 1.0, 0),
    ("Referral", "CA", 2.0, 0),
    ("Referral", "CA", 2.0, 1),
    ("Search", "TX", 111.0, 2),
    ("Search", None, 10.0, 3),
]
EXPECTED_SUMMARY = [
    ("Search", "TX", 111.0, 1, 10.0),
    ("Referral", "CA", 2.0, 2, 2.0),
    ("Search", None, 10.0, 2, 10.0),
]


@pytest.fixture
def consumer(spark, tmp_path):
    duplicate_customers = [("9", "Search", None)] * 2
    customers_df = customers(
        spark, ("7", "Search", "TX"), ("8", "Referral", "CA"), *duplicate_customers
    )
    topic = FolderTopic(f"{tmp_path}/topic", batch_limit=1)
    return OrderConsumer.in_folder(topic, customers_df, str(tmp_path), catch_up=True)


def send_batches(consumer, batch_indices):
    for batch_index in batch_indices:
        payloads = [
            make_order_payload(
                order_id=order_id,
                customer_id=customer_id,
                created_at=created_at,
                total=total,
            )
            for order_id, customer_id, created_at, total in BATCHES[batch_index]
        ]
        append_parquet_file(
            consumer.topic.path,
            make_message_rows(payloads, 200 * batch_index),
            MESSAGE_SCHEMA,
        )


def inject_failure_after_write(monkeypatch, sink, method_name, failing_batch_id):
    original_write = getattr(sink, method_name)

    def write_then_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(sink, method_name, write_then_fail)


@pytest.mark.usefixtures("large_data_plans")
def test_each_batch_appends_cumulative_totals_for_updated_groups(consumer):
    send_batches(consumer, range(4))
    append_parquet_file(consumer.topic.path, [], MESSAGE_SCHEMA)
    consumer.run()
    assert_rows(consumer.changelog.read().drop("processed_at"), CHANGELOG)
    assert_rows(consumer.summary(), EXPECTED_SUMMARY)
    assert_rows(
        consumer.store.orders().select("order_id"),
        [(order_id,) for order_id in "12345"],
    )


def test_store_processes_first_batch_immediately_with_one_minute_trigger(
    spark, consumer
):
    send_batches(consumer, [0])
    trigger_patch = mock.patch.object(
        DataStreamWriter, "trigger", autospec=True, side_effect=DataStreamWriter.trigger
    )
    schedule = Schedule(consumer.schedule.checkpoints)
    orders_df = build_order_stream(consumer.topic.stream(spark))
    with trigger_patch as mock_trigger:
        queries = start_order_store(
            orders_df, consumer.store, consumer.rejects_path, schedule
        )
    try:
        while not queries["order_store"].recentProgress:
            queries["order_store"].awaitTermination(1)
    finally:
        stop(queries)
    assert mock_trigger.call_args.kwargs == {"processingTime": "1 minute"}
    assert consumer.store.orders().count() == 2


def test_watermark_trails_max_event_time_by_one_hour(spark, consumer):
    send_batches(consumer, range(2))
    orders_df = build_order_stream(consumer.topic.stream(spark))
    queries = start_sales_changelog(
        orders_df, consumer.customers, consumer.changelog, consumer.schedule
    )
    await_queries(queries)
    event_time = queries["sales_changelog"].lastProgress.eventTime
    assert event_time["watermark"] == "2025-03-04T23:00:00.000Z"


def test_interleaved_batch_and_streaming_upserts_preserve_all_rows(
    spark, consumer, tmp_path
):
    for batch_id, order_id in enumerate("AB"):
        backlog_df = type_orders(
            messages(spark, [make_order_payload(order_id=order_id), b"keyless"])
        )
        store = ParquetOrderStore(spark, f"{tmp_path}/orders")
        upsert_orders(backlog_df, store, consumer.rejects_path, batch_id=batch_id)
        send_batches(consumer, [2 + batch_id])
        consumer.run()
    expected_writers = [
        ("A", "merge"),
        ("1", "stream"),
        ("B", "merge"),
        ("5", "stream"),
    ]
    assert_rows(
        consumer.store.read().select("order_id", "written_by"), expected_writers
    )
    assert spark.read.parquet(consumer.rejects_path).count() == 3


@pytest.mark.usefixtures("large_data_plans")
def test_text_matching_joins_on_exact_customer_id(spark, consumer, caplog):
    customer_ids = ["C-17", 7, "c-17", " 7", 7.0, "007", "", None]
    payloads = [
        make_order_payload(order_id=n, customer_id=key, total=2**n)
        for n, key in enumerate(customer_ids)
    ]
    append_parquet_file(
        consumer.topic.path, make_message_rows(payloads), MESSAGE_SCHEMA
    )
    customer_rows = [
        ("C-17", "A", None),
        ("C-17", None, None),
        ("7", "A", None),
        ("", "B", None),
    ]
    consumer = replace(
        consumer, customers=customers(spark, *customer_rows), customer_matching="text"
    )
    consumer.run()
    assert_rows(
        consumer.summary(), [("A", None, 3.0, 2, 3.0), (None, None, 1.0, 1, 1.0)]
    )
    assert consumer.unmatched_messages() == 6
    assert "6 of 8 messages have no customer" in caplog.text


def test_lag_returns_to_zero_after_unmonitored_batch(spark, consumer, tmp_path):
    send_batches(consumer, [0])
    consumer.run()
    send_batches(consumer, [1])
    monitor = LagMonitor(spark, consumer.topic, f"{tmp_path}/lag")
    consumer.run(monitor)
    lag_df = monitor.records().select("batch_id", "consumed_messages", "lag_messages")
    assert_rows(lag_df, [(0, 2, 2), (1, 4, 0)] * 2)


def test_lag_is_recorded_per_batch_and_sink_across_restart(
    spark, consumer, tmp_path, caplog
):
    for batch_indices in (range(3), [3]):
        send_batches(consumer, batch_indices)
        monitor = LagMonitor(spark, consumer.topic, f"{tmp_path}/lag")
        consumer.run(monitor)

    expected_lags = [
        (0, 2, 4, 400.0, True),
        (1, 4, 2, 200.0, False),
        (2, 6, 0, 0.0, False),
        (3, 7, 0, 0.0, False),
    ]
    assert_rows(
        monitor.records().select(
            "output",
            "batch_id",
            "consumed_messages",
            "lag_messages",
            "lag_seconds",
            "is_behind",
        ),
        [
            (sink, *lag)
            for sink in ("order_store", "sales_changelog")
            for lag in expected_lags
        ],
    )
    assert caplog.text.count("4 messages and 400 s behind") == 2


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("recent_orders", [0, 500])
def test_large_customer_table_is_not_shuffled_per_batch(
    spark, consumer, capsys, recent_orders
):
    send_batches(consumer, [0])
    recent_df = messages(spark, [make_order_payload(customer_id=7)] * recent_orders)
    orders_df = build_order_stream(consumer.topic.stream(spark))
    queries = start_sales_changelog(
        orders_df,
        consumer.customers,
        consumer.changelog,
        consumer.schedule,
        lambda: recent_df,
    )
    await_queries(queries)
    queries["sales_changelog"].explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and ("_salt" in plan) == bool(recent_orders)
    assert plan.count("Exchange") == 2
    assert_rows(consumer.changelog.read().drop("processed_at"), CHANGELOG[:2])
