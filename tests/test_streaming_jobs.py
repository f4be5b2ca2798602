"""Verify that each streaming job matches the batch result despite shuffled input and a restart."""

import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from ordermill.commands import STREAMING_JOBS
from ordermill.operators.customers import with_customer_number
from ordermill.operators.orders import type_orders
from ordermill.queries import sql
from ordermill.schemas import (
    INPUT_TABLE_SCHEMAS,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    TIMESTAMPED_LINE_SCHEMA,
)
from ordermill.sources.folders import stream_parquet
from ordermill.sources.tables import read_table
from ordermill.streaming.corrections import stream_order_changes
from ordermill.streaming.held_orders import HeldOrderSales
from ordermill.streaming.latest_sales import LatestOrderSales
from ordermill.streaming.logs import ErrorCounts, FailureAlerts
from ordermill.streaming.redeliveries import DistinctOrders
from ordermill.streaming.runner import Schedule, await_queries
from ordermill.streaming.sessions import CustomerSessions
from tests.builders import (
    timestamp_at,
    customers,
    append_parquet_file,
    make_df,
    make_message_rows,
    make_order_payload,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_rows, run_sql

TABLE_BY_INPUT = {
    "orders": "order_messages",
    "submissions": "link_submissions",
    "votes": "link_votes",
    "access_logs": "access_log_lines",
    "app_logs": "app_log_lines",
}
# Maps each job to its result reader and the SQL statement that the result must match.
RESULTS = {
    "hourly_sales": (lambda job: job.totals(), "hourly_sales"),
    "latest_order_sales": (lambda job: job.totals(), "latest_order_sales"),
    "distinct_orders": (
        lambda job: job.orders().select("order_id", "total"),
        "distinct_orders",
    ),
    "customer_sessions": (lambda job: job.sessions(), "customer_sessions"),
    "failure_alerts": (lambda job: job.alerts(), "failure_alerts"),
    "error_counts": (lambda job: job.counts(), "error_counts"),
    "vote_tally": (lambda job: job.points(), "link_points"),
    "early_votes": (lambda job: job.counts(), "early_votes"),
}


@contextmanager
def inject_failure_after_second_batch(monkeypatch):
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, write_then_fail)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("name", RESULTS)
def test_matches_batch_result_with_shuffled_input_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job_class, *input_names = STREAMING_JOBS[name]

    def prepare_input(input_name):
        if input_name == "customers":
            return read_table(spark, awkward_dir, "shop_customers")
        table = TABLE_BY_INPUT[input_name]
        rows = collect_rows(pq.read_table(f"{awkward_dir}/{table}.parquet"))
        random.Random(3).shuffle(rows)
        for file_index in range(3):
            append_parquet_file(
                tmp_path / table, rows[file_index::3], INPUT_TABLE_SCHEMAS[table]
            )
        return stream_parquet(
            spark, str(tmp_path / table), INPUT_TABLE_SCHEMAS[table], files_per_batch=1
        )

    input_dfs = list(map(prepare_input, input_names))
    schedule = Schedule(f"{tmp_path}/checkpoints", catch_up=True)
    with inject_failure_after_second_batch(monkeypatch):
        await_queries(
            job_class(spark, f"{tmp_path}/output").start(*input_dfs, schedule)
        )
    job = job_class(spark, f"{tmp_path}/output")
    await_queries(job.start(*input_dfs, schedule))

    read_result, statement_name = RESULTS[name]
    assert_matches_sql(
        read_result(job), sql.load_statement(statement_name), awkward_dir
    )
    if name == "hourly_sales":
        on_time_counts = dict(
            collect_rows(run_sql(sql.load_statement("on_time_counts"), awkward_dir))
        )
        assert job.late_messages().count() == on_time_counts[False]


def test_deduplication_state_stores_each_message_once_across_batches(spark, tmp_path):
    job = DistinctOrders(spark, f"{tmp_path}/orders")
    for batch_index, order_ids in enumerate(
        [[*range(50)] * 4, [*range(25, 75)] * 4, [0]]
    ):
        payloads = [make_order_payload(order_id=order_id) for order_id in order_ids]
        append_parquet_file(
            tmp_path / "topic",
            make_message_rows(payloads, 1000 * batch_index),
            MESSAGE_SCHEMA,
        )
        messages_df = stream_parquet(
            spark, f"{tmp_path}/topic", MESSAGE_SCHEMA, files_per_batch=1
        )
        queries = job.start(messages_df, Schedule(str(tmp_path), catch_up=True))
        await_queries(queries)

    state_operators = queries["distinct_orders"].lastProgress.stateOperators
    assert sorted(operator.numRowsTotal for operator in state_operators) == [1, 75]
    assert_rows(
        job.orders().select("order_id"), [(str(order_id),) for order_id in range(75)]
    )


def test_successive_corrections_keep_only_latest_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ordermill.sinks.keyed.COMPACTION_CHECK_INTERVAL", 2)
    # One message per batch, as (offset, order id, customer id, total). The last is stale.
    for offset, order_id, customer_id, total in [
        (0, 2, 7, 0.1),
        (1, 1, 7, 1e20),
        (2, 1, 8, 5),
        (4, 1, 7, 0.2),
        (3, 1, 8, 9),
    ]:
        payload = make_order_payload(
            order_id=order_id, customer_id=customer_id, total=total
        )
        append_parquet_file(
            tmp_path / "topic", make_message_rows([payload], offset), MESSAGE_SCHEMA
        )
    job = LatestOrderSales(spark, f"{tmp_path}/sales")
    messages_df = stream_parquet(
        spark, f"{tmp_path}/topic", MESSAGE_SCHEMA, files_per_batch=1
    )
    customers_df = customers(spark, ("7", "A", None), ("8", "B", None))
    await_queries(
        job.start(messages_df, customers_df, Schedule(str(tmp_path), catch_up=True))
    )
    assert collect_rows(job.totals()) == [("A", None, 2, 0.3)]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_retracts_oversized_total_without_precision_loss(
    spark, tmp_path, files_per_batch
):
    for offset, (order_id, total) in enumerate([(2, 2e15), (1, 1e40), (1, 5)]):
        payload = make_order_payload(order_id=order_id, total=total)
        append_parquet_file(
            tmp_path / "topic", make_message_rows([payload], offset), MESSAGE_SCHEMA
        )
    job = LatestOrderSales(spark, f"{tmp_path}/sales")
    messages_df = stream_parquet(
        spark, f"{tmp_path}/topic", MESSAGE_SCHEMA, files_per_batch
    )
    customers_df = customers(spark, ("7", "A", None))
    await_queries(
        job.start(messages_df, customers_df, Schedule(str(tmp_path), catch_up=True))
    )
    assert collect_rows(job.totals()) == [("A", None, 2, 2e15 + 5)]


def test_corrections_avoid_current_timestamp_and_log_jobs_use_rocksdb(
    spark, tmp_path, capsys
):
    append_parquet_file(
        tmp_path / "topic", make_message_rows([make_order_payload()]), MESSAGE_SCHEMA
    )
    orders_df = with_customer_number(
        type_orders(stream_parquet(spark, f"{tmp_path}/topic", MESSAGE_SCHEMA))
    )
    stream_order_changes(orders_df).explain(extended=True)
    assert "current_timestamp" not in capsys.readouterr().out

    append_parquet_file(
        tmp_path / "lines",
        [("a.log", 1, "level=error", timestamp_at())],
        TIMESTAMPED_LINE_SCHEMA,
    )
    lines_df = stream_parquet(spark, f"{tmp_path}/lines", TIMESTAMPED_LINE_SCHEMA)
    for job in (
        FailureAlerts(spark, f"{tmp_path}/a"),
        ErrorCounts(spark, f"{tmp_path}/b"),
    ):
        queries = job.start(lines_df, Schedule(str(tmp_path), catch_up=True))
        await_queries(queries)
        (query,) = queries.values()
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )


@pytest.mark.usefixtures("large_data_plans")
def test_counts_held_orders_exactly_once_after_failure_and_customer_refresh(
    spark, tmp_path, monkeypatch
):
    # Each batch's orders as (customer id, total).
    for batch_index, batch in enumerate(
        [[(7, 1), (8, 2), ("guest", 4)], [(8, 8), (9, 16)], [(7, 32)]]
    ):
        payloads = [
            make_order_payload(customer_id=customer_id, total=total)
            for customer_id, total in batch
        ]
        append_parquet_file(
            tmp_path / "topic",
            make_message_rows(payloads, 10 * batch_index),
            MESSAGE_SCHEMA,
        )
    messages_df = stream_parquet(
        spark, f"{tmp_path}/topic", MESSAGE_SCHEMA, files_per_batch=1
    )

    def run_job(*customer_records):
        job = HeldOrderSales(spark, f"{tmp_path}/sales")
        schedule = Schedule(str(tmp_path), catch_up=True)
        await_queries(
            job.start(messages_df, customers(spark, *customer_records), schedule)
        )
        return job

    with inject_failure_after_second_batch(monkeypatch):
        run_job(("7", "Old", None))
    job = run_job(("7", "Moved", None), ("8", "New", None))
    unchanged_totals = [("Old", None, 1, 1.0, 0, 0.0), ("Moved", None, 1, 32.0, 0, 0.0)]
    assert_rows(job.totals(), [*unchanged_totals, ("New", None, 2, 10.0, 2, 10.0)])

    job = run_job(("8", "Moved", None), ("9", "New", None))
    assert_rows(job.totals(), [*unchanged_totals, ("New", None, 3, 26.0, 3, 26.0)])
    assert_rows(job.waiting().select("customer_id"), [("guest",)])


def test_order_between_two_sessions_merges_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ordermill.sinks.keyed.COMPACTION_CHECK_INTERVAL", 2)
    job = CustomerSessions(spark, str(tmp_path))
    schema = "customer_number bigint, created_at timestamp, total double"
    batches = [[0, 60, 90.001], [], [30], [60, 200]]
    for batch_id, minutes in enumerate(batches):
        orders = [(7, timestamp_at(minutes=minute), 1.0) for minute in minutes]
        job.apply(make_df(spark, orders, schema), batch_id)
    session_windows = [(0, 60, 4), (90.001, 90.001, 1), (200, 200, 1)]
    expected = [
        (7, timestamp_at(minutes=start), timestamp_at(minutes=end), count, float(count))
        for start, end, count in session_windows
    ]
    assert_rows(job.sessions(), expected)


@pytest.mark.parametrize(("lateness", "standing"), [(None, 0), ("1 hour", 5)])
def test_late_lines_retract_alert_unless_window_is_closed(
    spark, tmp_path, lateness, standing
):
    def make_request_logs(count, timestamp, status):
        line = f"{timestamp.isoformat()} level=info method=GET url=/ status={status} duration=1ms"
        return [("a.log", line_number, line) for line_number in range(count)]

    next_day_logs = make_request_logs(1, timestamp_at(days=1), 200)
    for batch in (
        make_request_logs(3, timestamp_at(), 500),
        next_day_logs,
        next_day_logs,
        make_request_logs(27, timestamp_at(), 200),
    ):
        append_parquet_file(tmp_path / "lines", batch, LINE_SCHEMA)
    job = FailureAlerts(spark, f"{tmp_path}/alerts")
    lines_df = stream_parquet(
        spark, f"{tmp_path}/lines", LINE_SCHEMA, files_per_batch=1
    )
    await_queries(job.start(lines_df, Schedule(str(tmp_path), catch_up=True), lateness))
    assert job.alerts().count() == standing
