"""Tests for query columns with no exact SQL equivalent: serialized JSON, timestamps, estimates."""

import json
import math
from collections import Counter, defaultdict

import pytest

from ordermill.queries import (
    link_board,
    order_audits,
    order_feed,
    sales_totals,
    server_logs,
    sql,
    streams,
)
from ordermill.schemas import ORDER_COLUMNS, MESSAGE_POSITION_COLUMNS, WIRE_FIELDS
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_dicts,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_named_query(name, data_dir):
    return collect_dicts(run_sql(sql.load_statement(name), data_dir))


def test_published_messages_match_source_file_fields(spark, data_dir):
    published = collect_rows(order_feed.publish_order_files(spark, data_dir))
    expected = [
        tuple(map(line.get, WIRE_FIELDS))
        for line in run_named_query("file_orders", data_dir)
    ]
    assert Counter(row[:-1] for row in published) == Counter(expected)
    for *fields, payload in published:
        assert list(json.loads(payload).items()) == list(zip(WIRE_FIELDS, fields))


def test_republished_messages_match_stored_orders(spark, data_dir):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    stored = collect_rows(run_sql("FROM stored_orders", data_dir))
    expected = [tuple(map(nullify_non_finite, row)) for row in stored]
    assert_rows(
        order_feed.republish_stored_orders(spark, data_dir).drop("payload"), expected
    )


def test_resends_latest_line_of_each_undelivered_order(spark, data_dir):
    delivered_ids = {
        message["order_id"] for message in run_named_query("wire_fields", data_dir)
    } | {None}
    undelivered = defaultdict(list)
    for line in run_named_query("file_orders", data_dir):
        if line["order_id"] not in delivered_ids:
            undelivered[line["order_id"]].append(
                (line.pop("file_name"), line.pop("line_no"), line)
            )

    resent = collect_rows(order_feed.resend_undelivered_orders(spark, data_dir))
    assert sorted(row[0] for row in resent) == sorted(undelivered)
    for order_id, file_name, line_no, line_count, payload in resent:
        assert (file_name, line_no, json.loads(payload)) == max(undelivered[order_id])
        assert line_count == len(undelivered[order_id])


def test_post_messages_match_accepted_posts(spark, data_dir):
    posts = {
        post.pop("request_id"): post
        for post in run_named_query("judged_posts", data_dir)
    }
    for request_id, reason, *link_fields, payload in collect_rows(
        link_board.post_links(spark, data_dir)
    ):
        post = posts.pop(request_id)
        assert reason == post["reject_reason"]
        if reason:
            assert [*link_fields, payload] == [None] * 4
        else:
            assert link_fields == [
                post["link_id"],
                post["normal_url"],
                post["clean_title"],
            ]
            assert json.loads(payload) == dict(zip(("ID", "URL", "Title"), link_fields))
    assert not posts


@pytest.mark.parametrize(
    "query", [sales_totals.stamp_batch, streams.stream_sales_changelog]
)
def test_totals_with_batch_metadata_match_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    totals_df = result_df.dropna(subset=["processed_at", "batch_id"]).drop(
        "processed_at", "batch_id"
    )
    assert_matches_sql(totals_df, sql.load_statement("sales_totals"), sample_dir)


def test_jdbc_sink_appends_totals_once_per_run(spark, data_dir):
    result_df = sales_totals.sink_jdbc_append(spark, data_dir)
    expected = [
        (
            source,
            state,
            None if amount is None or not math.isfinite(amount) else amount,
            batch_id,
        )
        for source, state, amount in (
            row.values() for row in run_named_query("sales_totals", data_dir)
        )
        for batch_id in (0, 1)
    ]
    assert_rows(result_df.drop("processed_at"), expected)
    (_, first_ts), (_, second_ts) = sorted(
        set(collect_rows(result_df.select("batch_id", "processed_at")))
    )
    assert first_ts <= second_ts


def test_order_files_reach_both_consumer_sinks(spark, sample_dir):
    messages_sql = """
        SELECT 0::BIGINT AS msg_partition,
               row_number() OVER (ORDER BY file_name, line_no) AS msg_offset,
               TIMESTAMPTZ '2025-03-15' AS msg_time, encode(to_json(line)::VARCHAR) AS payload
        FROM ({lines}) AS line
    """.format(lines=sql.load_statement("file_orders"))
    statement = f"WITH order_messages AS ({messages_sql}) FROM ({sql.load_statement('totals_and_store')})"
    assert_matches_sql(
        streams.order_files_to_sales(spark, sample_dir), statement, sample_dir
    )


def test_stream_deduplicates_redelivered_payloads(spark, sample_dir):
    keyed_messages = [
        msg for msg in run_named_query("typed_messages", sample_dir) if msg["order_id"]
    ]
    by_position = {
        (msg["msg_partition"], msg["msg_offset"]): msg for msg in keyed_messages
    }
    deduplicated = streams.stream_drop_redeliveries(spark, sample_dir).toArrow()
    retained = [by_position[row[:2]] for row in collect_rows(deduplicated)]
    assert sorted(msg["payload"] for msg in retained) == sorted(
        {msg["payload"] for msg in keyed_messages}
    )
    assert_rows(
        deduplicated,
        [
            tuple(map(msg.get, MESSAGE_POSITION_COLUMNS + ORDER_COLUMNS))
            for msg in retained
        ],
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations = defaultdict(list)
    for request in run_named_query("valid_requests", data_dir):
        hour = request["ts"].replace(minute=0, second=0, microsecond=0)
        durations[hour, request["method"]].append(request["duration_ms"])

    result_df = server_logs.approx_latency_quantiles(spark, data_dir)
    for hour, method, count, *estimates in collect_rows(result_df):
        values = sorted(durations.pop((hour, method)))
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not durations


def test_hot_keys_are_detected_with_counts_within_tolerance(spark, data_dir):
    messages = run_named_query("typed_messages", data_dir)
    exact_counts = Counter(
        (key_type, str(message[column]))
        for message in messages
        for key_type, column in (
            ("customer", "customer_number"),
            ("product", "product_id"),
        )
        if message[column] is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(order_audits.approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(messages)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * len(messages)
        assert abs(estimate - exact_counts[key]) <= math.ceil(0.002 * len(messages))
