"""Tests for the batch jobs: outputs, rejected records and idempotency.

All names and malformed lines are synthetic.
"""

import json

import pytest

from ordermill.jobs import orders, publish
from ordermill.jobs.customers import CustomerTable
from ordermill.operators.orders import type_orders
from ordermill.schemas import (
    CUSTOMER_RECORD_SCHEMA,
    LINE_SCHEMA,
    ORDER_SCHEMA,
    WIRE_FIELDS,
)
from ordermill.sinks.order_store import ParquetOrderStore
from ordermill.sinks.tables import BatchTable
from ordermill.sources.topics import FolderTopic
from tests.builders import (
    timestamp_at,
    customers,
    make_df,
    messages,
    make_order_payload,
)
from tests.comparison import assert_rows, collect_rows


def make_stored_orders_df(spark, *orders):
    """Build a stored orders DataFrame from (order_id, created_at, total) tuples."""
    rows = [
        (order_id, created_at, "1", 1, None, None, total, None, "7")
        for order_id, created_at, total in orders
    ]
    return make_df(spark, rows, ORDER_SCHEMA)


def make_csv_lines_df(spark, *lines):
    return make_df(
        spark,
        [("a.csv", *line) for line in enumerate(["header", *lines], 1)],
        LINE_SCHEMA,
    )


def test_publish_reports_and_quarantines_malformed_lines(spark, tmp_path):
    valid_line = '"W""1",2025-03-01,,"", 2 ,NaN,5" nail,"1,204.50",7'
    malformed_lines = ["1,2", '1,"2,3,4,5,6,7,8,9', valid_line + ",extra"]
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(WIRE_FIELDS), valid_line, "", valid_line, *malformed_lines])
    )
    topic = FolderTopic(f"{tmp_path}/topic")

    for _ in range(2):
        actual = publish.publish_order_files(
            spark, f"{tmp_path}/a.csv", topic, f"{tmp_path}/rejects"
        )
        assert actual == publish.PublishReport(published=2, set_aside=3)
    expected_values = [
        'W"1',
        "2025-03-01",
        None,
        None,
        " 2 ",
        "NaN",
        '5" nail',
        "1,204.50",
        "7",
    ]
    actual = [
        list(json.loads(row[3]).items()) for row in collect_rows(topic.read(spark))
    ]
    assert actual == [list(zip(WIRE_FIELDS, expected_values))] * 2
    rejected_df = BatchTable(spark, f"{tmp_path}/rejects", LINE_SCHEMA).read()
    assert_rows(rejected_df.select("line_no", "line"), enumerate(malformed_lines, 5))


@pytest.mark.usefixtures("large_data_plans")
def test_publish_preserves_per_key_ordering_with_parallel_reads(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    for day in range(1, 4):
        lines = [f"{i % 5},,,,,,,{day}.{i}," for i in range(day * 10)]
        (tmp_path / "drop" / f"day-{day}.csv").write_text("\n".join(["header", *lines]))
    topic = FolderTopic(f"{tmp_path}/topic")
    store = ParquetOrderStore(spark, f"{tmp_path}/store")
    publish.publish_order_files(spark, f"{tmp_path}/drop", topic, f"{tmp_path}/rejects")

    store.upsert(type_orders(topic.read(spark)), 0)
    expected_totals = zip("01234", (3.25, 3.26, 3.27, 3.28, 3.29))
    assert_rows(store.orders().select("order_id", "total"), expected_totals)


def test_resend_publishes_each_missing_order_once(spark, tmp_path):
    lines_df = make_csv_lines_df(
        spark, "1,,,,,,,1,", "2,,,,,,,1,", "2,,,,,,,2,", ",,,,,,,3,"
    )
    topic = FolderTopic(str(tmp_path))
    topic.publish(
        messages(
            spark, [make_order_payload(order_id=1), make_order_payload(order_id=2)[:-1]]
        )
    )

    [(*resent_fields, payload)] = collect_rows(
        publish.resend_undelivered(lines_df, topic.read(spark), topic)
    )
    assert (resent_fields, json.loads(payload)["total"]) == (["2", "a.csv", 4, 2], "2")
    assert publish.resend_undelivered(lines_df, topic.read(spark), topic).isEmpty()
    assert topic.read(spark).count() == 3


def test_repeated_upsert_leaves_orders_unchanged(spark, tmp_path):
    store = ParquetOrderStore(spark, f"{tmp_path}/store")
    store.seed(
        make_stored_orders_df(
            spark, ("1", timestamp_at(days=9), 1.0), ("2", timestamp_at(), 2.0)
        )
    )
    missing_id_payloads = [b"oops", make_order_payload(order_id="")]
    upsert_payloads = [
        make_order_payload(total=5),
        make_order_payload(total=None),
        make_order_payload(order_id=3),
    ]
    parsed_df = type_orders(messages(spark, upsert_payloads + missing_id_payloads))
    for batch_id in (0, 1):
        orders.upsert_orders(parsed_df, store, f"{tmp_path}/rejects", batch_id)
        totals_df = store.orders().select("order_id", "total")
        assert_rows(totals_df, [("1", None), ("2", 2.0), ("3", 42.5)])
    rejected_df = orders.missing_order_id_table(spark, f"{tmp_path}/rejects").read([0])
    assert_rows(
        rejected_df.select("msg_offset", "payload"), enumerate(missing_id_payloads, 3)
    )


def test_seed_adds_orders_without_overwriting_upserted_rows(spark, tmp_path):
    store = ParquetOrderStore(spark, str(tmp_path))
    store.upsert(type_orders(messages(spark, [make_order_payload(total=5)])), 0)
    orders.seed_store(
        make_stored_orders_df(
            spark, ("1", timestamp_at(), 1.0), ("2", timestamp_at(), 2.0)
        ),
        store,
    )
    with pytest.raises(ValueError, match="order_id"):
        orders.seed_store(
            make_stored_orders_df(
                spark, ("3", timestamp_at(), 1.0), ("3", timestamp_at(), 2.0)
            ),
            store,
        )
    actual_df = store.read().select("order_id", "total", "written_by")
    assert_rows(actual_df, [("1", 5.0, "merge"), ("2", 2.0, "seed")])


def test_every_message_is_accepted_or_dead_lettered(spark, tmp_path):
    table = orders.validate_and_write_messages(
        messages(spark, [make_order_payload(), b"\xff", None]), str(tmp_path)
    )
    assert_rows(
        table.accepted(),
        [
            (
                0,
                0,
                timestamp_at(),
                "1",
                timestamp_at(),
                "14",
                2,
                40.0,
                None,
                42.5,
                2.5,
                "7",
            )
        ],
    )
    dead_letters = [(1, "not an object", b"\xff"), (2, "empty payload", None)]
    assert_rows(
        table.quarantined().select("msg_offset", "reason", "payload"), dead_letters
    )


def test_archive_overwrites_only_affected_month_partitions(spark, tmp_path):
    initial_df = make_stored_orders_df(
        spark,
        ("1", timestamp_at(microseconds=-1), 1.0),
        ("2", timestamp_at(), 2.0),
        ("3", None, None),
    )
    orders.archive_orders(initial_df, str(tmp_path))
    orders.archive_orders(
        make_stored_orders_df(
            spark, ("2", timestamp_at(), 5.0), ("4", timestamp_at(days=1), 1.0)
        ),
        str(tmp_path),
    )
    assert_rows(
        orders.archive_manifest(orders.read_archive(spark, str(tmp_path))),
        [
            (
                "2025-02",
                1,
                timestamp_at(microseconds=-1),
                timestamp_at(microseconds=-1),
                1.0,
            ),
            ("2025-03", 2, timestamp_at(), timestamp_at(days=1), 6.0),
            ("undated", 1, None, None, 0.0),
        ],
    )


def test_customer_refresh_is_idempotent_and_quarantines_invalid_records(
    spark, tmp_path
):
    table = CustomerTable(spark, str(tmp_path))
    seed_rows = [
        (customer_id, "Old", "A", "TX", timestamp_at())
        for customer_id in ("7", "8.0", "guest")
    ]
    table.seed(make_df(spark, seed_rows, CUSTOMER_RECORD_SCHEMA))
    export_df = make_csv_lines_df(
        spark, "007,First,A,TX,", "7,Last,,CA,x", "9,New,B,NY,", "x,None,B,NY,", "1,2"
    )
    for _ in range(2):
        table.refresh(export_df)
        assert_rows(
            table.read_outcomes(0).select(
                "customer_number", "full_name", "source", "outcome"
            ),
            [
                (7, "Last", None, "updated"),
                (8, "Old", "A", "kept"),
                (9, "New", "B", "inserted"),
            ],
        )
    invalid_ids_df = table.unnumbered.read().select("customer_id", "line_no")
    assert_rows(invalid_ids_df, [("guest", None), ("x", 5)])
    assert_rows(table.malformed.read().select("line_no", "line"), [(6, "1,2")])
