"""Tests for file sources, topics and table replay."""

import gzip

import pytest
from pyspark.sql.functions import isnull, raise_error

from ordermill.schemas import ARRIVAL_COLUMNS, MESSAGE_SCHEMA
from ordermill.session import session_settings
from ordermill.sources.files import read_customers, read_lines
from ordermill.sources.replay import prepare_replay
from ordermill.sources.topics import FolderTopic
from ordermill.streaming.runner import Schedule, start, await_queries
from tests.builders import append_parquet_file, make_df, make_message_rows
from tests.comparison import assert_rows, collect_rows


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no} é" if line_no % 7 else "" for line_no in range(1, 2000)]
    (tmp_path / "plain.txt").write_text("\r\n".join(lines))
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert_rows(
        lines_df.selectExpr("substring_index(file_name, '/', -1)", "line_no", "line"),
        [("plain.txt", *line) for line in enumerate(lines, 1)]
        + [("packed.txt.gz", 1, "one"), ("packed.txt.gz", 2, "two")],
    )


def test_reads_customers_from_csv_with_header(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text('\ufeffstate,customer_id,source\nTX,007,"A, ""B"""\n,guest, C \n')
    customers_df = read_customers(spark, str(path), "csv").select(
        "customer_id", "source", "state"
    )
    assert_rows(customers_df, [("007", 'A, "B"', "TX"), ("guest", " C ", None)])


def test_folder_topic_assigns_unique_positions_in_publish_order(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    assert topic.read(spark).isEmpty()
    for payload in ("first", "second"):
        topic.publish(
            make_df(spark, [(payload,)] * 20, "payload string").repartition(3)
        )

    published = collect_rows(topic.read(spark).orderBy(*ARRIVAL_COLUMNS))
    assert len({row[:2] for row in published}) == 40
    assert [row[3] for row in published] == [b"first"] * 20 + [b"second"] * 20


def test_publish_is_idempotent_without_reading_topic(spark, tmp_path, monkeypatch):
    topic = FolderTopic(str(tmp_path))
    message_df = make_df(spark, [("x",)], "payload string")
    assert topic.recent(spark).isEmpty()
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "read")
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            topic.publish(
                message_df.repartition(2).filter(isnull(raise_error("payload"))), "a-41"
            )
        for delivery_id in ("a-41", "a-41", "a-4", "a-41"):
            topic.publish(message_df, delivery_id)
    assert topic.read(spark).count() == topic.recent(spark).count() == 2


def collect_replayed_offsets(spark, replay, checkpoint_dir):
    batches = []

    def record_offsets(batch_df, batch_id):
        batches.append(sorted(row.msg_offset for row in batch_df.collect()))

    await_queries(
        start(
            "replay",
            replay.stream(spark),
            record_offsets,
            Schedule(str(checkpoint_dir), catch_up=True),
        )
    )
    return batches


@pytest.mark.parametrize("files", [1, 2, 6])
def test_replay_preserves_stored_order_regardless_of_file_count(spark, tmp_path, files):
    rows = make_message_rows([b"x"] * 300)[::-1]
    for start in range(0, 300, 300 // files):
        append_parquet_file(
            tmp_path / "table", rows[start : start + 300 // files], MESSAGE_SCHEMA
        )
    replay = prepare_replay(spark, str(tmp_path / "table"))
    batches = collect_replayed_offsets(spark, replay, tmp_path)
    assert len(batches) == 3
    assert sum(reversed(batches), []) == list(range(300))


def test_table_with_many_files_is_replayed_in_place(spark, tmp_path):
    for offset in range(6):
        append_parquet_file(
            tmp_path / "table", make_message_rows([b"x"], offset), MESSAGE_SCHEMA
        )
    replay = prepare_replay(spark, str(tmp_path / "table"))
    assert replay.folder == str(tmp_path / "table")
    assert list(map(len, collect_replayed_offsets(spark, replay, tmp_path))) == [
        2,
        2,
        2,
    ]
