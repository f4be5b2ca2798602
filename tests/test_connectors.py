"""Tests for the options and columns passed to the Kafka and Cassandra connectors.

Neither connector is installed, so these tests use fake data sources. They do not cover
the behavior of real servers.
"""

import json
import pickle
import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamReader

from ordermill.operators.orders import type_orders
from ordermill.schemas import ORDER_COLUMNS
from ordermill.sinks.order_store import CASSANDRA_FORMAT, CassandraOrderStore
from ordermill.sources.topics import KafkaTopic
from tests.builders import timestamp_at, make_df, messages, make_order_payload
from tests.comparison import collect_rows


@pytest.fixture(scope="module", autouse=True)
def stand_ins(spark):
    """Register fake connectors, defined locally so they are pickled by value for the workers."""

    class FakeReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            sent_at = datetime(2025, 3, 1, tzinfo=UTC)
            yield None, json.dumps(self.options).encode(), 3, 2**40, sent_at

        def write(self, iterator):
            entries = [(self.options, row.asDict()) for row in iterator]
            Path(self.options["inbox"], uuid.uuid4().hex).write_bytes(
                pickle.dumps(entries)
            )
            return WriterCommitMessage()

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return FakeReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return FakeReaderWriter(self.options)

    class FakeCassandraSource(FakeKafkaSource):
        @classmethod
        def name(cls):
            return CASSANDRA_FORMAT

    spark.dataSource.register(FakeKafkaSource)
    spark.dataSource.register(FakeCassandraSource)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("ordermill.sources.topics.KAFKA_FORMAT", FakeKafkaSource.name())
        yield


def read_received_entries(output_dir):
    return [
        entry
        for file in output_dir.iterdir()
        for entry in pickle.loads(file.read_bytes())
    ]


def test_kafka_records_map_to_message_schema(spark):
    topic = KafkaTopic(
        "broker.test:9092", "orders", batch_limit=10, options={"kafka.x": "y"}
    )
    [(partition, offset, sent_at, options_json)] = collect_rows(topic.read(spark))
    assert (partition, offset, sent_at) == (3, 2**40, timestamp_at())
    assert json.loads(options_json) == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "orders",
        "kafka.x": "y",
    }
    assert topic.stream(spark).dtypes == messages(spark, []).dtypes


def test_kafka_stream_starts_at_earliest_offset(spark, monkeypatch):
    captured_options = {}
    original_option = DataStreamReader.option

    def capture_option(reader, name, value):
        captured_options[name] = value
        return original_option(reader, name, value)

    monkeypatch.setattr(DataStreamReader, "option", capture_option)
    KafkaTopic("broker.test:9092", "orders", batch_limit=10).stream(spark)
    assert captured_options == {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 10,
    }


def test_kafka_recent_reads_last_hour(spark):
    [(*_, options_json)] = collect_rows(
        KafkaTopic("broker.test:9092", "orders").recent(spark)
    )
    start_time = int(json.loads(options_json.lower())["startingtimestamp"]) / 1000
    assert time.time() - start_time == pytest.approx(3600, abs=120)


def test_kafka_publish_writes_values_without_keys(spark, tmp_path):
    topic = KafkaTopic("broker.test:9092", "orders", options={"inbox": str(tmp_path)})
    topic.publish(make_df(spark, [("k", "é")], "key string, payload string"))
    [(options, record)] = read_received_entries(tmp_path)
    assert options["topic"] == "orders"
    assert record == {"value": "é".encode()}


def test_cassandra_upserts_latest_record_with_message_timestamp_as_writetime(
    spark, tmp_path
):
    store = CassandraOrderStore(spark, "shop", "orders", {"inbox": str(tmp_path)})
    store.upsert(
        type_orders(
            messages(spark, [make_order_payload(total=1), make_order_payload(total=2)])
        ),
        0,
    )
    [(options, row)] = read_received_entries(tmp_path)
    assert (options["keyspace"], options["table"]) == ("shop", "orders")
    assert row.pop(options["writetime"]) == timestamp_at(seconds=1).timestamp() * 1e6
    assert (tuple(row), row["total"]) == (ORDER_COLUMNS, 2)
