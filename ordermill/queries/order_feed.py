"""Order ingestion from files to the topic, and from the topic to the order store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from ordermill.jobs import orders as order_jobs
from ordermill.jobs import publish
from ordermill.operators import orders
from ordermill.operators.csv_lines import parse_lines
from ordermill.plans.reuse import new_work_path
from ordermill.queries.inputs import InputTables
from ordermill.schemas import (
    AMOUNT_FIELDS,
    ORDER_COLUMNS,
    MESSAGE_POSITION_COLUMNS,
    WIRE_FIELDS,
)
from ordermill.sinks.order_store import ParquetOrderStore
from ordermill.sources.topics import FolderTopic


def source_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line of the order files into nine string columns."""
    return parse_lines(
        InputTables(spark, data_dir).lines("order_file_lines"), WIRE_FIELDS
    )


def publish_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order files and return the topic's messages with their fields as strings."""
    work_dir = new_work_path(spark, "publish_order_files")
    topic = FolderTopic(f"{work_dir}/topic")
    lines_path = InputTables(spark, data_dir).path("order_file_lines")
    publish.publish_order_files(
        spark, lines_path, topic, f"{work_dir}/malformed_lines", "parquet"
    )
    published_df = orders.parse_order_json(topic.read(spark))
    return published_df.select(*WIRE_FIELDS, col("payload").cast("string"))


def republish_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order store for replay and return the topic's messages as typed orders."""
    topic = FolderTopic(new_work_path(spark, "republish_stored_orders"))
    publish.republish_orders(InputTables(spark, data_dir).stored_orders(), topic)
    replayed_df = orders.type_orders(topic.read(spark))
    return replayed_df.select(*ORDER_COLUMNS, col("payload").cast("string"))


def resend_undelivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the orders that are in the files but missing from the topic."""
    inputs = InputTables(spark, data_dir)
    topic = FolderTopic(new_work_path(spark, "resend_undelivered_orders"))
    return publish.resend_undelivered(
        inputs.lines("order_file_lines"), inputs.messages(), topic
    )


def sink_order_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid orders to a new topic in canonical format and read them back as typed rows."""
    topic = FolderTopic(new_work_path(spark, "sink_order_topic"))
    validated_df = orders.with_dead_letter_reason(InputTables(spark, data_dir).orders())
    publish.republish_orders(validated_df.filter(isnull("reason")), topic)
    return orders.type_orders(topic.read(spark)).select(*ORDER_COLUMNS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's payload to a string, keeping its topic position and timestamp."""
    return orders.decode_messages(
        InputTables(spark, data_dir).table("order_messages")
    ).drop("payload")


def parse_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each payload's nine fields as strings and flag whether it is a JSON object."""
    return orders.parse_order_json(InputTables(spark, data_dir).messages()).drop(
        "payload"
    )


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's fields as strings in the store's column order, without its envelope."""
    return orders.parse_order_json(InputTables(spark, data_dir).messages()).select(
        *ORDER_COLUMNS
    )


def parse_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's order time as both the raw string and a parsed timestamp."""
    parsed_df = orders.parse_order_json(InputTables(spark, data_dir).messages())
    times_df = parsed_df.select(
        *MESSAGE_POSITION_COLUMNS,
        col("created_at").alias("created_at_text"),
        "created_at",
    )
    return orders.parse_order_time(times_df)


def cast_order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each message's quantity and amounts to numeric types."""
    parsed_df = orders.parse_order_json(InputTables(spark, data_dir).messages())
    return orders.cast_order_measures(parsed_df).select(
        *MESSAGE_POSITION_COLUMNS, "quantity", *AMOUNT_FIELDS
    )


def type_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed order, with nulls for unparseable values."""
    return (
        InputTables(spark, data_dir)
        .orders()
        .select(*MESSAGE_POSITION_COLUMNS, *ORDER_COLUMNS)
    )


def quarantine_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid orders and dead letters, and return the dead letters."""
    work_dir = new_work_path(spark, "quarantine_order_messages")
    return order_jobs.validate_and_write_messages(
        InputTables(spark, data_dir).messages(), work_dir
    ).quarantined()


def sink_order_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole topic into an empty order store in one batch and return the stored orders."""
    work_dir = new_work_path(spark, "sink_order_store")
    store = ParquetOrderStore(spark, f"{work_dir}/orders")
    order_jobs.upsert_orders(
        InputTables(spark, data_dir).orders(), store, f"{work_dir}/keyless_messages"
    )
    return store.orders()


def merge_orders_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the order store and return each order with its outcome."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_path(spark, "merge_orders_into_store")
    store = ParquetOrderStore(spark, f"{work_dir}/orders")
    order_jobs.seed_store(inputs.stored_orders(), store)
    order_jobs.upsert_orders(
        inputs.orders(), store, f"{work_dir}/keyless_messages", batch_id=0
    )
    return store.read_outcomes(batch_id=0).select(*ORDER_COLUMNS, "outcome")


def archive_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the order store partitioned by month and return the archive manifest."""
    archive_path = new_work_path(spark, "archive_orders_by_month")
    order_jobs.archive_orders(
        InputTables(spark, data_dir).stored_orders(), archive_path
    )
    return order_jobs.archive_manifest(order_jobs.read_archive(spark, archive_path))
