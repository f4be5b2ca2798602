"""Publish orders to a topic from CSV files or the order store, and resend undelivered orders."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from ordermill.operators.csv_lines import validate_lines, parse_lines
from ordermill.operators.order_history import find_undelivered_orders
from ordermill.operators.orders import encode_orders, has_order_id
from ordermill.plans.reuse import materialize
from ordermill.schemas import LINE_SCHEMA, LINE_POSITION_COLUMNS, WIRE_FIELDS
from ordermill.sinks.tables import BatchTable
from ordermill.sources.files import read_lines
from ordermill.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts of published and malformed data lines."""

    published: int
    set_aside: int


def publish_order_files(
    spark: SparkSession,
    path: str,
    topic: Topic,
    rejects_path: str,
    file_format: str = "text",
    batch_id: int = 0,
) -> PublishReport:
    """Publish each well-formed line of the order files at `path` as one message.

    Field values are sent unchanged because the consumer validates them. Malformed lines are written
    to the table at `rejects_path` with their file name and line number.

    All lines for an order are sent by one task, sorted by file name and line number, so corrections
    arrive after the original. Lines without an order ID are distributed across all tasks.
    """
    lines = read_lines(spark, path, file_format)
    observation = Observation()
    is_well_formed = col("is_well_formed")
    validated_df = validate_lines(lines, WIRE_FIELDS).observe(
        observation,
        count_if(is_well_formed).alias("published"),
        count_if(~is_well_formed).alias("set_aside"),
    )
    BatchTable(spark, rejects_path, LINE_SCHEMA).append(
        validated_df.filter(~is_well_formed), batch_id
    )

    partition_key = when(has_order_id(), F.hash("order_id")).otherwise(
        F.hash(*LINE_POSITION_COLUMNS)
    )
    orders_df = parse_lines(lines, WIRE_FIELDS).repartition(partition_key)
    sorted_df = orders_df.sortWithinPartitions(*LINE_POSITION_COLUMNS)
    topic.publish(encode_orders(sorted_df), delivery=f"order-files-{batch_id}")

    report = PublishReport(**observation.get)
    log.info(
        "published %d orders and set %d lines aside", report.published, report.set_aside
    )
    return report


def republish_orders(orders_df: DataFrame, topic: Topic) -> None:
    """Serialize and publish typed orders so that a new consumer can replay them."""
    topic.publish(encode_orders(orders_df))


def resend_undelivered(
    lines: DataFrame, delivered_df: DataFrame, topic: Topic
) -> DataFrame:
    """Publish the last CSV line for each order that is missing from `delivered_df`.

    Returns the resent rows, materialized first because publishing may add rows to `delivered_df`.
    """
    undelivered_df = encode_orders(
        find_undelivered_orders(parse_lines(lines, WIRE_FIELDS), delivered_df)
    )
    resent_df = materialize(
        undelivered_df.select(
            "order_id", *LINE_POSITION_COLUMNS, "line_count", "payload"
        )
    )
    topic.publish(resent_df)
    return resent_df
