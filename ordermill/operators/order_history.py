"""Order version history and detection of redelivered and undelivered orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from ordermill.functions import exact
from ordermill.operators.orders import has_order_id, parse_order_json
from ordermill.plans.reuse import materialize, with_columns_once
from ordermill.plans.sequences import Sequences, previous_row, running_sum
from ordermill.schemas import (
    ARRIVAL_COLUMNS,
    LINE_POSITION_COLUMNS,
    ORDER_COLUMNS,
    WIRE_FIELDS,
)


def payload_digest() -> Column:
    """Return the SHA-256 digest used in place of the full payload in shuffles and state."""
    return unhex(sha2("payload", 256))


def build_version_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order version.

    A version is a run of consecutive deliveries with equal typed values. Each row has the order's
    columns, `version_no` starting at 1, the validity interval as `valid_from` and `valid_to` (null
    for the current version), and the number of `deliveries` in the run.
    """
    deliveries = orders.filter(has_order_id()).select(
        "order_id", *ARRIVAL_COLUMNS, struct(*ORDER_COLUMNS[1:]).alias("content")
    )
    is_change = ~col("content").eqNullSafe(col("previous.content"))
    versioned = (
        Sequences.of(materialize(deliveries), ["order_id"], ARRIVAL_COLUMNS)
        .with_columns(previous=previous_row("content"))
        .with_columns(version_no=running_sum(is_change.cast("int")))
        .rows
    )
    # A change also closes the previous version, so emit an extra row to set its `valid_to`.
    closes_previous = is_change & (col("version_no") > 1)
    closing_flags = explode(
        when(closes_previous, lit([False, True])).otherwise(lit([False]))
    )
    exploded = versioned.withColumn("ends", closing_flags)
    is_closing = col("ends")
    return (
        exploded.groupBy(
            "order_id", (col("version_no") - is_closing.cast("int")).alias("version_no")
        )
        .agg(
            any_value(when(~is_closing, col("content")), True).alias("content"),
            F.min("msg_time").alias("valid_from"),
            F.min(when(is_closing, col("msg_time"))).alias("valid_to"),
            count_if(~is_closing).alias("deliveries"),
        )
        .select(
            "order_id",
            "content.*",
            "version_no",
            "valid_from",
            "valid_to",
            "deliveries",
        )
    )


def find_redelivered_orders(orders: DataFrame) -> DataFrame:
    """Find orders with multiple messages, summing all but the latest total as `excess_amount`.

    One distinct payload means pure redelivery; more mean that the order was corrected.
    """
    messages = with_columns_once(
        orders.filter(has_order_id()), digest=payload_digest(), amount=col("total")
    )
    per_band = (
        exact.with_fixed_point_units(messages, "amount")
        .groupBy("order_id", "band")
        .agg(
            count("*").alias("messages"),
            count_distinct("digest").alias("payloads"),
            F.min("msg_time").alias("first_seen"),
            F.sum("units").alias("units"),
            F.max(struct(*ARRIVAL_COLUMNS, "units")).alias("last"),
        )
    )
    has_latest_message = col("last") == F.max("last").over(
        Window.partitionBy("order_id")
    )
    excess_units = col("units") - when(has_latest_message, col("last.units")).otherwise(
        0
    )
    return (
        per_band.withColumn("excess", excess_units)
        .groupBy("order_id")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("payloads").alias("distinct_payloads"),
            F.min("first_seen").alias("first_seen"),
            F.max("last.msg_time").alias("last_seen"),
            F.sum(exact.to_double("excess")).alias("excess_amount"),
        )
        .filter(col("message_count") > 1)
    )


def find_undelivered_orders(file_orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the last line and `line_count` of each file order whose id matches no message."""
    last_line = max_by(
        struct(*LINE_POSITION_COLUMNS, *WIRE_FIELDS[1:]), struct(*LINE_POSITION_COLUMNS)
    )
    per_order = (
        file_orders.filter(has_order_id())
        .groupBy("order_id")
        .agg(last_line.alias("last_line"), count("*").alias("line_count"))
    )
    delivered_ids = parse_order_json(messages).select("order_id").distinct()
    undelivered = per_order.join(delivered_ids, "order_id", "anti")
    return undelivered.select("order_id", "last_line.*", "line_count")
