"""Order store jobs: seeding, upserts, message validation and archiving."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from ordermill.functions.numbers import sum_finite
from ordermill.functions.times import month_label, utc_date
from ordermill.operators.orders import (
    has_order_id,
    message_progress_aggs,
    type_orders,
    with_dead_letter_reason,
)
from ordermill.plans.reuse import cached
from ordermill.schemas import (
    ENVELOPE_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
    ORDER_COLUMNS,
    RECEIVED_ORDER_SCHEMA,
)
from ordermill.sinks.order_store import OrderStore
from ordermill.sinks.tables import BatchTable, QuarantiningTable
from ordermill.sinks.writers import get_current_writer_id

DEAD_LETTER_SCHEMA = f"{ENVELOPE_SCHEMA}, reason string, payload binary"
UNDATED_PARTITION = "undated"


def seed_store(orders_df: DataFrame, store: OrderStore) -> None:
    """Load existing orders into the store after validating that IDs are unique and non-null."""
    id_counts_df = orders_df.groupBy("order_id").count()
    if not id_counts_df.filter((col("count") > 1) | isnull("order_id")).isEmpty():
        raise ValueError("every order of a seed needs an order_id that no other has")
    store.seed(orders_df.select(*ORDER_COLUMNS))


def upsert_orders(
    orders_df: DataFrame, store: OrderStore, rejects_path: str, batch_id: int = 0
) -> tuple[int, int | None]:
    """Upsert parsed messages into the store, quarantining the raw message if it has no order ID.

    Returns the total message count and the latest message timestamp in microseconds.
    """
    rejects_table = missing_order_id_table(orders_df.sparkSession, rejects_path)
    observation = Observation()
    pruned_df = orders_df.withColumn("payload", when(~has_order_id(), col("payload")))
    with cached(pruned_df):
        store.upsert(pruned_df.filter(has_order_id()), batch_id)
        rejects_table.append(
            pruned_df.observe(observation, *message_progress_aggs()).filter(
                ~has_order_id()
            ),
            batch_id,
        )
    return observation.get["messages"], observation.get["newest"]


def missing_order_id_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the current writer's table of messages rejected for a missing order ID."""
    return BatchTable(
        spark, f"{path}/writer={get_current_writer_id(spark)}", MESSAGE_SCHEMA
    )


def validate_and_write_messages(
    messages_df: DataFrame, path: str, batch_id: int = 0
) -> QuarantiningTable:
    """Write valid messages as typed orders and dead-letter the rest with payload and reason."""
    table = QuarantiningTable(
        messages_df.sparkSession, path, RECEIVED_ORDER_SCHEMA, DEAD_LETTER_SCHEMA
    )
    table.append(
        with_dead_letter_reason(type_orders(messages_df)), isnull("reason"), batch_id
    )
    return table


def archive_orders(orders_df: DataFrame, path: str) -> None:
    """Write orders partitioned by UTC month, overwriting only the partitions present in the input.

    Range partitioning spreads a large month across tasks and writes a small month to a single file.
    """
    month = coalesce(month_label(utc_date("created_at")), lit(UNDATED_PARTITION))
    archive_df = orders_df.select(*ORDER_COLUMNS, month.alias("archive_month"))
    writer = archive_df.repartitionByRange("archive_month", "order_id").write.mode(
        "overwrite"
    )
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        "archive_month"
    ).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived orders, including the `archive_month` partition column."""
    return spark.read.schema(f"{ORDER_SCHEMA}, archive_month string").parquet(path)


def archive_manifest(archive_df: DataFrame) -> DataFrame:
    """Return the order count, time range and sales total for each archive partition."""
    return archive_df.groupBy("archive_month").agg(
        count("*").alias("order_count"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        sum_finite("total").alias("sales_amount"),
    )
