"""Convert a stream of order versions into additions and retractions.

A streaming aggregation tracks each order's latest version but cannot emit the version it replaced.
It therefore also keeps the last version from the order's first batch, and a ledger stores the few
orders corrected since then. This avoids a full scan of earlier orders in each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct

from ordermill.plans.joins import filter_by_keys
from ordermill.plans.reuse import materialize
from ordermill.schemas import ARRIVAL_COLUMNS
from ordermill.sinks.keyed import KeyedTable
from ordermill.streaming.runner import current_batch_id

_CORRECTION_SCHEMA = (
    "order_id string, latest struct<customer_number: bigint, total: double>"
)


def stream_order_changes(orders: DataFrame) -> DataFrame:
    """Stream each changed order's `latest` version and its `original` (null for new orders)."""
    version = struct("customer_number", "total")
    batch_id = col("batch")
    order_state = (
        orders.withColumn("batch", current_batch_id(orders.sparkSession))
        .groupBy("order_id")
        .agg(
            F.max(struct(*ARRIVAL_COLUMNS, batch_id, version.alias("version"))).alias(
                "latest"
            ),
            max_by(version, struct(-batch_id, *ARRIVAL_COLUMNS)).alias("original"),
            F.min(batch_id).alias("first_batch"),
            F.max(batch_id).alias("this_batch"),
        )
    )
    return order_state.filter("latest.batch = this_batch").selectExpr(
        "order_id",
        "latest.version AS latest",
        "if(first_batch < this_batch, original, NULL) AS original",
    )


class CorrectionLedger:
    """Stores the last applied version of each order that was corrected after its first batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _CORRECTION_SCHEMA, ["order_id"])

    def book(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Record the corrections in a batch from `stream_order_changes`.

        Returns `customer_number`, `total` and `sign`: 1 to add each new version, and -1 to retract
        the version it replaces.
        """
        changes = materialize(changes)
        corrections = changes.filter(isnotnull("original"))
        self._table.upsert(corrections, batch_id)

        versions = self._table.versions(before=batch_id)
        previous_versions = filter_by_keys(versions, corrections.select("order_id"))
        last_applied = self._table.resolve(previous_versions).withColumnRenamed(
            "latest", "booked"
        )
        retractions = corrections.join(last_applied, "order_id", "left")
        return (
            changes.selectExpr("latest AS version", "1 AS sign")
            .union(retractions.selectExpr("coalesce(booked, original)", "-1"))
            .select("version.*", "sign")
        )
