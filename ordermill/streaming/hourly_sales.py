"""Aggregate on-time orders into hourly sales by source and state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from ordermill.functions.numbers import sum_finite
from ordermill.functions.times import HOUR, truncate_timestamp, timestamp_literal
from ordermill.operators.customers import get_customer_groups, with_customer_number
from ordermill.operators.orders import is_on_time, type_orders
from ordermill.plans.reuse import cached, materialize_for_joins
from ordermill.schemas import ARRIVAL_COLUMNS, MESSAGE_SCHEMA, SALES_GROUP_COLUMNS
from ordermill.sinks.keyed import KeyedTable
from ordermill.sinks.tables import StreamTable
from ordermill.streaming.runner import Queries, Schedule, start

_TOTAL_SCHEMA = "hour_start timestamp, source string, state string, order_count bigint, sales_amount double"


class HourlySales:
    """Maintains hourly totals and late messages in tables under `path`.

    Hourly windows never close, so totals are stored in a table to avoid unbounded streaming state.
    """

    def __init__(self, spark: SparkSession, path: str):
        keys = ["hour_start", *SALES_GROUP_COLUMNS]
        self._totals = KeyedTable(
            spark, f"{path}/totals", _TOTAL_SCHEMA, keys, sort_by=["hour_start"]
        )
        self._late = StreamTable(
            spark, f"{path}/late_messages", f"{MESSAGE_SCHEMA}, created_at timestamp"
        )

    def start(
        self, messages: DataFrame, customers: DataFrame, schedule: Schedule
    ) -> Queries:
        """Start the streaming query. Customers are loaded once at startup."""
        customer_groups = materialize_for_joins(
            get_customer_groups(customers), "customer_number"
        )
        late_payload = when(~is_on_time(), col("payload")).alias("payload")
        orders = with_customer_number(type_orders(messages)).select(
            *ARRIVAL_COLUMNS, "created_at", "customer_number", "total", late_payload
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self._late.append(batch_df.filter(~is_on_time()), batch_id)
                self._add(batch_df.filter(is_on_time()), customer_groups, batch_id)

        return start("hourly_sales", orders, write_batch, schedule)

    def totals(self) -> DataFrame:
        """Return `order_count` and `sales_amount` by order hour, source and state."""
        return self._totals.read()

    def late_messages(self) -> DataFrame:
        """Return the raw messages that arrived late or have no order timestamp."""
        return self._late.read()

    def _add(
        self, orders: DataFrame, customer_groups: DataFrame, batch_id: int
    ) -> None:
        hour_start = truncate_timestamp("created_at", HOUR).alias("hour_start")
        deltas = (
            orders.groupBy("customer_number", hour_start)
            .agg(count("*").alias("orders"), sum_finite("total").alias("amount"))
            .join(customer_groups, "customer_number")
            .select(
                *self._totals.key,
                (col("orders") * col("listings")).alias("order_count"),
                (col("amount") * col("listings")).alias("sales_amount"),
            )
        )
        # On-time orders are recent, so this filter lets Spark skip the files of older batches.
        min_hour = orders.agg(F.min(unix_micros(hour_start))).first()[0] or 0
        recent_totals = self._totals.read(before=batch_id).filter(
            col("hour_start") >= timestamp_literal(min_hour)
        )
        aggs = {name: F.sum(name) for name in ("order_count", "sales_amount")}
        self._totals.upsert(
            self._totals.combine(deltas, recent_totals, **aggs), batch_id
        )
