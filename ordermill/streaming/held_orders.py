"""Sales totals that hold unmatched orders until a refresh adds their late-arriving customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from ordermill.functions.numbers import finite_or_zero, sum_finite
from ordermill.operators.customers import get_customer_groups, with_customer_number
from ordermill.operators.orders import type_orders
from ordermill.plans.joins import join_lookup
from ordermill.plans.reuse import cached, materialize_for_joins
from ordermill.schemas import (
    ENVELOPE_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    SALES_GROUP_COLUMNS,
)
from ordermill.sinks.keyed import KeyedTable
from ordermill.sinks.tables import BatchTable, StreamTable
from ordermill.streaming.runner import Queries, Schedule, start

_METRIC_COLUMNS = ("order_count", "sales_amount")
_TOTAL_SCHEMA = "source string, state string, order_count bigint, sales_amount double"
_HELD_ORDER_SCHEMA = f"{ENVELOPE_SCHEMA}, order_id string, customer_id string, customer_number bigint, total double"


class HeldOrderSales:
    """Maintains sales totals, held messages and their releases in tables under `path`.

    To refresh the customers, restart the stream with the new customer data. Orders that were
    already aggregated stay in their original group, even if the customer's group has changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._counted = KeyedTable(
            spark, f"{path}/totals", _TOTAL_SCHEMA, SALES_GROUP_COLUMNS
        )
        self._held = StreamTable(spark, f"{path}/held", _HELD_ORDER_SCHEMA)
        self._releases = BatchTable(
            spark, f"{path}/releases", f"{ENVELOPE_SCHEMA}, {_TOTAL_SCHEMA}"
        )
        self._released = BatchTable(spark, f"{path}/released_totals", _TOTAL_SCHEMA)

    def start(
        self, messages: DataFrame, customers: DataFrame, schedule: Schedule
    ) -> Queries:
        """Release held messages that now match a customer, then start the streaming query."""
        customer_groups = materialize_for_joins(
            get_customer_groups(customers), "customer_number"
        )
        self._release(customer_groups)
        orders = with_customer_number(type_orders(messages)).select(*self._held.columns)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Retrying a written batch must be a no-op, as its rows may already have been released.
            if not self._held.has_batch(batch_id):
                with cached(batch_df):
                    self._count_or_hold(batch_df, customer_groups, batch_id)

        return start("held_orders", orders, write_batch, schedule)

    def totals(self) -> DataFrame:
        """Return order counts and sales by source and state, with the released portion of each."""
        released = self._released.read().selectExpr(
            *self._released.columns,
            "order_count released_count",
            "sales_amount released_amount",
        )
        matched = self._counted.read().selectExpr(
            "*", "0 released_count", "0 released_amount"
        )
        aggs = (
            F.sum(name).alias(name)
            for name in released.columns
            if name not in SALES_GROUP_COLUMNS
        )
        return matched.unionByName(released).groupBy(*SALES_GROUP_COLUMNS).agg(*aggs)

    def waiting(self) -> DataFrame:
        """Return the held messages that still have no matching customer."""
        return (
            self._held.read()
            .join(self._releases.read(), [*MESSAGE_POSITION_COLUMNS], "anti")
            .drop("batch_id")
        )

    def _count_or_hold(
        self, orders: DataFrame, customer_groups: DataFrame, batch_id: int
    ) -> None:
        customer_totals = orders.groupBy("customer_number").agg(
            count("*").alias("orders"), sum_finite("total").alias("amount")
        )
        deltas = customer_totals.join(customer_groups, "customer_number").selectExpr(
            *SALES_GROUP_COLUMNS,
            "orders * listings AS order_count",
            "amount * listings AS sales_amount",
        )
        aggs = {name: F.sum(name) for name in _METRIC_COLUMNS}
        previous_totals = self._counted.read(before=batch_id)
        self._counted.upsert(
            self._counted.combine(deltas, previous_totals, **aggs), batch_id
        )

        matched = customer_totals.join(customer_groups, "customer_number", "semi")
        joined = join_lookup(
            orders, matched, "customer_number", MESSAGE_POSITION_COLUMNS, "left"
        )
        self._held.append(joined.filter(isnull("orders")), batch_id)

    def _release(self, customer_groups: DataFrame) -> None:
        """Record a release in a single write, so its totals can be derived even after a crash."""
        release_ids = self._releases.batch_ids()
        if self._held.batch_ids():
            pending = self.waiting().filter(isnotnull("customer_number"))
            matched = join_lookup(
                pending, customer_groups, "customer_number", MESSAGE_POSITION_COLUMNS
            )
            listings = col("listings")
            metrics = {
                "order_count": listings,
                "sales_amount": finite_or_zero("total") * listings,
            }
            release_ids.append(max(release_ids, default=-1) + 1)
            self._releases.append(matched.withColumns(metrics), release_ids[-1])

        for release_id in set(release_ids) - set(self._released.batch_ids()):
            grouped = self._releases.read([release_id]).groupBy(*SALES_GROUP_COLUMNS)
            self._released.append(
                grouped.agg(*(F.sum(c).alias(c) for c in _METRIC_COLUMNS)), release_id
            )
