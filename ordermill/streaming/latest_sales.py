"""Running sales totals that include only the latest version of each order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ordermill.functions import exact
from ordermill.operators.customers import get_customer_groups, with_customer_number
from ordermill.operators.orders import has_order_id, type_orders
from ordermill.plans.reuse import materialize_for_joins
from ordermill.schemas import SALES_GROUP_COLUMNS
from ordermill.sinks.keyed import SEED_BATCH_ID, KeyedTable
from ordermill.sinks.tables import BatchTable
from ordermill.streaming.corrections import CorrectionLedger, stream_order_changes
from ordermill.streaming.runner import LARGE_STATE_SETTINGS, Queries, Schedule, start

_TOTAL_SCHEMA = f"source string, state string, band int, order_count bigint, units {exact.UNITS_TYPE}"
_CUSTOMER_GROUP_SCHEMA = (
    "customer_number bigint, source string, state string, listings bigint"
)


class LatestOrderSales:
    """Maintains totals under `path`. Duplicates are ignored; corrections replace prior versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._totals = KeyedTable(
            spark, f"{path}/totals", _TOTAL_SCHEMA, [*SALES_GROUP_COLUMNS, "band"]
        )
        self._ledger = CorrectionLedger(spark, f"{path}/corrections")
        self._members = BatchTable(spark, f"{path}/customers", _CUSTOMER_GROUP_SCHEMA)

    def start(
        self, messages: DataFrame, customers: DataFrame, schedule: Schedule
    ) -> Queries:
        """Start the streaming query.

        The customer snapshot from the first run is reused on every restart, because an amount must
        be retracted from the same group it was added to.
        """
        if not self._members.batch_ids():
            self._members.append(get_customer_groups(customers), SEED_BATCH_ID)
        customer_groups = materialize_for_joins(self._members.read(), "customer_number")
        orders = with_customer_number(type_orders(messages).filter(has_order_id()))

        def write_batch(changes: DataFrame, batch_id: int) -> None:
            self._adjust(
                self._ledger.book(changes, batch_id), customer_groups, batch_id
            )

        return start(
            "latest_sales",
            stream_order_changes(orders),
            write_batch,
            schedule,
            LARGE_STATE_SETTINGS,
        )

    def totals(self) -> DataFrame:
        """Return `order_count` and `sales_amount` for each source and state that has orders."""
        grouped = self._totals.read().groupBy(*SALES_GROUP_COLUMNS)
        return grouped.agg(
            F.sum("order_count").alias("order_count"),
            F.sum(exact.to_double("units")).alias("sales_amount"),
        )

    def _adjust(
        self, changes: DataFrame, customer_groups: DataFrame, batch_id: int
    ) -> None:
        customer_deltas = (
            exact.with_fixed_point_units(changes, "total")
            .groupBy("customer_number", "band")
            .agg(F.sum("sign").alias("orders"), expr("sum(units * sign) AS units"))
        )
        deltas = customer_deltas.join(customer_groups, "customer_number").selectExpr(
            *self._totals.key,
            "orders * listings AS order_count",
            "units * listings AS units",
        )
        aggs = {name: F.sum(name) for name in ("order_count", "units")}
        updated_totals = self._totals.combine(
            deltas, self._totals.read(before=batch_id), **aggs
        )
        self._totals.upsert(updated_totals, batch_id, delete=col("order_count") == 0)
