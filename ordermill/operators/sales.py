"""Sales totals per customer source and state, and the changelog that records them over time.

Messages are not deduplicated: each one, even if redelivered, counts once per matching customer
record. Changelog rows hold their group's cumulative total, so they must not be summed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from ordermill.functions.times import end_of_day, utc_date
from ordermill.operators.customers import (
    get_customer_groups,
    get_customer_groups_by_key,
    filter_valid_customer_numbers,
    with_customer_key,
)
from ordermill.operators.orders import type_orders
from ordermill.plans.joins import join_lookup, join_null_safe, join_stream
from ordermill.schemas import MESSAGE_POSITION_COLUMNS, SALES_GROUP_COLUMNS


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join typed order messages, batch or streaming, to all matching customer records."""
    customer_lookup = filter_valid_customer_numbers(customers).select(
        "customer_number", *SALES_GROUP_COLUMNS
    )
    join_fn = join_stream if orders.isStreaming else join_lookup
    return join_fn(
        filter_valid_customer_numbers(orders),
        customer_lookup,
        "customer_number",
        MESSAGE_POSITION_COLUMNS,
    )


def sum_weighted_by_listings(value_column: str) -> Column:
    """Sum a column weighted by `listings`, the number of matching customer records."""
    return F.sum(col(value_column) * col("listings"))


def aggregate_orders_by_group(
    orders: DataFrame, customers: DataFrame, match_mode: str = "number"
) -> DataFrame:
    """Return `order_count` and `amount` (null if no order has a total) per source and state.

    Orders are pre-aggregated per customer, so a hot key such as a house account can't skew the join.
    """
    per_customer = (
        with_customer_key(orders, match_mode)
        .groupBy("customer_key")
        .agg(count("*").alias("orders"), F.sum("total").alias("amount"))
    )
    return (
        per_customer.join(
            get_customer_groups_by_key(customers, match_mode), "customer_key"
        )
        .groupBy(*SALES_GROUP_COLUMNS)
        .agg(
            sum_weighted_by_listings("orders").alias("order_count"),
            sum_weighted_by_listings("amount").alias("amount"),
        )
    )


def aggregate_sales_by_source_state(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return `total_sum_amount` per source and state."""
    totals = aggregate_orders_by_group(orders, customers)
    return totals.select(*SALES_GROUP_COLUMNS, col("amount").alias("total_sum_amount"))


def aggregate_streaming_sales(
    orders: DataFrame,
    customers: DataFrame,
    read_recent_messages: Callable[[], DataFrame] | None = None,
    match_mode: str = "number",
) -> DataFrame:
    """Compute `aggregate_sales_by_source_state` on a stream, joining first to aggregate only once.

    If `customers` is too large to broadcast, `read_recent_messages` is used to detect hot keys.
    An extra metrics row, flagged `is_tally`, holds the cumulative count of all `messages`, the count
    with no matching customer (`unmatched`) and the latest message time in microseconds (`newest`).
    """
    # A message joins to every group of its customer, but only the first counts toward the metrics.
    group_rank = row_number().over(
        Window.partitionBy("customer_key").orderBy(*SALES_GROUP_COLUMNS)
    )
    customer_groups = get_customer_groups_by_key(customers, match_mode).withColumn(
        "is_further", group_rank > 1
    )

    def read_recent_orders() -> DataFrame:
        return with_customer_key(type_orders(read_recent_messages()), match_mode)

    keyed = with_customer_key(orders, match_mode)
    read_recent = read_recent_orders if read_recent_messages else None
    joined = join_stream(
        keyed,
        customer_groups,
        "customer_key",
        MESSAGE_POSITION_COLUMNS,
        read_recent,
        "left",
    )

    is_unmatched = isnull("listings")
    metrics_flags = when(is_unmatched, lit([True])).when(
        col("is_further"), lit([False])
    )
    exploded = joined.withColumn(
        "is_tally", explode(metrics_flags.otherwise(lit([False, True])))
    )
    group_columns = (
        when(~col("is_tally"), col(name)).alias(name) for name in SALES_GROUP_COLUMNS
    )
    return exploded.groupBy("is_tally", *group_columns).agg(
        sum_weighted_by_listings("total").alias("total_sum_amount"),
        count("*").alias("messages"),
        count_if(is_unmatched).alias("unmatched"),
        F.max(unix_micros("msg_time")).alias("newest"),
    )


def with_batch_metadata(
    totals: DataFrame, batch_id: int, processed_at: Column | None = None
) -> DataFrame:
    """Add the changelog columns `processed_at` (the current timestamp by default) and `batch_id`."""
    timestamp = current_timestamp() if processed_at is None else processed_at
    return totals.withColumns(
        {"processed_at": timestamp, "batch_id": lit(batch_id).cast("bigint")}
    )


def build_daily_changelog(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the changelog a consumer would have written with one batch per UTC day of messages."""
    dated = messages.withColumn("day", utc_date("msg_time"))
    # Both windows have one row per day in each partition, so the date range bounds their size.
    batch_id = row_number().over(Window.orderBy("day")).cast("bigint") - 1
    cumulative_window = Window.partitionBy(*SALES_GROUP_COLUMNS).orderBy("day")

    batches = dated.select("day").distinct().withColumn("batch_id", batch_id)
    per_customer = (
        filter_valid_customer_numbers(type_orders(dated))
        .groupBy("day", "customer_number")
        .agg(F.sum("total").alias("amount"))
    )
    per_group = (
        per_customer.join(get_customer_groups(customers), "customer_number")
        .groupBy("day", *SALES_GROUP_COLUMNS)
        .agg(sum_weighted_by_listings("amount").alias("amount"))
    )
    return per_group.join(batches, "day").select(
        *SALES_GROUP_COLUMNS,
        F.sum("amount").over(cumulative_window).alias("total_sum_amount"),
        end_of_day("day").alias("processed_at"),
        "batch_id",
    )


def get_current_totals(changelog: DataFrame) -> DataFrame:
    """Return the latest changelog row for each group."""
    return (
        changelog.groupBy(*SALES_GROUP_COLUMNS)
        .agg(_latest_changelog_entry())
        .select(*SALES_GROUP_COLUMNS, "newest.*")
    )


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """Return each group's latest row with its `batch_count` and duplicate count (`retried_rows`)."""
    batch_count = count_distinct("batch_id")
    per_group = changelog.groupBy(*SALES_GROUP_COLUMNS).agg(
        _latest_changelog_entry(),
        batch_count.alias("batch_count"),
        (count("*") - batch_count).alias("retried_rows"),
    )
    return per_group.select(
        *SALES_GROUP_COLUMNS, "newest.*", "batch_count", "retried_rows"
    )


def compare_with_store(
    changelog: DataFrame,
    stored_orders: DataFrame,
    customers: DataFrame,
    match_mode: str = "number",
) -> DataFrame:
    """Join each group's current total to its order count and amount from the order store.

    The amounts differ where messages were duplicated, corrected or sent without an order ID.
    """
    store_totals = aggregate_orders_by_group(stored_orders, customers, match_mode)
    return join_null_safe(
        get_current_totals(changelog), store_totals, SALES_GROUP_COLUMNS, "left"
    ).select(
        *SALES_GROUP_COLUMNS,
        "total_sum_amount",
        coalesce("order_count", lit(0)).alias("order_count"),
        col("amount").alias("stored_amount"),
    )


def _latest_changelog_entry() -> Column:
    entry = struct("total_sum_amount", "processed_at", "batch_id")
    return max_by(entry, struct("batch_id", "processed_at")).alias("newest")
