"""Reconciliation of amounts across the topic, the sales totals and the order store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions.numbers import finite_or_null, is_finite, sum_finite
from ordermill.functions.times import utc_date
from ordermill.operators.customers import (
    get_customer_groups,
    filter_valid_customer_numbers,
    with_customer_number,
)
from ordermill.operators.orders import has_order_id
from ordermill.operators.sales_reports import aggregate_sales_by_customer
from ordermill.plans.joins import join_lookup
from ordermill.plans.ranking import compute_exact_percentiles
from ordermill.plans.reuse import materialize
from ordermill.schemas import (
    ARRIVAL_COLUMNS,
    MESSAGE_POSITION_COLUMNS,
    SALES_GROUP_COLUMNS,
)

# A total may be off by a cent due to rounding.
AMOUNT_TOLERANCE = 0.015


def reconcile_daily_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile each day's received amount with the reported and stored amounts.

    reported = received - unmatched + multiplied, and stored = received - keyless - superseded.
    """
    messages = materialize(
        with_customer_number(orders).select(
            utc_date("msg_time").alias("msg_date"),
            *ARRIVAL_COLUMNS,
            "order_id",
            "customer_number",
            "total",
        )
    )
    reported = _aggregate_reported_by_day(messages, customers)
    per_day = reported.join(_aggregate_stored_by_day(messages), "msg_date", "left")
    amount_columns = ("superseded_amount", "stored_amount")
    return per_day.withColumns({name: zeroifnull(name) for name in amount_columns})


def aggregate_unmatched_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate JSON object messages with no matching customer by customer number.

    Messages without a customer number are grouped under null.
    """
    per_customer = (
        with_customer_number(orders.filter("is_object"))
        .groupBy("customer_number")
        .agg(
            count("*").alias("message_count"),
            sum_finite("total").alias("sales_amount"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    known_customers = (
        filter_valid_customer_numbers(customers).select("customer_number").distinct()
    )
    return per_customer.join(known_customers, "customer_number", "anti")


def find_duplicate_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customers with duplicate records and the `excess_amount` these add to the totals.

    A `group_count` above 1 means that their records disagree on source or state.
    """
    duplicates = (
        get_customer_groups(customers)
        .groupBy("customer_number")
        .agg(F.sum("listings").alias("row_count"), count("*").alias("group_count"))
        .filter(col("row_count") > 1)
    )
    per_customer = (
        filter_valid_customer_numbers(orders)
        .groupBy("customer_number")
        .agg(count("*").alias("message_count"), sum_finite("total").alias("amount"))
    )
    joined = duplicates.join(per_customer, "customer_number", "left").fillna(0)
    excess = col("amount") * (col("row_count") - 1)
    return joined.withColumn("excess_amount", excess).drop("amount")


def restate_sales(
    stored_orders: DataFrame, customers: DataFrame, refreshed_customers: DataFrame
) -> DataFrame:
    """Aggregate orders and sales per source and state, before and after a customer refresh."""
    key_columns = ("customer_number", *SALES_GROUP_COLUMNS)
    before = get_customer_groups(customers).selectExpr(
        *key_columns, "listings AS before", "0 AS after"
    )
    after = refreshed_customers.selectExpr(*key_columns, "0 AS before", "1 AS after")
    weighted_sums = (
        F.sum(col(measure) * col(snapshot)).alias(f"{measure}_{snapshot}")
        for snapshot in ("before", "after")
        for measure in ("orders", "amount")
    )
    joined = aggregate_sales_by_customer(stored_orders).join(
        before.unionByName(after), "customer_number"
    )
    return joined.groupBy(*SALES_GROUP_COLUMNS).agg(*weighted_sums)


def audit_amounts(stored_orders: DataFrame) -> DataFrame:
    """Return orders that fail the check total = subtotal - discount + tax, with a `finding`."""
    discount = when(isnull("discount"), 0.0).otherwise(finite_or_null("discount"))
    with_expected_total = stored_orders.withColumns(
        {
            "total": finite_or_null("total"),
            "expected_total": finite_or_null("subtotal")
            - discount
            + finite_or_null("tax"),
        }
    )
    finding = (
        when(isnull("total"), "no total")
        .when(isnull("expected_total"), "no basis")
        .when(
            F.abs(col("total") - col("expected_total")) > AMOUNT_TOLERANCE, "mismatch"
        )
    )
    return with_expected_total.select(
        "order_id", "customer_id", finding.alias("finding"), "total", "expected_total"
    ).filter(isnotnull("finding"))


def find_order_total_outliers(
    stored_orders: DataFrame, iqr_multiplier: int = 3, min_orders: int = 20
) -> DataFrame:
    """Find orders with a total more than `iqr_multiplier` IQRs outside their product's quartiles.

    Totals are compared in whole cents. Products with fewer than `min_orders` orders are excluded.
    """
    orders = stored_orders.filter(isnotnull("product_id") & is_finite("total")).select(
        "order_id", "product_id", "total", F.round("total", 2).alias("rounded")
    )
    quartiles = compute_exact_percentiles(
        orders,
        ["product_id"],
        "rounded",
        {"lower_quartile": 25, "upper_quartile": 75},
        "orders",
    )
    with_quartiles = join_lookup(
        orders,
        quartiles.filter(col("orders") >= min_orders),
        "product_id",
        ["order_id"],
    )

    def is_outside_fences(data_type: str) -> Column:
        value, lower, upper = (
            col(name).try_cast(data_type)
            for name in ("rounded", "lower_quartile", "upper_quartile")
        )
        return greatest(value - upper, lower - value) > (upper - lower) * iqr_multiplier

    # Compare as decimals for exact results at the IQR fences; fall back to doubles on overflow.
    is_outlier = coalesce(
        is_outside_fences("decimal(18,2)"), is_outside_fences("double")
    )
    side = when(col("rounded") > col("upper_quartile"), "high").otherwise("low")
    return with_quartiles.filter(is_outlier).select(
        "order_id",
        "product_id",
        "total",
        "lower_quartile",
        "upper_quartile",
        side.alias("side"),
    )


def _aggregate_reported_by_day(messages: DataFrame, customers: DataFrame) -> DataFrame:
    listing_counts = (
        filter_valid_customer_numbers(customers)
        .groupBy("customer_number")
        .agg(count("*").alias("listings"))
    )
    has_id = has_order_id().alias("has_id")
    per_customer = messages.groupBy("msg_date", "customer_number", has_id).agg(
        count("*").alias("messages"), sum_finite("total").alias("amount")
    )
    amount = col("amount")
    listings = coalesce("listings", lit(0))
    return (
        per_customer.join(listing_counts, "customer_number", "left")
        .groupBy("msg_date")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum(amount).alias("received_amount"),
            F.sum(when(listings == 0, amount).otherwise(0.0)).alias("unmatched_amount"),
            F.sum(amount * greatest(listings - 1, lit(0))).alias("multiplied_amount"),
            F.sum(amount * listings).alias("reported_amount"),
            F.sum(when(~col("has_id"), amount).otherwise(0.0)).alias("keyless_amount"),
        )
    )


def _aggregate_stored_by_day(messages: DataFrame) -> DataFrame:
    """Sum the superseded and stored amounts per day.

    Each order's latest message is joined back on message position to avoid skew from hot order ids.
    """
    keyed = messages.filter(has_order_id())
    latest = (
        keyed.groupBy("order_id")
        .agg(F.max(struct(*ARRIVAL_COLUMNS)).alias("last"))
        .select("last.*")
    )
    flagged = keyed.join(
        latest.select(*MESSAGE_POSITION_COLUMNS, lit(True).alias("is_last")),
        [*MESSAGE_POSITION_COLUMNS],
        "left",
    )
    amount = finite_or_null("total")
    return flagged.groupBy("msg_date").agg(
        F.sum(when(isnull("is_last"), amount)).alias("superseded_amount"),
        F.sum(when(col("is_last"), amount)).alias("stored_amount"),
    )
