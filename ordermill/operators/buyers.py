"""Buyer reports: customer value, conversion, cohort retention and distinct counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    months_between,
    zeroifnull,
)

from ordermill.functions.numbers import is_finite
from ordermill.functions.times import month_label, utc_month
from ordermill.operators.customers import filter_valid_customer_numbers
from ordermill.operators.sales_reports import aggregate_sales_by_customer
from ordermill.plans.joins import join_lookup
from ordermill.plans.ranking import with_descending_rank

# 2**14 registers give a standard error of 0.8% in a sketch of at most 16 KB.
_HLL_LG_CONFIG_K = 14


def compute_customer_value(stored_orders: DataFrame) -> DataFrame:
    """Aggregate orders per buyer and rank by spending rounded to cents; ties share a rank."""
    buyers = (
        filter_valid_customer_numbers(stored_orders.filter(is_finite("total")))
        .groupBy("customer_number")
        .agg(
            count("*").alias("order_count"),
            count_distinct("product_id").alias("product_count"),
            F.sum("total").alias("sales_amount"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    spending = F.round("sales_amount", 2)
    return with_descending_rank(buyers, "value_rank", spending, ["customer_number"])


def compute_source_conversion(
    stored_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute conversion, repeat buyers and spending per customer for each acquisition source."""
    customer_sources = (
        filter_valid_customer_numbers(customers)
        .select("source", "customer_number")
        .distinct()
    )
    customer_count = count("*")
    buyer_count = count("orders")
    return (
        customer_sources.join(
            aggregate_sales_by_customer(stored_orders), "customer_number", "left"
        )
        .groupBy("source")
        .agg(
            customer_count.alias("customer_count"),
            buyer_count.alias("buyer_count"),
            count_if(col("orders") > 1).alias("repeat_buyer_count"),
            (buyer_count / customer_count).alias("buyer_share"),
            avg(zeroifnull("amount")).alias("amount_per_customer"),
        )
    )


def compute_cohort_retention(stored_orders: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for cohorts defined by month of first purchase."""
    active_months = (
        filter_valid_customer_numbers(
            stored_orders.filter(isnotnull("created_at") & is_finite("total"))
        )
        .groupBy("customer_number", utc_month("created_at").alias("month"))
        .agg(F.sum("total").alias("amount"))
    )
    # Partitions in both windows hold at most one row per month, so they stay small.
    cohort_month = F.min("month").over(Window.partitionBy("customer_number"))
    cohort_size = F.max("buyer_count").over(Window.partitionBy("cohort_month"))
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("buyer_count"), F.sum("amount").alias("sales_amount"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "buyer_count",
            (col("buyer_count") / cohort_size).alias("retention"),
            "sales_amount",
        )
    )


def build_buyer_sketches(stored_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `order_count` and a HyperLogLog sketch of `buyers` per category and month."""
    orders = filter_valid_customer_numbers(
        stored_orders.filter(isnotnull("created_at"))
    )
    per_month = (
        join_lookup(
            orders,
            products.select("product_id", "category"),
            "product_id",
            ["order_id"],
        )
        .groupBy("category", utc_month("created_at").alias("order_period"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_number", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    return per_month.withColumn("order_period", month_label(col("order_period")))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per category, by month and overall ('all')."""
    periods = explode(array("order_period", lit("all")))
    return (
        sketches.withColumn("order_period", periods)
        .groupBy("category", "order_period")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )
