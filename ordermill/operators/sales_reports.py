"""Reports on the order store by source, state, day, product and vendor.

Only orders with a finite total are included. Returns have negative totals and reduce sales.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    isnotnull,
    lit,
    month,
    row_number,
    try_divide,
    unix_date,
    year,
    zeroifnull,
)

from ordermill.functions import exact
from ordermill.functions.numbers import is_finite, sum_finite
from ordermill.functions.times import utc_date, utc_month
from ordermill.operators.customers import (
    get_customer_groups,
    filter_valid_customer_numbers,
)
from ordermill.operators.sales import sum_weighted_by_listings
from ordermill.plans.joins import join_lookup, join_null_safe
from ordermill.plans.reuse import materialize
from ordermill.schemas import SALES_GROUP_COLUMNS

# The cube's grains, indexed by grouping ID.
_GRAINS = ["source_state", "source", "state", "all"]


def aggregate_sales_by_customer(stored_orders: DataFrame) -> DataFrame:
    """Return the number of `orders` and their total `amount` per customer number."""
    per_customer = filter_valid_customer_numbers(
        stored_orders.filter(is_finite("total"))
    ).groupBy("customer_number")
    return per_customer.agg(count("*").alias("orders"), F.sum("total").alias("amount"))


def build_sales_cube(stored_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and sales by source and state, with subtotals and a grand total.

    `grain` distinguishes the null of a rolled-up dimension from an actual null source or state.
    """
    cube = (
        aggregate_sales_by_customer(stored_orders)
        .join(get_customer_groups(customers), "customer_number")
        .cube(*SALES_GROUP_COLUMNS)
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            sum_weighted_by_listings("orders").alias("order_count"),
            count_distinct("customer_number").alias("buyer_count"),
            sum_weighted_by_listings("amount").alias("sales_amount"),
        )
    )
    mean = (col("sales_amount") / col("order_count")).alias("mean_amount")
    return cube.select(
        "grain",
        *SALES_GROUP_COLUMNS,
        "order_count",
        "buyer_count",
        "sales_amount",
        mean
    )


def aggregate_daily_sales(stored_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return `order_count` and `sales_amount` per source and UTC `order_date` that has orders."""
    orders = filter_valid_customer_numbers(
        stored_orders.filter(isnotnull("created_at") & is_finite("total"))
    )
    grouped_customers = filter_valid_customer_numbers(customers).groupBy(
        "customer_number", "source"
    )
    sources = grouped_customers.agg(count("*").alias("listings"))
    return (
        join_lookup(orders, sources, "customer_number", ["order_id"])
        .groupBy("source", utc_date("created_at").alias("order_date"))
        .agg(
            F.sum("listings").alias("order_count"),
            sum_weighted_by_listings("total").alias("sales_amount"),
        )
    )


def with_trend(daily_sales: DataFrame) -> DataFrame:
    """Add each source's rolling sales total over seven calendar days and its running total."""
    date_window = Window.partitionBy("source").orderBy(unix_date("order_date"))
    return daily_sales.withColumns(
        {
            "week_amount": F.sum("sales_amount").over(date_window.rangeBetween(-6, 0)),
            "running_amount": F.sum("sales_amount").over(date_window),
        }
    )


def get_top_products(
    stored_orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by sales in each category, with their share of category sales."""
    # Use fixed-point sums so offsetting sales and returns net to 0 without floating-point error.
    per_band = (
        exact.with_fixed_point_units(stored_orders.filter(is_finite("total")), "total")
        .groupBy("product_id", "band")
        .agg(
            count("*").alias("orders"),
            F.sum(zeroifnull("quantity")).alias("quantity"),
            F.sum("units").alias("amount"),
        )
    )
    catalogue = products.select("product_id", "category", "title")
    enriched = materialize(per_band.join(catalogue, "product_id"))
    amount = F.sum(exact.to_double("amount"))
    per_product = enriched.groupBy(*catalogue.columns).agg(
        F.sum("orders").alias("order_count"),
        F.sum("quantity").alias("units"),
        amount.alias("sales_amount"),
    )
    category_bands = enriched.groupBy("category", "band").agg(
        F.sum("amount").alias("amount")
    )
    per_category = category_bands.groupBy("category").agg(
        amount.alias("category_amount")
    )

    # Spark applies the top-N limit per task before the shuffle, so a large category stays cheap.
    rounded_sales = F.round("sales_amount", 2)
    rank_window = Window.partitionBy("category").orderBy(
        rounded_sales.desc(), "product_id"
    )
    ranked = per_product.withColumn("sales_rank", row_number().over(rank_window))
    top_products = ranked.filter(col("sales_rank") <= top_n)
    return join_null_safe(top_products, per_category, ["category"], "inner").select(
        "category",
        "sales_rank",
        "product_id",
        "title",
        "order_count",
        "units",
        "sales_amount",
        try_divide("sales_amount", "category_amount").alias("category_share"),
    )


def build_vendor_statements(stored_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly totals per vendor, along with the previous calendar month's sales.

    Orders for unknown products are kept and grouped under a null vendor.
    """
    measures = {
        "order_count": count("*"),
        "units": F.sum(zeroifnull("quantity")),
        "sales_amount": F.sum("total"),
        "discount_amount": sum_finite("discount"),
        "tax_amount": sum_finite("tax"),
    }
    per_vendor = (
        stored_orders.filter(isnotnull("created_at") & is_finite("total"))
        .groupBy("product_id", utc_month("created_at").alias("order_month"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(products.select("product_id", "vendor"), "product_id", "left")
        .groupBy("vendor", "order_month")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    month_index = year("order_month") * 12 + month("order_month")
    previous_month_window = (
        Window.partitionBy("vendor").orderBy(month_index).rangeBetween(-1, -1)
    )
    return per_vendor.withColumn(
        "previous_amount", F.sum("sales_amount").over(previous_month_window)
    )
