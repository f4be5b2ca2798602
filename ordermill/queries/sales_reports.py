"""Reports on the order store."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import buyers, product_flows, sales_reports
from ordermill.plans.reuse import materialize_as_table
from ordermill.queries.inputs import InputTables


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by source and state, with subtotals for each and a grand total."""
    inputs = InputTables(spark, data_dir)
    return sales_reports.build_sales_cube(inputs.stored_orders(), inputs.customers())


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per source with a seven-day rolling sum and a cumulative sum."""
    inputs = InputTables(spark, data_dir)
    daily_sales_df = sales_reports.aggregate_daily_sales(
        inputs.stored_orders(), inputs.customers()
    )
    return sales_reports.with_trend(daily_sales_df)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    inputs = InputTables(spark, data_dir)
    return sales_reports.get_top_products(inputs.stored_orders(), inputs.products())


def vendor_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vendor's monthly statement with a month-over-month comparison."""
    inputs = InputTables(spark, data_dir)
    return sales_reports.build_vendor_statements(
        inputs.stored_orders(), inputs.products()
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's order count, spending and overall rank."""
    return buyers.compute_customer_value(InputTables(spark, data_dir).stored_orders())


def source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer counts, repeat buyer counts and spending per acquisition source."""
    inputs = InputTables(spark, data_dir)
    return buyers.compute_source_conversion(inputs.stored_orders(), inputs.customers())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    return buyers.compute_cohort_retention(InputTables(spark, data_dir).stored_orders())


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a buyer sketch per category and month and return the estimated distinct counts."""
    inputs = InputTables(spark, data_dir)
    sketches_df = buyers.build_buyer_sketches(inputs.stored_orders(), inputs.products())
    return buyers.estimate_distinct_buyers(
        materialize_as_table(sketches_df, "buyer_sketches")
    )


def next_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product-to-product transitions between customers' consecutive orders."""
    return product_flows.count_product_transitions(
        InputTables(spark, data_dir).stored_orders()
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find families of products connected by frequent purchase transitions."""
    return product_flows.find_product_families(
        InputTables(spark, data_dir).stored_orders()
    )


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over the purchase transition graph."""
    return product_flows.compute_product_page_rank(
        InputTables(spark, data_dir).stored_orders()
    )
