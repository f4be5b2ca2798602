"""Queries on customer master data and the product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs.customers import CustomerTable, load_exports
from ordermill.operators.customers import parse_customer_exports, upsert_customers
from ordermill.operators.reconciliation import restate_sales
from ordermill.plans.reuse import new_work_path
from ordermill.queries.inputs import InputTables
from ordermill.sources.catalogue import read_catalogue, write_catalogue


def source_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer exports into typed rows and quarantine malformed lines."""
    lines_df = InputTables(spark, data_dir).table("customer_file_lines")
    return load_exports(lines_df, new_work_path(spark, "source_customers_csv")).drop(
        "customer_id"
    )


def source_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product catalogue to CSV and read it back."""
    export_dir = new_work_path(spark, "source_products_csv")
    write_catalogue(InputTables(spark, data_dir).products(), export_dir)
    return read_catalogue(spark, export_dir)


def refresh_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into a copy of the customer table and return each customer's outcome."""
    inputs = InputTables(spark, data_dir)
    table = CustomerTable(spark, new_work_path(spark, "refresh_customers"))
    table.seed(inputs.customers())
    table.refresh(inputs.table("customer_file_lines"), batch_id=0)
    return table.read_outcomes(batch_id=0)


def restate_sales_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical sales per source and state before and after the customer refresh."""
    inputs = InputTables(spark, data_dir)
    customers_df = inputs.customers()
    exports_df = parse_customer_exports(inputs.table("customer_file_lines"))
    return restate_sales(
        inputs.stored_orders(), customers_df, upsert_customers(customers_df, exports_df)
    )
