"""Data quality and reconciliation checks on the order topic and the order store."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import order_history, reconciliation, topic_audit
from ordermill.queries.inputs import InputTables


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order on the topic with its validity interval."""
    return order_history.build_version_history(InputTables(spark, data_dir).orders())


def order_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders delivered more than once and the amount overcounted as a result."""
    return order_history.find_redelivered_orders(InputTables(spark, data_dir).orders())


def order_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and valid values per day and payload field."""
    return topic_audit.profile_field_quality(InputTables(spark, data_dir).messages())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names sent by producers, including those outside the expected schema."""
    return topic_audit.profile_schema_drift(InputTables(spark, data_dir).messages())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, offset gaps and out-of-order timestamps per partition."""
    return topic_audit.audit_offsets(
        InputTables(spark, data_dir).table("order_messages")
    )


def order_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order arrival delays per day, with the sales amount in each lateness bucket."""
    return topic_audit.profile_lateness(InputTables(spark, data_dir).orders())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's hot customer and product keys, with estimated message counts."""
    return topic_audit.hot_keys(InputTables(spark, data_dir).messages())


def reconcile_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily amounts across the topic, the sales totals and the order store."""
    inputs = InputTables(spark, data_dir)
    return reconciliation.reconcile_daily_sales(inputs.orders(), inputs.customers())


def unmatched_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales excluded from the totals because they have no matching customer."""
    inputs = InputTables(spark, data_dir)
    return reconciliation.aggregate_unmatched_sales(inputs.orders(), inputs.customers())


def repeated_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer keys and the amount by which they inflate the totals."""
    inputs = InputTables(spark, data_dir)
    return reconciliation.find_duplicate_customers(inputs.orders(), inputs.customers())


def audit_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders whose total is inconsistent with their subtotal, discount and tax."""
    return reconciliation.audit_amounts(InputTables(spark, data_dir).stored_orders())


def order_total_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders whose total is an outlier for their product."""
    return reconciliation.find_order_total_outliers(
        InputTables(spark, data_dir).stored_orders()
    )
