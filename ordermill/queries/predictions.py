"""Models trained on stored orders before a cutoff date, with later orders held out for testing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import forecast, recommendations, repeat_purchase, segments
from ordermill.operators.sales_reports import aggregate_daily_sales
from ordermill.queries.inputs import InputTables


def customer_segments(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        InputTables(spark, data_dir).stored_orders(), cutoff
    )


def forecast_source_sales(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Forecast four weeks of daily sales per source, alongside the baseline and actuals."""
    inputs = InputTables(spark, data_dir)
    return forecast.forecast_sales(
        aggregate_daily_sales(inputs.stored_orders(), inputs.customers()), cutoff
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Predict each buyer's probability of reordering within 90 days, with the actual outcome."""
    return repeat_purchase.predict_repeat_purchase(
        InputTables(spark, data_dir).stored_orders(), cutoff
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Recommend five products each buyer has not yet purchased and flag those ordered later."""
    return recommendations.recommend_products(
        InputTables(spark, data_dir).stored_orders(), cutoff
    )
