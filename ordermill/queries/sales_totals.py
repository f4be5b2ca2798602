"""Sales totals from the order topic, and their changelog."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import changelog
from ordermill.operators import sales
from ordermill.plans.reuse import materialize, new_work_path
from ordermill.queries.inputs import InputTables
from ordermill.schemas import MESSAGE_POSITION_COLUMNS, SALES_GROUP_COLUMNS
from ordermill.sinks.jdbc import embedded_database_url

# Session config prefix for the reporting database's `url`, `table`, `user` and `password`.
JDBC_CONFIG_PREFIX = "spark.ordermill.jdbc"


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order message to every matching customer record to add source and state."""
    inputs = InputTables(spark, data_dir)
    order_columns = ("order_id", "created_at", "product_id", "quantity", "total")
    enriched_df = sales.enrich_orders(inputs.orders(), inputs.customers())
    return enriched_df.select(
        *MESSAGE_POSITION_COLUMNS,
        *order_columns,
        "customer_number",
        *SALES_GROUP_COLUMNS,
    )


def sales_by_source_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer source and state over the whole order topic."""
    inputs = InputTables(spark, data_dir)
    return sales.aggregate_sales_by_source_state(inputs.orders(), inputs.customers())


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole topic's sales totals with metadata for changelog batch 0."""
    return sales.with_batch_metadata(sales_by_source_state(spark, data_dir), batch_id=0)


def backfill_sales_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the changelog from the topic with one batch per day and return it."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_path(spark, "backfill_sales_changelog")
    return changelog.backfill_changelog(inputs.messages(), inputs.customers(), work_dir)


def sink_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the totals to a JDBC table as batches 0 and 1, simulating two runs, and read it back.

    The connection is configured by `spark.ordermill.jdbc.*`. If `url` is unset, a single-machine
    session falls back to an embedded database that is visible only to its own process.
    """
    option_names = ("url", "table", "user", "password")
    options = {
        name: spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{name}", None)
        for name in option_names
    }
    url = options.pop("url")
    table = options.pop("table")
    credentials = {name: value for name, value in options.items() if value is not None}
    changelog_table = changelog.jdbc_changelog(
        spark,
        url or embedded_database_url(spark),
        table or "sales_changelog",
        credentials,
    )
    totals_df = materialize(sales_by_source_state(spark, data_dir))
    for batch_id in (0, 1):
        changelog.append_totals(totals_df, changelog_table, batch_id)
    return changelog_table.read()
