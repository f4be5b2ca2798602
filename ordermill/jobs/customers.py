"""Load customer exports and upsert them into the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from ordermill.operators import customers
from ordermill.operators.csv_lines import get_malformed_lines
from ordermill.schemas import (
    CUSTOMER_SCHEMA,
    CUSTOMER_DETAIL_COLUMNS,
    CUSTOMER_FILE_FIELDS,
    CUSTOMER_RECORD_SCHEMA,
    LINE_SCHEMA,
)
from ordermill.sinks.keyed import SEED_BATCH_ID, KeyedTable
from ordermill.sinks.tables import BatchTable

UNNUMBERED_RECORD = f"file_name string, line_no bigint, {CUSTOMER_RECORD_SCHEMA}"


def load_exports(lines: DataFrame, rejects_path: str, batch_id: int = 0) -> DataFrame:
    """Parse customer CSV exports into typed rows, writing malformed lines to `rejects_path`."""
    rejects_table = BatchTable(lines.sparkSession, rejects_path, LINE_SCHEMA)
    rejects_table.append(get_malformed_lines(lines, CUSTOMER_FILE_FIELDS), batch_id)
    return customers.parse_customer_exports(lines)


class CustomerTable(KeyedTable):
    """Table with one row per customer number. Rejects are quarantined in tables under its path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CUSTOMER_SCHEMA, ["customer_number"])
        self.malformed = BatchTable(spark, f"{path}/malformed_lines", LINE_SCHEMA)
        self.unnumbered = BatchTable(
            spark, f"{path}/unnumbered_records", UNNUMBERED_RECORD
        )

    def seed(self, customers_df: DataFrame) -> None:
        """Seed the table from existing customer records, deduplicated to one per customer."""
        self.load(customers.deduplicate_customers(customers_df))
        seed_df = customers_df.selectExpr(
            "*", "string(NULL) AS file_name", "bigint(NULL) AS line_no"
        )
        self._set_aside(customers.with_customer_number(seed_df), SEED_BATCH_ID)

    def refresh(self, export_lines: DataFrame, batch_id: int = 0) -> None:
        """Upsert the last exported record for each customer."""
        exports_df = load_exports(export_lines, self.malformed.path, batch_id)
        self.upsert(customers.get_latest_export_records(exports_df), batch_id)
        self._set_aside(exports_df, batch_id)

    def records(self) -> DataFrame:
        """Return the customers in the schema expected by the sales jobs."""
        return self.read().selectExpr(
            "string(customer_number) AS customer_id", *CUSTOMER_DETAIL_COLUMNS
        )

    def _set_aside(self, customers_df: DataFrame, batch_id: int) -> None:
        self.unnumbered.append(customers_df.filter(isnull("customer_number")), batch_id)
