"""Parse raw log lines into typed tables and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ordermill.operators.access_logs import parse_access_logs
from ordermill.operators.app_logs import parse_events
from ordermill.schemas import LINE_SCHEMA, TIMESTAMPED_LINE_SCHEMA
from ordermill.sinks.tables import QuarantiningTable

REQUEST = (
    "file_name string, line_no bigint, ts timestamp, level string, method string, url string, "
    "status int, duration_ms bigint"
)
EVENT = (
    "file_name string, line_no bigint, logged_at timestamp, level string, msg string, "
    "status int, url string, err string, body string"
)


def request_table(spark: SparkSession, path: str) -> QuarantiningTable:
    """Return the web server request table, with a quarantine for malformed lines."""
    return QuarantiningTable(spark, path, REQUEST, LINE_SCHEMA)


def event_table(spark: SparkSession, path: str) -> QuarantiningTable:
    """Return the link board event table, with a quarantine for malformed lines."""
    return QuarantiningTable(spark, path, EVENT, TIMESTAMPED_LINE_SCHEMA)


def ingest_access_logs(
    lines: DataFrame, path: str, batch_id: int = 0
) -> QuarantiningTable:
    """Parse web server log lines and write them to a request table."""
    table = request_table(lines.sparkSession, path)
    table.append(parse_access_logs(lines), isnotnull("ts"), batch_id)
    return table


def ingest_app_logs(
    lines: DataFrame, path: str, batch_id: int = 0
) -> QuarantiningTable:
    """Parse the board's key=value log lines into an event table. Requires a `logged_at` column."""
    table = event_table(lines.sparkSession, path)
    table.append(parse_events(lines), col("is_valid"), batch_id)
    return table
