"""Streaming log jobs: failure alerts from web access logs and error counts from the board's logs.

By default, all late lines are counted and the on-disk state keeps one row per window. With a
`watermark_delay` such as '2 days', windows that far behind the latest event time are closed and
evicted from state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from ordermill.operators.access_logs import failure_rate, request_counts, valid_requests
from ordermill.operators.app_logs import error_events
from ordermill.sinks.keyed import KeyedTable
from ordermill.streaming.runner import LARGE_STATE_SETTINGS, Queries, Schedule, start

BASELINE_FAILURE_RATE = 0.05

ALERT_SCHEMA = (
    "window_start timestamp, requests bigint, failures bigint, failure_share double"
)
SERVER_ERRORS_SCHEMA = (
    "hour_start timestamp, msg string, file_name string, "
    "error_count bigint, first_seen timestamp, last_seen timestamp"
)


class FailureAlerts:
    """Maintains failure alerts in a table at `path`, using 5-minute windows sliding by 1 minute."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        failure_rate_threshold: float = 2 * BASELINE_FAILURE_RATE,
        min_failures: int = 3,
    ):
        self.alert_share = failure_rate_threshold
        self.least_failures = min_failures
        self._table = KeyedTable(spark, path, ALERT_SCHEMA, ["window_start"])

    def start(
        self, lines: DataFrame, schedule: Schedule, watermark_delay: str | None = None
    ) -> Queries:
        """Start the streaming query over the access log lines."""
        windows = (
            _with_optional_watermark(valid_requests(lines), "ts", watermark_delay)
            .groupBy(window("ts", "5 minutes", "1 minute"))
            .agg(*request_counts())
            .withColumns(
                {"window_start": col("window.start"), "failure_share": failure_rate()}
            )
        )
        return start(
            "failure_alerts",
            windows,
            self._raise_or_withdraw,
            schedule,
            LARGE_STATE_SETTINGS,
        )

    def alerts(self) -> DataFrame:
        """Return the active alerts, based on all lines processed so far."""
        return self._table.read()

    def _raise_or_withdraw(self, windows: DataFrame, batch_id: int) -> None:
        is_alert = (col("failures") >= self.least_failures) & (
            failure_rate() > self.alert_share
        )
        self._table.upsert(windows, batch_id, delete=~is_alert)


class ErrorCounts:
    """Maintains hourly counts of each error message in a table at `path`.

    Streaming aggregations do not support exact distinct counts, so the table has a row per server.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, SERVER_ERRORS_SCHEMA, ["hour_start", "msg", "file_name"]
        )

    def start(
        self, lines: DataFrame, schedule: Schedule, watermark_delay: str | None = None
    ) -> Queries:
        """Start the streaming query over the board's application log lines."""
        server_counts = (
            _with_optional_watermark(error_events(lines), "logged_at", watermark_delay)
            .groupBy(window("logged_at", "1 hour"), "msg", "file_name")
            .agg(
                count("*").alias("error_count"),
                F.min("logged_at").alias("first_seen"),
                F.max("logged_at").alias("last_seen"),
            )
            .withColumn("hour_start", col("window.start"))
        )
        return start(
            "error_counts",
            server_counts,
            self._table.upsert,
            schedule,
            LARGE_STATE_SETTINGS,
        )

    def counts(self) -> DataFrame:
        """Return error count, server count, and first and last seen times by hour and message."""
        return (
            self._table.read()
            .groupBy("hour_start", "msg")
            .agg(
                F.sum("error_count").alias("error_count"),
                count("*").alias("server_count"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )


def _with_optional_watermark(
    df: DataFrame, event_time_col: str, delay: str | None
) -> DataFrame:
    return df.withWatermark(event_time_col, delay) if delay else df
