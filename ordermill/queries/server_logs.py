"""Queries on web server access logs and the link board's application logs."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import logs
from ordermill.models.log_templates import mine_templates
from ordermill.operators import access_logs, app_logs, incidents
from ordermill.plans.reuse import new_work_path
from ordermill.queries.inputs import InputTables


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid access log lines into typed requests without writing them."""
    return InputTables(spark, data_dir).requests()


def ingest_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest access logs into request and quarantine tables, and return the request table."""
    lines_df = InputTables(spark, data_dir).lines("access_log_lines")
    return logs.ingest_access_logs(
        lines_df, new_work_path(spark, "ingest_access_logs")
    ).accepted()


def ingest_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest application logs into event and quarantine tables, and return the event table."""
    lines_df = InputTables(spark, data_dir).lines("app_log_lines")
    return logs.ingest_app_logs(
        lines_df, new_work_path(spark, "ingest_app_logs")
    ).accepted()


def access_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request rate, traffic share, failures and latency per HTTP method."""
    return access_logs.method_profile(InputTables(spark, data_dir).requests())


def access_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, failures and latency per server and minute, zero-filling gaps."""
    return access_logs.minute_series(InputTables(spark, data_dir).requests())


def access_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per method and path."""
    return access_logs.latency_percentiles(InputTables(spark, data_dir).requests())


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per hour and method."""
    return access_logs.estimate_hourly_latency(InputTables(spark, data_dir).requests())


def access_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which the request failure rate exceeded 25% in every minute."""
    return incidents.detect_outages(InputTables(spark, data_dir).requests())


def outage_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each outage with backend responses and application errors from the same period."""
    inputs = InputTables(spark, data_dir)
    errors_df = app_logs.error_events(inputs.lines("app_log_lines"))
    return incidents.build_incident_reports(
        inputs.requests(), inputs.table("backend_responses"), errors_df
    )


def access_log_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-server log gaps over five minutes, with other servers' activity during each."""
    return incidents.detect_log_gaps(InputTables(spark, data_dir).requests())


def mine_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and count message templates in the application logs, flagging new ones."""
    return mine_templates(InputTables(spark, data_dir).lines("app_log_lines"))


def mine_release_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates across all board servers, including those on a newer release."""
    inputs = InputTables(spark, data_dir)
    return mine_templates(
        inputs.lines("app_log_lines").union(inputs.lines("release_log_lines"))
    )
