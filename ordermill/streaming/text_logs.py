"""Streaming ingestion of plain text log folders. Each file must be complete when it arrives."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.jobs import logs
from ordermill.schemas import LINE_POSITION_COLUMNS
from ordermill.sinks.writers import claim_directory
from ordermill.sources import folders
from ordermill.sources.files import number_lines, stream_text
from ordermill.streaming.runner import Queries, Schedule, start, start_queries

# Maps each log type to the job that validates and ingests its lines, and to its output table.
_LOG_TYPE_HANDLERS = {
    "access": (logs.ingest_access_logs, logs.request_table),
    "app": (logs.ingest_app_logs, logs.event_table),
}
_LOG_FIELDS = (
    "ts",
    "level",
    "method",
    "url",
    "status",
    "duration_ms",
    "msg",
    "err",
    "body",
)


@dataclass(frozen=True)
class TextLogs:
    """Ingests logs into numbered lines, requests, events and quarantined rows under `path`."""

    spark: SparkSession
    path: str

    def start(
        self,
        access_folder: str,
        app_folder: str,
        schedule: Schedule,
        files_per_batch: int | None = None,
    ) -> Queries:
        """Start separately checkpointed queries for web access logs and link board app logs."""

        def start_log_query(log_type: str, folder: str) -> Queries:
            lines = stream_text(self.spark, folder, files_per_batch)
            return start(
                f"{log_type}_text_logs",
                lines,
                partial(self._ingest, log_type),
                schedule,
            )

        return start_queries(
            lambda: start_log_query("access", access_folder),
            lambda: start_log_query("app", app_folder),
        )

    def lines_folder(self, log_type: str) -> str:
        """Return the folder of numbered 'access' or 'app' lines that downstream log jobs read."""
        return f"{self.path}/{log_type}_lines"

    def outcomes(self) -> DataFrame:
        """Return each ingested line with `log_kind` and its parsed fields or `rejected_line`."""
        outcome_dfs = []
        for log_type, (_, open_table) in _LOG_TYPE_HANDLERS.items():
            table = open_table(self.spark, self._table_path(log_type))
            rejected_df = table.quarantined().withColumnRenamed("line", "rejected_line")
            combined_df = table.accepted().unionByName(
                rejected_df, allowMissingColumns=True
            )
            outcome_dfs.append(combined_df.withColumn("log_kind", lit(log_type)))
        all_lines = DataFrame.unionByName(*outcome_dfs, allowMissingColumns=True)
        return all_lines.select(
            "log_kind", *LINE_POSITION_COLUMNS, *_LOG_FIELDS, "rejected_line"
        )

    def _ingest(self, log_type: str, batch_df: DataFrame, batch_id: int) -> None:
        claim_directory(self.spark, self.lines_folder(log_type))
        lines = number_lines(
            batch_df if log_type == "app" else batch_df.drop("logged_at")
        )
        # Downstream streams consume these files and would reprocess them if a retry overwrote them.
        folders.write_parquet_if_absent(
            lines, f"{self.lines_folder(log_type)}/batch_id={batch_id}"
        )
        ingest, _ = _LOG_TYPE_HANDLERS[log_type]
        ingest(lines, self._table_path(log_type), batch_id)

    def _table_path(self, log_type: str) -> str:
        return f"{self.path}/{log_type}_entries"
