"""Run jobs using the deployment settings. Each public method is a CLI command."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import board, changelog, logs, orders, publish
from ordermill.jobs.customers import CustomerTable
from ordermill.operators.orders import type_orders
from ordermill.settings import Settings, SettingsError
from ordermill.sinks.order_store import ParquetOrderStore
from ordermill.sources.files import read_lines
from ordermill.streaming.held_orders import HeldOrderSales
from ordermill.streaming.hourly_sales import HourlySales
from ordermill.streaming.lag import LagMonitor
from ordermill.streaming.latest_sales import LatestOrderSales
from ordermill.streaming.logs import ErrorCounts, FailureAlerts
from ordermill.streaming.redeliveries import DistinctOrders
from ordermill.streaming.runner import await_queries
from ordermill.streaming.sessions import CustomerSessions
from ordermill.streaming.text_logs import TextLogs
from ordermill.streaming.votes import EarlyVotes, VoteTally

# Jobs available to the `follow` command: job name -> (job class, *input names).
STREAMING_JOBS = {
    "hourly_sales": (HourlySales, "orders", "customers"),
    "latest_order_sales": (LatestOrderSales, "orders", "customers"),
    "held_order_sales": (HeldOrderSales, "orders", "customers"),
    "distinct_orders": (DistinctOrders, "orders"),
    "customer_sessions": (CustomerSessions, "orders"),
    "failure_alerts": (FailureAlerts, "access_logs"),
    "error_counts": (ErrorCounts, "app_logs"),
    "vote_tally": (VoteTally, "votes"),
    "early_votes": (EarlyVotes, "submissions", "votes"),
}


@dataclass(frozen=True)
class Commands:
    """CLI commands. `source` is the path to an input batch and `batch_id` identifies that batch."""

    spark: SparkSession
    settings: Settings

    def publish(self, source: str, batch_id: int) -> None:
        """Publish order CSV files to the order topic."""
        rejects_path = self.settings.output("malformed_order_lines")
        topic = self.settings.topic()
        report = publish.publish_order_files(
            self.spark, source, topic, rejects_path, batch_id=batch_id
        )
        print(f"published {report.published}, set aside {report.set_aside}")

    def resend(self, source: str) -> None:
        """Publish orders from the CSV files that are missing from the order topic."""
        topic = self.settings.topic()
        lines = read_lines(self.spark, source)
        print(
            f"resent {publish.resend_undelivered(lines, topic.read(self.spark), topic).count()}"
        )

    def republish(self, topic: str) -> None:
        """Publish the whole order store to the named topic, for a new consumer to replay."""
        publish.republish_orders(self._stored_orders(), self.settings.topic(topic))

    def seed_store(self, source: str) -> None:
        """Load a Parquet table of existing orders into the order store."""
        orders.seed_store(
            self.spark.read.parquet(source), self.settings.store(self.spark)
        )

    def merge_store(self, source: str, batch_id: int) -> None:
        """Upsert a Parquet table of order messages into the store. Stop any consumers first."""
        store = self.settings.store(self.spark)
        rejects_path = self.settings.output("keyless_messages")
        orders.upsert_orders(
            type_orders(self.spark.read.parquet(source)), store, rejects_path, batch_id
        )

    def consume(self, catch_up: bool = False, record_lag: bool = False) -> None:
        """Consume the order topic and update the order store and sales changelog."""
        consumer = self.settings.consumer(self.spark, catch_up)
        monitor = None
        if record_lag:
            path = self.settings.output("consumer_lag")
            lag_options = self.settings.optional("lag")
            monitor = LagMonitor(self.spark, consumer.topic, path, **lag_options)
        consumer.run(monitor)

    def follow(self, job: str, catch_up: bool = False) -> None:
        """Run the named streaming job."""
        job_class, *input_names = STREAMING_JOBS[job]
        streaming_job = job_class(self.spark, self.settings.output(job))
        await_queries(
            streaming_job.start(
                *map(self._input, input_names), self.settings.schedule(catch_up)
            )
        )

    def follow_text_logs(self, catch_up: bool = False) -> None:
        """Ingest plain-text access and board log files as they arrive, adding line numbers."""
        job = TextLogs(self.spark, self.settings.output("text_logs"))
        log_dirs = self.settings.required("text_logs")
        await_queries(job.start(schedule=self.settings.schedule(catch_up), **log_dirs))

    def screen_orders(self) -> None:
        """Split order topic messages into valid orders and dead letters."""
        orders.validate_and_write_messages(
            self._messages(), self.settings.output("screened_orders")
        )

    def compact_store(self) -> None:
        """Compact a Parquet order store into a snapshot to speed up reads."""
        store = self.settings.store(self.spark)
        if not isinstance(store, ParquetOrderStore):
            raise SettingsError("only a store of kind folder needs compacting")
        store.compact()

    def archive_orders(self) -> None:
        """Export the order store to an archive partitioned by month."""
        orders.archive_orders(
            self._stored_orders(), self.settings.output("order_archive")
        )

    def backfill_changelog(self) -> None:
        """Rebuild the sales changelog from the order topic, with one batch per day."""
        path = self.settings.output("rebuilt_changelog")
        changelog.backfill_changelog(self._messages(), self._input("customers"), path)

    def compact_changelog(self) -> None:
        """Write the current totals from the sales changelog to a separate table."""
        changelog_df = self.settings.changelog(self.spark).read()
        changelog.write_current_totals(
            changelog_df, self.settings.output("current_totals")
        )

    def refresh_customers(self, source: str, batch_id: int) -> None:
        """Upsert customer CSV exports, seeding the table from existing customers if it is new."""
        table = CustomerTable(self.spark, self.settings.output("customers"))
        if table.is_new():
            table.seed(self._input("customers"))
        table.refresh(read_lines(self.spark, source), batch_id)

    def post_links(self, source: str, batch_id: int) -> None:
        """Publish post messages from a Parquet table of link submissions."""
        topic = self.settings.topic("posts")
        rejects_path = self.settings.output("rejected_posts")
        board.post_links(self.spark.read.parquet(source), topic, rejects_path, batch_id)

    def post_votes(self, source: str, batch_id: int) -> None:
        """Publish vote messages from a Parquet table of vote requests."""
        topic = self.settings.topic("votes")
        rejects_path = self.settings.output("rejected_votes")
        board.post_votes(self.spark.read.parquet(source), topic, rejects_path, batch_id)

    def ingest_access_logs(self, source: str, batch_id: int) -> None:
        """Ingest web server log files into the request table."""
        lines = read_lines(self.spark, source)
        logs.ingest_access_logs(lines, self.settings.output("requests"), batch_id)

    def ingest_app_logs(self, source: str, batch_id: int) -> None:
        """Ingest a Parquet table of link board log lines into the event table."""
        lines = read_lines(self.spark, source, "parquet")
        logs.ingest_app_logs(lines, self.settings.output("events"), batch_id)

    def _messages(self) -> DataFrame:
        return self.settings.topic().read(self.spark)

    def _stored_orders(self) -> DataFrame:
        return self.settings.store(self.spark).orders()

    def _input(self, name: str) -> DataFrame:
        if name == "orders":
            return self.settings.topic().stream(self.spark)
        if name == "customers":
            return self.settings.customers(self.spark)
        return self.settings.feed(self.spark, name)
