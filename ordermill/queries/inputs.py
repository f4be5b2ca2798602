"""Readers for the query input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.access_logs import valid_requests
from ordermill.operators.orders import type_orders
from ordermill.sources.replay import prepare_replay
from ordermill.sources.tables import read_table, spread, table_path
from ordermill.sources.topics import FolderTopic


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables in a data directory."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read the named table without transformations."""
        return read_table(self.spark, self.data_dir, name)

    def messages(self) -> DataFrame:
        """Read the raw messages captured from the order topic."""
        return spread(self.table("order_messages"))

    def orders(self) -> DataFrame:
        """Read the captured order messages and parse them into typed columns."""
        return type_orders(self.messages())

    def stored_orders(self) -> DataFrame:
        """Read the order store."""
        return self.table("stored_orders")

    def customers(self) -> DataFrame:
        """Read the current customer records."""
        return self.table("shop_customers")

    def products(self) -> DataFrame:
        """Read the product catalogue."""
        return self.table("products")

    def submissions(self) -> DataFrame:
        """Read the link board's submissions."""
        return spread(self.table("link_submissions"))

    def votes(self) -> DataFrame:
        """Read the vote requests."""
        return self.table("link_votes")

    def responses(self) -> DataFrame:
        """Read the link board's backend responses."""
        return spread(self.table("backend_responses"))

    def lines(self, name: str) -> DataFrame:
        """Read a table of numbered lines from CSV or log files."""
        return spread(self.table(name))

    def requests(self) -> DataFrame:
        """Parse the access logs and return the valid requests."""
        return valid_requests(self.lines("access_log_lines"))

    def stream(self, name: str) -> DataFrame:
        """Replay the named table as a stream."""
        return prepare_replay(self.spark, self.path(name)).stream(self.spark)

    def order_topic(self) -> FolderTopic:
        """Return a topic that replays the captured order messages in several micro-batches."""
        replay = prepare_replay(self.spark, self.path("order_messages"))
        return FolderTopic(replay.folder, replay.files_per_batch)
