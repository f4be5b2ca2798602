"""Streaming link board aggregations: points per link and first-hour votes per post."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros

from ordermill.functions.times import (
    HOUR,
    truncate_timestamp,
    timestamp_literal,
    add_micros,
)
from ordermill.operators.board_reports import early_votes, tally_votes
from ordermill.operators.links import get_accepted_posts, get_accepted_votes
from ordermill.plans.joins import join_lookup
from ordermill.sinks.keyed import KeyedTable
from ordermill.streaming.redeliveries import deduplicate_stream
from ordermill.streaming.runner import LARGE_STATE_SETTINGS, Queries, Schedule, start

POINTS_SCHEMA = (
    "link_id bigint, points bigint, first_vote_at timestamp, last_vote_at timestamp"
)
EARLY_VOTES_SCHEMA = (
    "request_id bigint, link_id bigint, posted_at timestamp, "
    "early_votes bigint, first_vote_at timestamp"
)
_REQUEST_SCHEMA = (
    "is_post boolean, request_id bigint, received_at timestamp, link_id bigint"
)


class VoteTally:
    """Maintains points per link in a table at `path`, deduplicating redelivered requests."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, POINTS_SCHEMA, ["link_id"])

    def start(self, votes: DataFrame, schedule: Schedule) -> Queries:
        """Start the streaming query that aggregates vote requests."""
        deduplicated_votes = deduplicate_stream(
            get_accepted_votes(votes), ["request_id"]
        )
        return start(
            "vote_tally",
            tally_votes(deduplicated_votes),
            self._table.upsert,
            schedule,
            LARGE_STATE_SETTINGS,
        )

    def points(self) -> DataFrame:
        """Return the points and the first and last vote timestamps for each link with votes."""
        return self._table.read()


class EarlyVotes:
    """Maintains each post's first-hour vote count in a table under `path`.

    A stream-stream join would match every repost of a popular link with each of its votes, and
    without a watermark it couldn't emit posts with no votes. Instead, requests are persisted and
    each micro-batch recomputes counts for only the affected links and hours.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._requests = KeyedTable(
            spark,
            f"{path}/requests",
            _REQUEST_SCHEMA,
            ["is_post", "request_id"],
            sort_by=["received_at"],
        )
        self._counts = KeyedTable(
            spark, f"{path}/counts", EARLY_VOTES_SCHEMA, ["request_id"]
        )

    def start(
        self, submissions: DataFrame, votes: DataFrame, schedule: Schedule
    ) -> Queries:
        """Start a query over the submission and vote streams. Either may lag behind the other."""
        accepted_posts = (
            get_accepted_posts(submissions)
            .drop("url", "title")
            .withColumn("is_post", lit(True))
        )
        accepted_votes = get_accepted_votes(votes).withColumn("is_post", lit(False))
        return start(
            "early_votes",
            accepted_posts.unionByName(accepted_votes),
            self.apply,
            schedule,
        )

    def apply(self, requests: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of accepted requests and recompute counts for the affected posts."""
        self._requests.upsert(requests.distinct(), batch_id)
        new_requests = self._requests.changes(batch_id)
        received_micros = unix_micros("received_at")
        min_micros, max_micros = new_requests.agg(
            F.min(received_micros), F.max(received_micros)
        ).first()
        if min_micros is None:
            return

        # The time filter lets Spark skip files from older batches.
        start_time = timestamp_literal(min_micros - 2 * HOUR)
        end_time = timestamp_literal(max_micros + 2 * HOUR)
        is_in_range = col("received_at").between(start_time, end_time)
        requests_in_range = self._requests.versions(before=batch_id + 1).filter(
            is_in_range
        )
        requests_with_hour = requests_in_range.select(
            *self._requests.columns, _received_hour().alias("hour")
        )
        affected_requests = join_lookup(
            requests_with_hour,
            _get_affected_hours(new_requests),
            ["link_id", "hour"],
            ["request_id"],
        )
        posts = affected_requests.filter("is_post AND recount").distinct()
        self._counts.upsert(
            early_votes(posts, affected_requests.filter("NOT is_post").distinct()),
            batch_id,
        )

    def counts(self) -> DataFrame:
        """Return one row per accepted post with its `early_votes` and first vote timestamp."""
        return self._counts.read()


def _received_hour() -> Column:
    return truncate_timestamp("received_at", HOUR)


def _get_affected_hours(new_requests: DataFrame) -> DataFrame:
    """Return the (link, hour) buckets around new requests, flagging those whose posts to `recount`.

    A request affects posts in the same hour and the previous hour. The next hour is included
    because the vote windows of those posts can extend into it.
    """
    exploded_requests = new_requests.withColumn("step", explode(lit([-1, 0, 1])))
    by_link_and_hour = exploded_requests.groupBy(
        "link_id", add_micros(_received_hour(), col("step") * HOUR).alias("hour")
    )
    return by_link_and_hour.agg((F.min("step") <= 0).alias("recount"))
