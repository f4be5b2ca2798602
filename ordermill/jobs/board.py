"""Link board jobs that publish requests as messages and build ranked lists from responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.operators import links, responses
from ordermill.plans.reuse import materialize
from ordermill.schemas import SUBMISSION_SCHEMA, VOTE_SCHEMA
from ordermill.sinks.tables import BatchTable
from ordermill.sources.topics import Topic

REJECTED_POST = f"{SUBMISSION_SCHEMA}, reject_reason string"
REJECTED_VOTE = f"{VOTE_SCHEMA}, reject_reason string"
REJECTED_LIST = "response_id bigint, received_at timestamp, backend string, status int, reason string"


def post_links(
    submissions_df: DataFrame, topic: Topic, rejects_path: str, batch_id: int = 0
) -> DataFrame:
    """Publish one message per valid submission and record rejects with their original values.

    Returns each distinct request with its `reject_reason` or published message.
    """
    validated_df = links.encode_posts(links.validate_links(submissions_df.distinct()))
    rejects_table = BatchTable(validated_df.sparkSession, rejects_path, REJECTED_POST)
    return _publish_and_record_rejects(
        validated_df, "posts", topic, rejects_table, batch_id
    )


def post_votes(
    votes_df: DataFrame, topic: Topic, rejects_path: str, batch_id: int = 0
) -> DataFrame:
    """Publish one message per valid vote and record rejects with their original values.

    Returns each distinct request with its `reject_reason` or published message.
    """
    validated_df = links.encode_votes(links.validate_votes(votes_df.distinct()))
    rejects_table = BatchTable(validated_df.sparkSession, rejects_path, REJECTED_VOTE)
    return _publish_and_record_rejects(
        validated_df, "votes", topic, rejects_table, batch_id
    )


def rank_link_lists(
    responses_df: DataFrame, rejects_path: str, batch_id: int = 0
) -> DataFrame:
    """Rank the links in each valid list response and record rejected lists with a reason."""
    lists_df = responses_df.filter(col("route") == responses.LIST_ROUTE)
    decoded_df = materialize(responses.decode_responses(lists_df).drop("body"))
    rejected_df = decoded_df.filter(col("condition") != "ok").withColumnRenamed(
        "condition", "reason"
    )
    BatchTable(responses_df.sparkSession, rejects_path, REJECTED_LIST).append(
        rejected_df, batch_id
    )
    return responses.rank_links(decoded_df)


def _publish_and_record_rejects(
    validated_df: DataFrame,
    message_type: str,
    topic: Topic,
    rejects_table: BatchTable,
    batch_id: int,
) -> DataFrame:
    validated_df = materialize(validated_df)
    rejects_table.append(validated_df.filter(~links.is_accepted()), batch_id)
    topic.publish(
        validated_df.filter(links.is_accepted()), delivery=f"{message_type}-{batch_id}"
    )
    return validated_df
