"""Queries on the link board's posts, votes and backend responses."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import board
from ordermill.operators import board_reports, links, responses
from ordermill.operators.orders import encode_orders
from ordermill.plans.reuse import new_work_path
from ordermill.queries.inputs import InputTables
from ordermill.sources.topics import FolderTopic


def normalize_link_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted URL in normalized form, or the reason it is invalid."""
    requests_df = (
        InputTables(spark, data_dir)
        .submissions()
        .select("request_id", "url")
        .distinct()
    )
    return links.normalize_urls(requests_df).drop("url")


def validate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's rejection reason, or null if it is valid."""
    validated_df = links.validate_links(InputTables(spark, data_dir).submissions())
    return validated_df.select("request_id", "reject_reason").distinct()


def validate_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vote request with its link ID or rejection reason."""
    validated_df = links.validate_votes(InputTables(spark, data_dir).votes())
    return validated_df.select("request_id", "link_id", "reject_reason").distinct()


def assign_link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct accepted URL with its link ID."""
    posts_df = links.get_accepted_posts(InputTables(spark, data_dir).submissions())
    return posts_df.select("url", "link_id").distinct()


def encode_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored orders, accepted posts and accepted votes to JSON without publishing."""
    inputs = InputTables(spark, data_dir)
    posts_df = links.encode_posts(links.validate_links(inputs.submissions().distinct()))
    votes_df = links.encode_votes(links.validate_votes(inputs.votes().distinct()))
    message_sources = (
        ("order", "order_id", encode_orders(inputs.stored_orders())),
        ("post", "request_id", posts_df.filter(links.is_accepted())),
        ("vote", "request_id", votes_df.filter(links.is_accepted())),
    )
    message_dfs = (
        df.selectExpr(
            f"'{kind}' AS kind", f"string({id_column}) AS record_id", "payload"
        )
        for kind, id_column, df in message_sources
    )
    return reduce(DataFrame.unionByName, message_dfs)


def post_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted submissions and return each request with its payload or rejection reason."""
    work_dir = new_work_path(spark, "post_links")
    submissions_df = InputTables(spark, data_dir).submissions()
    validated_df = board.post_links(
        submissions_df, FolderTopic(f"{work_dir}/posts"), f"{work_dir}/rejected"
    )
    post_columns = ("link_id", "normal_url AS url", "clean_title AS title", "payload")
    return validated_df.selectExpr("request_id", "reject_reason", *post_columns)


def post_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted votes and return each request with its payload or rejection reason."""
    work_dir = new_work_path(spark, "post_votes")
    votes_df = InputTables(spark, data_dir).votes()
    validated_df = board.post_votes(
        votes_df, FolderTopic(f"{work_dir}/votes"), f"{work_dir}/rejected"
    )
    return validated_df.select("request_id", "reject_reason", "link_id", "payload")


def rank_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and label the links in each list returned by a backend."""
    rejects_path = new_work_path(spark, "rank_link_lists")
    return board.rank_link_lists(
        InputTables(spark, data_dir).responses(), rejects_path
    ).drop("received_at")


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed backend responses, each with a truncated body."""
    return responses.failed_responses(
        InputTables(spark, data_dir).table("backend_responses")
    )


def backend_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing, failed and undecodable responses per backend and day."""
    return responses.summarize_backend_health(
        responses.decode_responses(InputTables(spark, data_dir).responses())
    )


def link_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each link's rank history across the lists served by the board."""
    decoded_df = responses.decode_responses(InputTables(spark, data_dir).responses())
    return responses.summarize_rank_history(responses.rank_links(decoded_df))


def link_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all posted links by vote count."""
    inputs = InputTables(spark, data_dir)
    return board_reports.leaderboard(inputs.submissions(), inputs.votes())


def link_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct URLs that share a link ID, and the resulting ambiguous votes."""
    inputs = InputTables(spark, data_dir)
    return board_reports.find_link_id_collisions(inputs.submissions(), inputs.votes())


def board_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected posts and votes per day and rejection reason."""
    inputs = InputTables(spark, data_dir)
    return board_reports.count_request_outcomes(inputs.submissions(), inputs.votes())
