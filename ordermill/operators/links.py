"""Row-level validation and encoding of link board posts and votes, for batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, when

from ordermill.functions import urls
from ordermill.functions.json_text import json_object
from ordermill.functions.numbers import parse_strict_integer
from ordermill.functions.text import is_missing, trim_unicode
from ordermill.plans.reuse import with_columns_once


def normalize_urls(submissions: DataFrame) -> DataFrame:
    """Add the normalized URL as `normal_url`, or its validation error as `problem`."""
    url = col("trimmed_url")
    parts = col("url_parts")
    trimmed = submissions.withColumn("trimmed_url", trim_unicode(col("url")))
    parsed = with_columns_once(trimmed, url_parts=urls.split_url(url))
    is_invalid = urls.is_invalid_url(url, parts)
    url_error = when(is_missing(url), "empty url").when(is_invalid, "invalid url")
    normalized_url = when(isnull("problem"), urls.normal_url(parts)).alias("normal_url")
    return with_columns_once(parsed, problem=url_error).select(
        *submissions.columns, normalized_url, "problem"
    )


def validate_links(submissions: DataFrame) -> DataFrame:
    """Add `link_id`, `normal_url` and `clean_title` for valid posts, or a `reject_reason`."""
    title = trim_unicode(col("title"))
    reason = coalesce("problem", when(is_missing(title), "empty title"))
    validated = (
        normalize_urls(submissions).withColumn("reject_reason", reason).drop("problem")
    )
    post_columns = {
        "link_id": urls.link_id(col("normal_url")),
        "normal_url": col("normal_url"),
        "clean_title": title,
    }
    return validated.withColumns(
        {name: when(is_accepted(), value) for name, value in post_columns.items()}
    )


def validate_votes(votes: DataFrame) -> DataFrame:
    """Add `link_id` for valid votes, or a `reject_reason`. Does not check that the link exists."""
    parsed = votes.withColumn("link_id", parse_strict_integer(col("id_text")))
    return parsed.withColumn("reject_reason", when(isnull("link_id"), "invalid id"))


def is_accepted() -> Column:
    """Return true for a validated post or vote with no `reject_reason`."""
    return isnull("reject_reason")


def get_accepted_posts(submissions: DataFrame) -> DataFrame:
    """Return accepted submissions with their `link_id`, normalized `url` and trimmed `title`."""
    posts = validate_links(submissions).filter(is_accepted())
    return posts.selectExpr(
        "request_id",
        "received_at",
        "link_id",
        "normal_url AS url",
        "clean_title AS title",
    )


def get_accepted_votes(votes: DataFrame) -> DataFrame:
    """Return accepted votes with their `link_id`."""
    return (
        validate_votes(votes)
        .filter(is_accepted())
        .select("request_id", "received_at", "link_id")
    )


def encode_posts(validated: DataFrame) -> DataFrame:
    """Add `payload`, the JSON backend request to store the post; null if rejected."""
    message = json_object(
        col("link_id").alias("ID"),
        col("normal_url").alias("URL"),
        col("clean_title").alias("Title"),
    )
    return validated.withColumn("payload", when(is_accepted(), message))


def encode_votes(validated: DataFrame) -> DataFrame:
    """Add `payload`, the JSON backend request to count the vote; null if rejected."""
    message = json_object(col("link_id").alias("ID"))
    return validated.withColumn("payload", when(is_accepted(), message))


def format_score(points: Column) -> Column:
    """Format a score for display: '1 point', '0 points', '8 points'."""
    return concat(
        points.cast("string"), when(points == 1, " point").otherwise(" points")
    )
