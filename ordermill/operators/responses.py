"""Parse and summarize responses from the link board's storage backends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    schema_of_variant,
    struct,
    substring,
    transform,
    when,
)

from ordermill.functions.json_text import (
    SENTINEL_FIELD,
    extract_framed_object,
    parse_framed,
    decode_utf8,
)
from ordermill.functions.times import utc_date
from ordermill.operators.links import format_score
from ordermill.plans.reuse import materialize, with_columns_once
from ordermill.plans.sequences import Sequences, previous_row

LIST_ROUTE = "/"
# Maximum number of body bytes the board reports for a failed response.
BODY_PREVIEW_BYTES = 1024

# A string field would accept any JSON value, so text fields are read as variants and type-checked.
_LINK_LIST_SCHEMA = (
    "struct<Links: array<struct<"
    f"ID: bigint, Rank: bigint, Points: bigint, URL: variant, Title: variant>>, {SENTINEL_FIELD}>"
)


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return responses with a non-2xx status, each with a preview of its body."""
    body_preview = substring("body", 1, BODY_PREVIEW_BYTES).alias("body_head")
    failed = responses.filter(~_is_success())
    return failed.select(
        "response_id", "received_at", "backend", "route", "status", body_preview
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add each response's `condition` (unreachable, failed, undecodable or ok) and its `links`.

    `links` is null unless the response is a valid link list. Missing values default to 0 or "".
    """
    is_list = (col("route") == LIST_ROUTE) & _is_success()
    frame = when(
        is_list, parse_framed("body", [decode_utf8("body")], _LINK_LIST_SCHEMA)
    )
    parsed = with_columns_once(responses, frame=frame)
    parsed = parsed.withColumn("document", extract_framed_object(col("frame")))

    raw_links = col("document.Links")
    has_type_mismatch = exists(
        raw_links,
        lambda link: ~_is_string_or_null(link["URL"])
        | ~_is_string_or_null(link["Title"]),
    )
    condition = (
        when(isnull("status"), "unreachable")
        .when(~_is_success(), "failed")
        .when(is_list & (isnull("document") | has_type_mismatch), "undecodable")
        .otherwise("ok")
    )
    links = when(col("condition") == "ok", transform(raw_links, _with_defaults)).alias(
        "links"
    )
    classified = with_columns_once(parsed, condition=condition)
    return classified.select(*responses.columns, "condition", links)


def rank_links(decoded: DataFrame) -> DataFrame:
    """Explode each decoded list into one row per link, ranked by position rather than `Rank`."""
    exploded = decoded.select("response_id", "received_at", posexplode_outer("links"))
    return exploded.filter(isnotnull("pos")).select(
        "response_id",
        "received_at",
        (col("pos") + 1).cast("bigint").alias("link_rank"),
        "col.*",
        format_score(col("col.points")).alias("score_label"),
    )


def summarize_rank_history(ranked: DataFrame) -> DataFrame:
    """Summarize each URL's rank over time, using its best rank if it is duplicated in a list."""
    sort_columns = ["received_at", "response_id"]
    appearances = materialize(
        ranked.filter(col("url") != "")
        .groupBy("url", *sort_columns)
        .agg(
            F.min("link_rank").alias("rank"),
            min_by("points", "link_rank").alias("points"),
        )
    )
    rank_history = Sequences.of(appearances, ["url"], sort_columns).with_columns(
        previous=previous_row("rank")
    )
    return rank_history.rows.groupBy("url").agg(
        count("*").alias("list_count"),
        F.min("rank").alias("best_rank"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        max_by("rank", struct(*sort_columns)).alias("last_rank"),
        max_by("points", struct(*sort_columns)).alias("last_points"),
        count_if(col("rank") != col("previous.rank")).alias("rank_changes"),
    )


def summarize_backend_health(decoded: DataFrame) -> DataFrame:
    """Count the calls in each condition per backend and day."""
    counts = (
        count_if(col("condition") == condition).alias(f"{condition}_count")
        for condition in ("ok", "unreachable", "failed", "undecodable")
    )
    per_day = decoded.groupBy("backend", utc_date("received_at").alias("response_date"))
    daily_counts = per_day.agg(count("*").alias("call_count"), *counts)
    return daily_counts.withColumn("ok_share", col("ok_count") / col("call_count"))


def _is_success() -> Column:
    return col("status").between(200, 299)


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _with_defaults(link: Column) -> Column:
    return struct(
        coalesce(link["ID"], lit(0)).alias("link_id"),
        coalesce(link["Points"], lit(0)).alias("points"),
        coalesce(link["URL"].cast("string"), lit("")).alias("url"),
        coalesce(link["Title"].cast("string"), lit("")).alias("title"),
    )
