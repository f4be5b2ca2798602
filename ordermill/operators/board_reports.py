"""Reports on the link board's posts and votes. Redelivered requests are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from ordermill.functions.times import HOUR, utc_date
from ordermill.operators import links
from ordermill.plans.reuse import materialize
from ordermill.plans.sequences import Sequences, row_number, running_min, running_sum


def tally_votes(accepted_votes: DataFrame) -> DataFrame:
    """Aggregate distinct accepted votes into `points` and first and last vote times per link."""
    return accepted_votes.groupBy("link_id").agg(
        count("*").alias("points"),
        F.min("received_at").alias("first_vote_at"),
        F.max("received_at").alias("last_vote_at"),
    )


def leaderboard(submissions: DataFrame, votes: DataFrame) -> DataFrame:
    """Rank all posted links by points, then by age, using the earliest post for each link id."""
    post = struct(col("received_at").alias("posted_at"), "request_id", "url", "title")
    first_posts = (
        links.get_accepted_posts(submissions)
        .groupBy("link_id")
        .agg(F.min(post).alias("post"))
    )
    points = zeroifnull("points")
    scored = first_posts.join(_count_points_per_link(votes), "link_id", "left").select(
        "link_id", "post.*", points.alias("points"), (-points).alias("behind")
    )
    ordered = Sequences.of(scored, [], ["behind", "posted_at", "link_id"])
    ranked = ordered.with_columns(link_rank=row_number()).rows
    label = links.format_score(col("points")).alias("score_label")
    return ranked.select(
        "link_id", "link_rank", "url", "title", "posted_at", "points", label
    )


def find_link_id_collisions(submissions: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the URLs whose 16-bit link ids collide, with their shared vote count."""
    per_url = materialize(
        links.get_accepted_posts(submissions)
        .groupBy("link_id", "url")
        .agg(
            count_distinct("request_id").alias("post_count"),
            F.min("received_at").alias("first_posted_at"),
        )
    )
    collisions = (
        per_url.groupBy("link_id")
        .agg(count("*").alias("url_count"))
        .filter(col("url_count") > 1)
        .join(_count_points_per_link(votes), "link_id", "left")
        .select("link_id", "url_count", zeroifnull("points").alias("shared_votes"))
    )
    # Ids are hashes of the distinct URLs, so this join has no hot key.
    return per_url.join(collisions, "link_id")


def count_request_outcomes(submissions: DataFrame, votes: DataFrame) -> DataFrame:
    """Count requests per day, route and outcome (accepted or the reject reason)."""
    post_outcomes, vote_outcomes = (
        validated.select(
            "request_id",
            utc_date("received_at").alias("request_date"),
            lit(route).alias("route"),
            coalesce("reject_reason", lit("accepted")).alias("outcome"),
        )
        for route, validated in (
            ("/post", links.validate_links(submissions)),
            ("/vote", links.validate_votes(votes)),
        )
    )
    outcome_counts = (
        post_outcomes.unionByName(vote_outcomes)
        .groupBy("request_date", "route", "outcome")
        .agg(count_distinct("request_id").alias("requests"))
    )
    route_total = F.sum("requests").over(Window.partitionBy("request_date", "route"))
    return outcome_counts.withColumn("route_share", col("requests") / route_total)


def early_votes(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Count the votes for each post's link in the first hour after posting.

    Both inputs must hold distinct accepted requests. A join would pair every post of a popular
    link with every vote for it. Instead, this computes a running vote count per link in reverse
    time order and takes the difference between its values at the two bounds of each post's hour.
    """
    # Ascending `age` is reverse time order. On ties, votes sort before boundary rows.
    age = -unix_micros("received_at")
    vote_events = votes.select(
        "link_id",
        age.alias("age"),
        lit(False).alias("is_reading"),
        "request_id",
        "received_at",
    )
    hour_bounds = array(
        struct(age.alias("age"), lit(1).alias("sign")),
        struct((age - HOUR).alias("age"), lit(-1).alias("sign")),
    )
    boundary_events = posts.select(
        "link_id",
        inline(hour_bounds),
        lit(True).alias("is_reading"),
        "request_id",
        "received_at",
    )
    is_vote = ~col("is_reading")
    events = materialize(
        boundary_events.unionByName(vote_events, allowMissingColumns=True)
    )
    timeline = Sequences.of(
        events, ["link_id"], ["age", "is_reading", "request_id"]
    ).with_columns(
        later_votes=running_sum(is_vote.cast("int")),
        next_vote_at=running_min(when(is_vote, col("received_at"))),
    )
    vote_count = F.sum(col("sign") * col("later_votes"))
    return (
        timeline.rows.filter("is_reading")
        .groupBy("request_id", "link_id", col("received_at").alias("posted_at"))
        .agg(
            vote_count.alias("early_votes"),
            when(vote_count > 0, F.min("next_vote_at")).alias("first_vote_at"),
        )
    )


def _count_points_per_link(votes: DataFrame) -> DataFrame:
    return tally_votes(links.get_accepted_votes(votes).distinct()).select(
        "link_id", "points"
    )
