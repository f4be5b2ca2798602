"""Item-based product recommendations, learned from all buyers' transitions between products.

A product's affinity to another is its share of the buyers who ordered the two consecutively. A
candidate's score is its maximum affinity to any of the customer's purchased products, weighted by
that product's order count, with ties broken by number of buyers. For a customer with n products,
the top k candidates are then among the first n + k neighbours of each. Every learned pair is
therefore considered without cross joining customers with the catalogue.

Candidates still far outnumber orders. Their count is computed up front and determines how many
tasks generate and rank them.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    every,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    when,
    zeroifnull,
)

from ordermill.functions.times import utc_date
from ordermill.operators.product_flows import (
    PRODUCT_PAIR_COLUMNS,
    get_product_transitions,
    get_purchases,
)
from ordermill.plans.joins import LookupJoin, join_lookup
from ordermill.plans.reuse import materialize
from ordermill.plans.sequences import Sequences, row_number

_PURCHASE_KEYS = ["customer_number", "product_id"]
_CANDIDATE_KEYS = ["customer_number", "place"]
# Added to the affinity denominator so that a single observation doesn't give an affinity of 1.
_AFFINITY_SHRINKAGE = 10
_RANK_BLOCK_SIZE = 1000
_ROWS_PER_TASK = 500_000
# A customer has at most about `last` squared candidates. Above this depth, split them across tasks.
_MAX_DEPTH_PER_TASK = 200


def recommend_products(stored: DataFrame, cutoff: date, picks: int = 5) -> DataFrame:
    """Recommend new products to everyone who bought before `cutoff`, flagging `ordered_later`."""
    purchases = get_purchases(stored)
    is_before_cutoff = utc_date("created_at") < cutoff
    held_out = (
        purchases.filter(~is_before_cutoff)
        .select(*_PURCHASE_KEYS)
        .distinct()
        .withColumn("later", lit(True))
    )
    labelled = recommend(purchases.filter(is_before_cutoff), picks).join(
        held_out, _PURCHASE_KEYS, "left"
    )
    return labelled.select(
        "customer_number",
        "pick_no",
        "product_id",
        isnotnull("later").alias("ordered_later"),
    )


def recommend(purchases: DataFrame, picks: int) -> DataFrame:
    """Return each customer's top `picks` products among those that only others have bought."""
    order_counts = materialize(
        purchases.groupBy(*_PURCHASE_KEYS).agg(count("*").alias("orders"))
    )
    popularity = materialize(_rank_by_popularity(order_counts))
    depths = order_counts.groupBy("customer_number").agg(
        (count("*") + picks).alias("last")
    )
    neighbours = materialize(_rank_neighbours(fit_affinities(purchases), popularity))

    # Only already purchased products have a row with null affinity, which excludes them.
    candidates = (
        _generate_candidates(order_counts, depths, neighbours, popularity)
        .groupBy(*_CANDIDATE_KEYS, "piece")
        .agg(
            F.max("affinity").alias("score"),
            every(isnotnull("affinity")).alias("is_new"),
        )
        .filter("is_new")
    )
    rank_window = Window.partitionBy("customer_number").orderBy(desc("score"), "place")
    ranked = candidates.select(
        *_CANDIDATE_KEYS, F.row_number().over(rank_window).alias("pick_no")
    )
    top_k = materialize(ranked.filter(col("pick_no") <= picks))
    return join_lookup(top_k, popularity, "place", _CANDIDATE_KEYS).select(
        *_PURCHASE_KEYS, "pick_no"
    )


def fit_affinities(purchases: DataFrame) -> DataFrame:
    """Compute the `affinity` of each `product_id` to each `related_id`, omitting zeros."""
    pairs = materialize(
        get_product_transitions(purchases)
        .groupBy(
            least(*PRODUCT_PAIR_COLUMNS).alias("one"),
            greatest(*PRODUCT_PAIR_COLUMNS).alias("other"),
        )
        .agg(count_distinct("customer_number").alias("movers"))
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, one, other, other, one) AS (product_id, related_id)", "movers"
    )
    totals = directed_pairs.groupBy("product_id").agg(
        F.sum("movers").alias("all_movers")
    )
    affinity = col("movers") / (col("all_movers") + _AFFINITY_SHRINKAGE)
    joined = join_lookup(
        directed_pairs, totals, "product_id", ["product_id", "related_id"]
    )
    return joined.select("product_id", "related_id", affinity.alias("affinity"))


def _rank_neighbours(affinities: DataFrame, popularity: DataFrame) -> DataFrame:
    """Add each neighbour's popularity rank (`place`) and 1-based affinity rank (`nearness`)."""
    related_ranks = popularity.withColumnRenamed("product_id", "related_id")
    neighbours = join_lookup(
        affinities, related_ranks, "related_id", ["product_id", "related_id"]
    )
    neighbours = materialize(neighbours.withColumn("distance", -col("affinity")))
    sequences = Sequences.of(neighbours, ["product_id"], ["distance", "place"])
    return sequences.with_columns(nearness=row_number()).rows.drop(
        "distance", "related_id"
    )


def _generate_candidates(
    order_counts: DataFrame,
    depths: DataFrame,
    neighbours: DataFrame,
    popularity: DataFrame,
) -> DataFrame:
    """Return each customer's related, popular and purchased products, partitioned for ranking.

    Products are keyed by `place`. Most customers have a single salt value (`piece`), so only their
    top candidates leave the task. A house account has one salt value per product.
    """
    degrees = neighbours.groupBy("product_id").agg(count("*").alias("degree"))
    products = popularity.join(degrees.hint("merge"), "product_id", "left")
    with_depths = join_lookup(order_counts, depths, "customer_number", _PURCHASE_KEYS)
    neighbour_limit = least("last", zeroifnull("degree")).alias("reach")
    purchased = join_lookup(with_depths, products, "product_id", _PURCHASE_KEYS)
    purchased = materialize(
        purchased.select(*_PURCHASE_KEYS, "place", "orders", "last", neighbour_limit)
    )

    related_tasks = _estimate_task_count(purchased, "reach")
    popular_tasks = _estimate_task_count(depths, "last")
    candidates = (
        _related_candidates(purchased, neighbours, related_tasks)
        .unionByName(_popular_candidates(depths, popularity, popular_tasks))
        .unionByName(
            purchased.select(*_CANDIDATE_KEYS, "last"), allowMissingColumns=True
        )
    )
    salt = when(col("last") > _MAX_DEPTH_PER_TASK, col("place")).otherwise(0)
    salted = candidates.select(*_CANDIDATE_KEYS, "affinity", salt.alias("piece"))
    # Purchased products never outnumber popular candidates, so doubling covers both.
    return salted.repartition(
        related_tasks + 2 * popular_tasks, "customer_number", "piece"
    )


def _estimate_task_count(df: DataFrame, fanout_column: str) -> int:
    """Estimate the tasks needed to expand each row by `fanout_column`, at least one per core."""
    num_tasks = math.ceil(
        (df.agg(F.sum(fanout_column)).first()[0] or 0) / _ROWS_PER_TASK
    )
    return max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)


def _related_candidates(
    purchased: DataFrame, neighbours: DataFrame, num_tasks: int
) -> DataFrame:
    """Return the top `reach` neighbours of each purchased product.

    Joining on tiers that double in size produces fewer than twice the required rows.
    """
    with_tiers = purchased.filter("reach > 0").withColumn(
        "tiers", floor(log2("reach")) + 1
    )
    exploded = with_tiers.repartition(
        _estimate_task_count(with_tiers, "tiers"), *_PURCHASE_KEYS
    ).selectExpr(
        *_PURCHASE_KEYS, "orders", "last", "explode(sequence(0, tiers - 1)) AS tier"
    )
    tiered = neighbours.withColumn("tier", floor(log2("nearness")))
    lookup = LookupJoin.sized_for(tiered)
    related = lookup.join(
        exploded, tiered, ["product_id", "tier"], _PURCHASE_KEYS, "inner", num_tasks
    )
    return related.filter("nearness <= last").selectExpr(
        *_CANDIDATE_KEYS, "last", "affinity * orders AS affinity"
    )


def _rank_by_popularity(order_counts: DataFrame) -> DataFrame:
    """Rank products by descending number of buyers, as a 1-based `place`."""
    counts = order_counts.groupBy("product_id").agg((-count("*")).alias("behind"))
    ranked = Sequences.of(counts, [], ["behind", "product_id"]).with_columns(
        place=row_number()
    )
    return ranked.rows.drop("behind")


def _popular_candidates(
    depths: DataFrame, popularity: DataFrame, num_tasks: int
) -> DataFrame:
    """Return the most popular products for each customer, up to rank `last`.

    Ranks are generated in blocks so that a house account's rows are distributed across tasks.
    """
    return (
        depths.selectExpr(
            "*", f"explode(sequence(1L, last, {_RANK_BLOCK_SIZE})) AS first"
        )
        .repartition(num_tasks, "customer_number", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_RANK_BLOCK_SIZE} - 1, last))) AS place",
        )
        .filter(col("place") <= popularity.count())
        .select(*_CANDIDATE_KEYS, "last", lit(0.0).alias("affinity"))
    )
