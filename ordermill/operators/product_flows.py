"""Product transitions between consecutive purchases, and analysis of the transition graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    every,
    explode,
    greatest,
    isnotnull,
    least,
)

from ordermill.operators.customers import filter_valid_customer_numbers
from ordermill.plans.graphs import connected_components, page_rank
from ordermill.plans.joins import join_lookup
from ordermill.plans.reuse import materialize
from ordermill.plans.sequences import Sequences, previous_row

PRODUCT_PAIR_COLUMNS = ("product_id", "next_product_id")


def get_purchases(stored_orders: DataFrame) -> DataFrame:
    """Materialize orders with a customer number, product and time, so the store is read once."""
    valid_orders = filter_valid_customer_numbers(
        stored_orders.filter(isnotnull("created_at") & isnotnull("product_id"))
    )
    return materialize(
        valid_orders.select("customer_number", "created_at", "order_id", "product_id")
    )


def get_product_transitions(purchases: DataFrame) -> DataFrame:
    """Return one row per pair of a customer's consecutive purchases where the product changes."""
    ordered = Sequences.of(purchases, ["customer_number"], ["created_at", "order_id"])
    with_previous = ordered.with_columns(previous=previous_row("product_id")).rows
    transitions = with_previous.filter(col("previous.product_id") != col("product_id"))
    return transitions.selectExpr(
        "customer_number", "previous.product_id", "product_id AS next_product_id"
    )


def count_product_transitions(stored_orders: DataFrame) -> DataFrame:
    """Count transitions and buyers per product pair, with its share of outgoing transitions."""
    pairs = get_product_transitions(get_purchases(stored_orders)).groupBy(
        *PRODUCT_PAIR_COLUMNS
    )
    buyer_count = count_distinct("customer_number").alias("buyer_count")
    return _with_transition_share(
        materialize(pairs.agg(count("*").alias("step_count"), buyer_count))
    )


def find_product_families(
    stored_orders: DataFrame, min_weight: int = 2, traffic_divisor: int = 20
) -> DataFrame:
    """Return each product's family, identified by its smallest product id, and the family size.

    Families are connected components. Two products share an edge if the transitions between them
    number at least `min_weight` and make up at least 1 / `traffic_divisor` of each product's
    transitions. The second rule keeps bestsellers from merging everything into one component.
    """
    transitions = get_product_transitions(get_purchases(stored_orders))
    edge_weights = materialize(
        transitions.groupBy(
            least(*PRODUCT_PAIR_COLUMNS).alias("src"),
            greatest(*PRODUCT_PAIR_COLUMNS).alias("dst"),
        ).agg(count("*").alias("weight"))
    )
    endpoints = edge_weights.withColumn("node", explode(array("src", "dst")))
    products = endpoints.groupBy("node").agg(F.sum("weight").alias("traffic"))
    edges = (
        join_lookup(
            endpoints.filter(col("weight") >= min_weight),
            products,
            "node",
            ["src", "dst"],
        )
        .groupBy("src", "dst")
        .agg(every(col("weight") * traffic_divisor >= col("traffic")).alias("is_link"))
        .filter("is_link")
    )
    members = materialize(
        products.join(connected_components(edges), "node", "left").select(
            col("node").alias("product_id"),
            coalesce("component", "node").alias("component"),
        )
    )
    families = members.groupBy("component").agg(
        F.min("product_id").alias("family_id"), count("*").alias("family_size")
    )
    return join_lookup(members, families, "component", ["product_id"]).drop("component")


def compute_product_page_rank(
    stored_orders: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each product's PageRank in the transition graph and its inbound transition count."""
    transitions = get_product_transitions(get_purchases(stored_orders))
    pair_counts = materialize(
        transitions.groupBy(*PRODUCT_PAIR_COLUMNS).agg(count("*").alias("step_count"))
    )
    edges = (
        _with_transition_share(pair_counts)
        .select(*PRODUCT_PAIR_COLUMNS, "step_share")
        .toDF("src", "dst", "share")
    )
    scores = page_rank(edges, damping, tolerance).toDF("product_id", "flow_score")
    inbound_counts = pair_counts.groupBy(
        col("next_product_id").alias("product_id")
    ).agg(F.sum("step_count").alias("inbound_steps"))
    return scores.join(inbound_counts, "product_id", "left").fillna(
        {"inbound_steps": 0}
    )


def _with_transition_share(pair_counts: DataFrame) -> DataFrame:
    outbound_counts = pair_counts.groupBy("product_id").agg(
        F.sum("step_count").alias("leaving")
    )
    joined = join_lookup(
        pair_counts, outbound_counts, "product_id", PRODUCT_PAIR_COLUMNS
    )
    return joined.withColumn("step_share", col("step_count") / col("leaving")).drop(
        "leaving"
    )
