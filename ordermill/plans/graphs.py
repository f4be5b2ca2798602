"""Connected components and PageRank over an edge table with `src` and `dst` columns."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from ordermill.plans.hot_keys import estimate_salt_counts
from ordermill.plans.joins import (
    SALT_COLUMN,
    LookupJoin,
    replicate_per_salt,
    with_salt,
    fits_broadcast,
    join_lookup,
)
from ordermill.plans.reuse import cached, materialize, materialize_as_table

# Number of PageRank iterations between checkpoints.
_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in an undirected edge list with a representative of its `component`.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Every node merges into the neighbour with the lowest hash, which shrinks the
    graph by a constant factor per iteration, regardless of its diameter. The edges of a high-degree
    node and the members of a large component are distributed across many tasks.
    """
    graph = materialize(_symmetrize_edges(edges))
    contractions = []
    while not contractions or not graph.isEmpty():
        mapping = materialize(_find_min_neighbours(graph, seed=len(contractions)))
        lookup_join = LookupJoin.sized_for(mapping)
        contractions.append((mapping, lookup_join))
        graph = materialize_as_table(
            _contract_graph(graph, mapping, lookup_join), "contracted_graph"
        )

    components, _ = contractions.pop()
    for mapping, lookup_join in reversed(contractions):
        # A later iteration has at most one row per component of this one, so the join strategy holds.
        final_labels = components.toDF("component", "final")
        components = lookup_join.join(
            mapping, final_labels, ["component"], ["node"], "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the PageRank `score` of each `node`. Edge weights (`share`) must sum to 1 per `src`.

    Dangling nodes distribute their score evenly, which only adds to the base score that every
    node gets. Once no score changes by more than some fraction of that base, that fraction bounds
    their relative error: the error solves the same non-negative system as the scores, with the
    last delta in place of the base. Normalizing the scores to sum to 1 can double the error.
    """
    edges = materialize(edges)
    endpoints = edges.select(posexplode(array("dst", "src")).alias("outgoing", "node"))
    nodes = endpoints.groupBy("node").agg((F.max("outgoing") == 0).alias("is_dead_end"))
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    node_count, dangling_score = nodes.agg(count("*"), count_if("is_dead_end")).first()
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    scores = nodes.select("id", lit(1.0).alias("score"))
    total_score = node_count
    partitioned_edges, join_scores = _partition_edges(
        _build_indexed_edges(edges, nodes), scores
    )
    base_score = max_delta = 1.0
    with cached(partitioned_edges):
        while max_delta > base_score * tolerance / (2 + tolerance):
            base_score = (
                (1 - damping) * total_score + damping * dangling_score
            ) / node_count
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                scores = _aggregate_contributions(
                    join_scores(scores), base_score, damping
                )
            scores = materialize(scores)
            total_score, dangling_score, max_delta = scores.selectExpr(
                "sum(score)",
                "sum(if(is_dead_end, score, 0))",
                "max(abs(score - earlier))",
            ).first()
    return nodes.join(scores, "id").select(
        "node", (col("score") / total_score).alias("score")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)))


def _find_min_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    hashed_src, hashed_dst = (
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("src", "dst")
    )
    min_hash_node = F.min(least(hashed_src, hashed_dst))["node"]
    return graph.groupBy(col("src").alias("node")).agg(min_hash_node.alias("component"))


def _contract_graph(
    graph: DataFrame, mapping: DataFrame, lookup_join: LookupJoin
) -> DataFrame:
    endpoints = ["src", "dst"]
    for endpoint in endpoints:
        graph = lookup_join.join(
            graph,
            mapping.toDF(endpoint, f"merged_{endpoint}"),
            [endpoint],
            endpoints,
            "inner",
        )
    return (
        graph.select("merged_src", "merged_dst")
        .toDF(*endpoints)
        .filter("src != dst")
        .distinct()
    )


def _build_indexed_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map edges to node IDs and add zero-weight self-loops so every iteration retains all nodes."""
    for endpoint in ("src", "dst"):
        node_ids = nodes.select("node", "id").toDF(endpoint, f"{endpoint}_id")
        edges = join_lookup(edges, node_ids, endpoint, ["src", "dst"])
    self_loops = nodes.selectExpr("id", "id AS dst_id", "0D AS share", "is_dead_end")
    indexed_edges = edges.selectExpr("src_id AS id", "dst_id", "share")
    return indexed_edges.unionByName(self_loops, allowMissingColumns=True)


def _partition_edges(
    edges: DataFrame, scores: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Partition the edges once and return them with a function that joins each iteration's scores."""
    if fits_broadcast(scores):
        edges_by_dst = edges.repartition("dst_id")
        return edges_by_dst, lambda current_scores: edges_by_dst.join(
            broadcast(current_scores.select("id", "score")), "id"
        )

    salt_count = estimate_salt_counts(edges, ["id"], ["id", "dst_id"])
    salt_count = lit(1) if salt_count is None else salt_count
    edges_by_src = with_salt(edges, salt_count, ["dst_id"]).repartition(
        "id", SALT_COLUMN
    )

    def join_scores(current_scores: DataFrame) -> DataFrame:
        replicated_scores = replicate_per_salt(
            current_scores.select("id", "score"), salt_count
        )
        return edges_by_src.join(
            replicated_scores.hint("shuffle_hash"), ["id", SALT_COLUMN]
        )

    return edges_by_src, join_scores


def _aggregate_contributions(
    scored_edges: DataFrame, base_score: float, damping: float
) -> DataFrame:
    return scored_edges.groupBy(col("dst_id").alias("id")).agg(
        (base_score + damping * expr("sum(score * share)")).alias("score"),
        expr("max(score) FILTER (WHERE is_dead_end IS NOT NULL) AS earlier"),
        expr("max(is_dead_end) AS is_dead_end"),
    )
