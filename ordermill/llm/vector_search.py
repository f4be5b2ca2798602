"""Exact top-k search by inner product, with columnar branch and bound.

Queries and candidates are partitioned into blocks, and a task searches one pair of blocks. It
stores the candidates by dimension and accumulates scores a few dimensions at a time. The remaining
dimensions contribute at most the product of the two vectors' remaining norms. Candidates whose
upper bound is below the k-th best known score are pruned, and the arrays are compacted (de
Vries et al., "Efficient k-NN search on vertically decomposed data", 2002).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.tasks import apply_to_groups
from ordermill.plans.reuse import materialize_as_table

# Below this squared norm, no score or partial score can overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**62
# Relative tolerance for the bounds, well above their floating-point rounding error.
_BOUND_SLACK = 1e-9
_DIMENSION_BLOCKS = 4
# After each dimension block, this many top candidates per requested result are scored in full.
_SEED_CANDIDATES_PER_RESULT = 8

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x); null if it is null, non-finite or beyond 64 bits."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int = 1 << 19,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return each query's top `k` as `query_id`, 1-based `rank`, `vec_id` and integer `score`.

    Both tables hold integer vectors. A candidate with the query's own id is excluded, ties go
    to the smaller id, and a query with fewer than `k` candidates gets them all. A block has about
    `block_values` components.

    A row is dropped if its id or vector is null, if a component is null, or if its norm reaches
    2 ** 31, where scores would overflow. Short and empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. An empty table returns no
    rows, and no other column is read.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, query_blocks = _assign_blocks(
        queries, id_column, vector_column, block_values
    )
    candidates, candidate_blocks = _assign_blocks(
        candidates, id_column, vector_column, block_values
    )

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    tiled = queries.select(
        "block", explode_blocks(candidate_blocks), lit(True), "id", "vector"
    ).union(
        candidates.select(
            explode_blocks(query_blocks), "block", lit(False), "id", "vector"
        )
    )
    tile_keys = ["query_block", "candidate_block"]
    tiled = tiled.toDF(*tile_keys, "is_query", "id", "vector")
    matches = apply_to_groups(
        tiled, tile_keys, lambda tile: _search_tile(tile, k), _MATCH_SCHEMA
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


class ColumnarVectors:
    """Candidate vectors stored by dimension, with dimensions sorted by descending sum of squares."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._dimensions = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._dimensions])
        self._edges = np.linspace(0, vectors.shape[1], _DIMENSION_BLOCKS + 1).astype(
            int
        )
        self._norms = self._remaining_norms(self._columns)
        self._largest_norm = self._norms[0].max(initial=0)

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates other than `query_id`, best first."""
        ids, scores = self.survivors(query_id, query, k)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def survivors(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and full scores of the candidates that remain after pruning."""
        query = query[self._dimensions]
        query_norms = self._remaining_norms(query)
        slack = _BOUND_SLACK * query_norms[0] * self._largest_norm
        active = np.flatnonzero(self._ids != query_id)
        scores = np.zeros(len(active), np.int64)
        threshold = -np.inf
        num_seeds = k * _SEED_CANDIDATES_PER_RESULT

        for step, (start, stop) in enumerate(zip(self._edges, self._edges[1:]), 1):
            scores += self._products(query, slice(start, stop), active)
            if step < _DIMENSION_BLOCKS and len(active) > num_seeds:
                seeds = np.argpartition(scores, -num_seeds)[-num_seeds:]
                full_scores = scores[seeds] + self._products(
                    query, slice(stop, None), active[seeds]
                )
                threshold = max(threshold, np.partition(full_scores, -k)[-k] - slack)
                keep_mask = (
                    scores + query_norms[step] * self._norms[step][active] >= threshold
                )
                active = active[keep_mask]
                scores = scores[keep_mask]
        return self._ids[active], scores

    def _products(
        self, query: np.ndarray, dimensions: slice, indices: np.ndarray
    ) -> np.ndarray:
        columns = self._columns[dimensions].take(indices, axis=1)
        return np.einsum("d,dn->n", query[dimensions], columns)

    def _remaining_norms(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.linalg.norm(values[start:], axis=0) for start in self._edges[:-1]]


def _assign_blocks(
    df: DataFrame, id_column: str, vector_column: str, block_values: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows as `id`, `vector` and `block`, and the block count."""
    typed = df.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_valid = isnotnull("id") & (squared_norm < _MAX_SQUARED_NORM)
    by_id = typed.toDF("id", "vector").filter(is_valid).groupBy("id")
    deduped = materialize_as_table(
        by_id.agg(F.min("vector").alias("vector")), "vectors"
    )

    count, num_dimensions = deduped.agg(F.count("*"), F.max(size("vector"))).first()
    num_blocks = max(1, math.ceil(count * (num_dimensions or 1) / block_values))
    return (
        deduped.withColumn("block", pmod(xxhash64("id"), lit(num_blocks))),
        num_blocks,
    )


def _search_tile(tile: pa.Table, k: int) -> dict:
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    vectors = np.zeros((len(lengths), lengths.max()), np.int64)
    value_mask = np.arange(lengths.max()) < lengths[:, None]
    vectors[value_mask] = pc.list_flatten(tile["vector"]).to_numpy()
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()

    candidates = ColumnarVectors(ids[~is_query], vectors[~is_query])
    matches = {name: [] for name in _MATCH_SCHEMA.names}
    for query_id, query in zip(ids[is_query].tolist(), vectors[is_query]):
        match_ids, scores = candidates.search(query_id, query, k)
        matches["query_id"] += [query_id] * len(match_ids)
        matches["vec_id"] += match_ids.tolist()
        matches["score"] += scores.tolist()
    return matches
