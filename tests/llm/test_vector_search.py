"""Test top-k vector search against a brute-force reference."""

import math

import numpy as np

from ordermill.llm import queries
from ordermill.llm.vector_search import ColumnarVectors, quantize, top_inner_products
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, candidates, k):
    for query_id, query in query_vectors:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, queries.NEAREST_EMBEDDINGS_SQL, sample_dir)


def test_ties_and_edge_case_vectors_across_many_blocks(spark, large_data_plans):
    valid_rows = list(
        enumerate(np.random.default_rng(1).integers(-2, 3, (900, 7)).tolist(), -50)
    )
    valid_rows += [
        (1000, []),
        (1001, [9]),
        (1002, [0] * 7),
        (1003, [2**30, 1]),
        (1004, [2**30, 2]),
    ]
    valid_rows += [(2000 + n, [2] * 7) for n in range(100)]
    invalid_rows = [(None, [9] * 7), (3000, None), (3001, [9, None]), (3002, [2**40])]
    rows = [(*row, "s", "b") for row in valid_rows + invalid_rows + valid_rows[:60]]
    vectors_df = make_df(spark, rows, f"{VECTOR_SCHEMA}, score string, block string")
    result_df = top_inner_products(vectors_df, vectors_df, k=3, block_values=2000)
    assert_rows(result_df, brute_force_top_k(valid_rows, valid_rows, 3))


def test_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = make_df(spark, [(1, [1, 2]), (2, [3, -4])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 5), [(1, 1, 2, -5), (2, 1, 1, -5)]
    )
    assert_rows(top_inner_products(vectors_df, empty_df, 5), [])
    assert_rows(top_inner_products(empty_df, empty_df, 5), [])


def test_bounds_prune_most_candidates():
    vectors = np.random.default_rng(2).integers(-100, 100, (5000, 64))
    remaining_candidates, _ = ColumnarVectors(np.arange(5000), vectors).survivors(
        0, vectors[0], 5
    )
    assert 5 <= len(remaining_candidates) < 1000


def test_quantization(spark):
    values_df = make_df(
        spark, [([0.5, -0.001, math.nan, -math.inf, None, 1e30],)], "x array<float>"
    )
    assert_rows(
        values_df.select(quantize("x", 256)), [([128, -1, None, None, None, None],)]
    )
