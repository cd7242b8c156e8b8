"""Tests for top-k inner product search against brute-force scoring of every query-vector pair."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.llm import queries, vector_search
from claimlake.llm.kd_tree import NO_SCORE, KDTree
from claimlake.llm.vector_search import quantise, top_k_inner_products
from tests.support import assert_same_rows, collect_rows, read_table_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(vectors, query_vectors, k: int = 10) -> list[dict]:
    results = []
    for query_id, query in query_vectors:
        products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
        ]
        negated_scores = [
            (-max(min(score, 2**63 - 1), 1 - 2**63), vec_id)
            for score, vec_id in products
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(negated_scores)[:k], 1):
            results.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -negated_score,
                }
            )
    return results


def test_bounding_boxes_and_score_lower_bounds_prune_low_dimensional_kd_tree():
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 1000, (20_000, 3)).astype(int)
    query_vectors = rng.normal(0, 1000, (50, 3)).astype(int)
    expected = -np.sort(-query_vectors @ vectors.T)[:, :10]
    product_counts = []
    for lower_bounds in (np.full(50, NO_SCORE), expected[:, -1]):
        tree = KDTree(vectors, np.arange(20_000), leaf_size=32)
        assert np.array_equal(
            tree.search(query_vectors, np.full(50, -1), lower_bounds, 10)[:, 2],
            expected.ravel(),
        )
        product_counts.append(tree.products_computed)
    assert product_counts[1] < product_counts[0] < 0.05 * 50 * 20_000


@pytest.mark.parametrize(
    "sizes", [{"leaf_size": 2}, {"shard_values": 150, "leaf_size": 7}]
)
def test_tied_scores_match_brute_force(spark, sizes):
    vectors = list(
        enumerate(
            np.random.default_rng(1).integers(-2, 3, (400, 4)).tolist()
            + [[2, 2, 0, -1]] * 200
        )
    )
    vectors_df = spark.createDataFrame(vectors, SCHEMA)
    result_df = top_k_inner_products(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), **sizes
    )
    assert_same_rows(result_df, brute_force(vectors, vectors[::7]))


def test_edge_cases_match_brute_force(spark):
    valid_rows = [
        (1, [3, -4]),
        (2, []),
        (3, [5]),
        (4, [1, 2, 3]),
        (5, [0, 0]),
        (-6, [2**55 + 1, 1]),
        (7, [-(2**62), 9]),
    ]
    invalid_rows = [(None, [1, 1]), (8, None), (9, [1, None])]
    vectors_df = spark.createDataFrame(
        [*valid_rows, valid_rows[0], *invalid_rows], SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*",
        "'mine' AS shard",
        "'mine' AS score",
        "'mine' AS floor",
        "'mine' AS query_id",
    )
    assert_same_rows(
        top_k_inner_products(vectors_df, vectors_df, shard_values=8),
        brute_force([*valid_rows, valid_rows[0]], valid_rows),
    )


@pytest.fixture
def waves(monkeypatch) -> list[tuple[list[dict], list[dict]]]:
    """Record the vectors and queries assigned to shards in each search round."""
    calls, original_search = [], vector_search._search

    def search_spy(vectors_df, shard_queries_df, *args):
        calls.append((collect_rows(vectors_df), collect_rows(shard_queries_df)))
        return original_search(vectors_df, shard_queries_df, *args)

    monkeypatch.setattr(vector_search, "_search", search_spy)
    return calls


def test_duplicate_rows_and_ids_do_not_skew_shards(spark, waves):
    random_vectors = np.random.default_rng(2).integers(-99, 99, (1200, 3)).tolist()
    vectors = [
        *enumerate(random_vectors[:600]),
        *[(600, vector) for vector in random_vectors[600:]],
        *[(601, [99, 99, 0])] * 600,
    ]
    query_vectors = vectors[:600:30]
    result_df = top_k_inner_products(
        *(spark.createDataFrame(rows, SCHEMA) for rows in (vectors, query_vectors)),
        shard_values=400,
    )
    assert_same_rows(result_df, brute_force(vectors, query_vectors))
    assert max(Counter(row["shard"] for row in waves[0][0]).values()) < 200


def test_search_rounds_are_capped_at_vector_count_and_tighten_lower_bounds(
    spark, waves
):
    vectors = list(
        enumerate(np.random.default_rng(3).integers(-99, 99, (1000, 3)).tolist())
    )
    vectors_df = spark.createDataFrame(vectors, SCHEMA)
    result_df = top_k_inner_products(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), shard_values=400
    )
    assert_same_rows(result_df, brute_force(vectors, vectors[::5]))
    assert [len(shard_queries) for _, shard_queries in waves] == [200, 1000, 800]
    round2_bounds, round3_bounds = (
        {row["vec_id"]: row["floor"] for row in shard_queries}
        for _, shard_queries in waves[1:]
    )
    assert round2_bounds != round3_bounds and all(
        round3_bounds[query_id] >= bound for query_id, bound in round2_bounds.items()
    )


def test_empty_and_single_row_inputs_return_no_matches(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1])], SCHEMA)
    assert [
        collect_rows(top_k_inner_products(*pair))
        for pair in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[], [], []]


def test_only_finite_vectors_are_quantised(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantised_df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "x array<float>"
    ).select(quantise(F.col("x")).alias("x"))
    assert [row["x"] for row in collect_rows(quantised_df)] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings")
    vectors = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in rows
    ]
    expected = brute_force(
        vectors, [vector for vector in vectors if vector[0] % 100 == 0]
    )
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
