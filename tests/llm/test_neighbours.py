"""Test the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from coverledger.llm.neighbours import InvertedIndex, PermutationIndex, compute_recall
from tests.support import make_df, rows_of


def make_embeddings_df(spark, rows):
    df = make_df(spark, rows, "vec_id bigint, embedding array<float>")
    return df.withColumns({name: lit("mine") for name in ("vector", "shard", "score")})


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            row
            for row in np.argsort(-scores, kind="stable")[: k + 1]
            if row != query_id
        ][:k]
        yield from (
            (query_id, rank, row, scores[row])
            for rank, row in enumerate(top_k, start=1)
        )


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    rankings = np.array([rng.permutation(12)[:5] for _ in range(40)])
    query = np.array([13, 3, 11, 0, 7])

    def get_rank(ranking, pivot):
        return [*ranking, pivot].index(pivot)

    expected = [
        sum(abs(get_rank(r, p) - get_rank(query, p)) for p in range(14))
        for r in rankings
    ]
    assert InvertedIndex(rankings).footrule(query).tolist() == expected


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "narrow cone", "crowd"])
def test_recall_is_high_across_data_distributions(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(sigma=0.7, size=(6000, 1))
    elif shape == "narrow cone":
        vectors += 0.5
    elif shape == "crowd":
        vectors[:2000] = (
            vectors[0] + 0.01 * vectors[:2000] * (np.arange(2000) % 3 > 0)[:, None]
        )
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.filter("vec_id % 100 = 0")

    index = PermutationIndex.build(embeddings_df, n_pivots=1024, depth=64)
    approx_df, exact_df = (
        index.search(queries_df, 20, exact=e, shard_size=4000) for e in (False, True)
    )
    expected = list(brute_force_neighbours(vectors, range(0, 6000, 100), 20))
    assert rows_of(exact_df) == expected
    assert compute_recall(approx_df, exact_df) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (1, [-3, 0]),
        (3, [2, 5]),
        (1, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [7, 7]), *enumerate(invalid_vectors, start=10)]
    )
    result_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id NOT IN (1, 2, 3)"), 20
    )
    assert rows_of(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -3.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = PermutationIndex.build(make_embeddings_df(spark, rows))
    assert index.search(make_embeddings_df(spark, [(0, [1.0])]), 5).isEmpty()
