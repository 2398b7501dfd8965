"""Tests that histogram-based top-k selection exactly matches a full sort of the scores."""

import math
import random

import pytest

from skyledger.llm.top_k import MAX_SCORE, top_k_search
from skyledger.session import create_small_df
from tests.comparing import to_tuples
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, candidates, k):
    def quantized_dot(left, right):
        return sum(
            math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(left, right)
        )

    results = []
    for query_id, query in queries:
        scores = sorted(
            (-quantized_dot(query, vector), i)
            for i, vector in candidates
            if i != query_id
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def run_top_k_search(spark, queries, candidates, **options):
    dfs = (
        create_small_df(spark, rows, VECTOR_SCHEMA) for rows in (queries, candidates)
    )
    dfs = (with_conflicting_columns(df, "norm", "score") for df in dfs)
    return sorted(to_tuples(top_k_search(*dfs, **options)))


def test_batched_queries_with_many_ties_match_brute_force(spark):
    rng = random.Random(1)
    vectors = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(400)]
    vectors += [vectors[0]] * 200 + [[0.0] * 6] * 3
    rows = list(zip(rng.sample(range(-100, 9000), len(vectors)), vectors))
    queries = rows[::20] + rows[-1:]
    actual = run_top_k_search(spark, queries, rows, bins=64, queries_per_block=20)
    assert actual == brute_force_top_k(queries, rows, 10)


def test_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    valid = [
        (1, [1.0, -0.0001]),
        (2, [-1.0]),
        (2, [-1.0]),
        (3, []),
        (4, [0.5, 0.5, 9.0]),
    ]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    assert run_top_k_search(
        spark, valid + invalid, invalid + valid
    ) == brute_force_top_k(valid, valid, 10)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [1e6, n / 1024]) for n in range(1, 6)]
    assert run_top_k_search(
        spark, rows[:1], rows, k=2, bins=2**16
    ) == brute_force_top_k(rows[:1], rows, 2)


def test_clamps_scores_that_overflow_long(spark):
    rows = [(1, [1.0]), (2, [1e308]), (3, [-1e30]), (4, [3e9])]
    assert run_top_k_search(spark, rows[:1], rows, bins=2**16) == [
        (1, 1, 2, MAX_SCORE),
        (1, 2, 4, 3 * 10**9 * 2**20),
        (1, 3, 3, -MAX_SCORE),
    ]


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1.0])]), ([(1, [1.0])], [])]
)
def test_handles_empty_input(spark, queries, candidates):
    assert run_top_k_search(spark, queries, candidates) == []
