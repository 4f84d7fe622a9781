import math

import numpy as np
import pytest

from tests.llm.samples import table
from txwatch.llm.top_k import SortedLists, quantize, top_k

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id in sorted(vec_id for vec_id in quantized if vec_id % 5 == 0):
        ranked = sorted(
            (-sum(a * b for a, b in zip(quantized[query_id], quantized[n])), n)
            for n in quantized
            if n != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def search(spark, rows, k, **options):
    vectors_df = quantize(table(spark, rows, VECTORS_SCHEMA))
    return sorted(
        map(
            tuple,
            top_k(
                vectors_df.where("vec_id % 5 = 0"), vectors_df, k, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize("block_rows", [25, 10_000])
def test_top_k_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(6)
    vectors = [
        *rng.normal(size=(200, 6)).tolist(),
        *rng.integers(-1, 2, (100, 6)).tolist(),
        *[[2.0] * 6] * 100,
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan] * 6,
        [-math.inf] * 6,
        [3.0],
        [-0.001] * 9,
        [1_000_001.5] * 2,
    ]
    rows = [
        *enumerate(vectors + [vector for vector in edge_cases for _ in range(5)], -20),
        (None, [9.0] * 6),
    ]
    assert search(
        spark, rows + rows[:9], 5, block_rows=block_rows
    ) == brute_force_top_k(rows, 5)


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, -0.001]),
        (3, [0.5, 0.0]),
        (2, [0.5, 0.0]),
        (1, [0.0, 1.0]),
        (4, [1e30, 0.0]),
    ]
    assert search(spark, rows, 5) == [
        (0, 1, 2, 256 * 128),
        (0, 2, 3, 256 * 128),
        (0, 3, 1, -256),
    ]


def test_search_terminates_early_and_preserves_ties():
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 9, (20_000, 3)).round()
    queries = rng.choice([-2.0, -1.0, 1.0, 3.0], (40, 3))
    index = SortedLists(vectors)
    top_rows, _ = index.search(queries, np.full(len(queries), -1), 5)
    assert (top_rows == np.argsort(-queries @ vectors.T, kind="stable")[:, :5]).all()
    assert index.n_scored < len(queries) * len(vectors) / 3
