import math
import random

import pytest

from tests.llm.support import create_df
from tillwatch.llm.exact_search import quantize, top_k

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors, k):
    quantized = {
        vec_id: [math.floor(4 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in (vec_id for vec_id in quantized if vec_id % 10 == 0):
        query = quantized[query_id]
        scores = {
            n: sum(map(int.__mul__, query, quantized[n]))
            for n in quantized
            if n != query_id
        }
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), n) for n, score in scores.items()
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("n_vectors", [0, 3, 300])
def test_top_k_matches_brute_force_across_blocks_and_shards(spark, n_vectors):
    rng = random.Random(0)
    vectors = {
        n: rng.choices([0.0, 0.0, 0.3, -0.3, 1.0], k=6) for n in range(n_vectors)
    }
    if n_vectors > 100:
        vectors |= {
            10: [],
            20: [0.0] * 6,
            30: [1.0] * 50,
            40: [1e12] * 6,
            41: [2e12],
            42: [-1e12],
        }
    invalid_rows = [
        (1000, None),
        (1010, [None, 1.0]),
        (1020, [math.nan]),
        (1021, [math.inf]),
    ]
    rows = list(vectors.items())
    vectors_df = quantize(
        create_df(
            spark, [*rows, *rows[:1], *invalid_rows, (None, [9.0])], VECTORS_SCHEMA
        ),
        4,
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        block_postings=60,
        shard_postings=200,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(vectors, 5)
    )
