import math
from operator import mul

import numpy as np

from tallyhouse.llm.vector_search import (
    SCORE_LIMIT,
    nearest_embeddings,
    top_inner_products,
)
from tests.llm.corpus import table, write_tables

VECTORS = "vec_id bigint, vector array<bigint>"


def brute_force_knn(queries: dict, candidates: dict, k: int) -> list[tuple]:
    matches = []
    for query_id, query in queries.items():
        scores = [
            (-max(min(sum(map(mul, query, vector)), SCORE_LIMIT), -SCORE_LIMIT), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            matches.append((query_id, rank, vec_id, -score))
    return sorted(matches)


def test_multiple_bands_and_blocks_match_brute_force(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(2400, 6))
        * [90, 40, 9, 3, 1, 1]
        * rng.lognormal(size=(2400, 1))
    )
    vectors = dict(enumerate(matrix.astype(int).tolist()))
    vectors |= {vec_id: [900, 5, 0, 0, 1, 0] for vec_id in range(1, 2400, 3)}
    vectors |= {0: [0] * 6, 60: [], 120: [-7, 2], 180: [2**40] * 6, 181: [2**41] * 6}
    rows = [
        *vectors.items(),
        (4, vectors[4]),
        (None, [10**6]),
        (3000, None),
        (3060, [1, None]),
    ]
    rows = table(spark, VECTORS, rows)
    matches_df = top_inner_products(
        rows.filter("vec_id % 60 = 0"),
        rows,
        k=5,
        block_queries=16,
        block_candidates=300,
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 60 == 0}
    assert sorted(map(tuple, matches_df.collect())) == brute_force_knn(
        queries, vectors, 5
    )


def test_quantizes_valid_embeddings_and_drops_invalid_ones(spark, tmp_path):
    valid = {0: [0.5, -0.0001], 1: [-0.25, 1.0], 2: [0.5, 0.5], 100: [-1.0, -1.0]}
    invalid = {200: None, 3: [math.nan, 1.0], 4: [-math.inf, 1.0], 300: [None, 1.0]}
    rows = [*valid.items(), *invalid.items()]
    data_dir = write_tables(
        tmp_path, embeddings=("vec_id bigint, embedding array<float>", rows)
    )
    quantized = {
        key: [math.floor(1024 * x) for x in vector] for key, vector in valid.items()
    }
    matches_df = nearest_embeddings(spark, data_dir)
    assert [dtype for _, dtype in matches_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    queries = {key: quantized[key] for key in (0, 100)}
    assert sorted(map(tuple, matches_df.collect())) == brute_force_knn(
        queries, quantized, 10
    )


def test_returns_no_matches_without_queries_or_other_candidates(spark):
    empty_df = table(spark, VECTORS, [])
    single_df = table(spark, VECTORS, [(1, [0, 0])])
    for queries, candidates in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert top_inner_products(queries, candidates).isEmpty()
