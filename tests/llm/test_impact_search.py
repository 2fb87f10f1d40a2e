"""Test top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from forecourt.llm.impact_search import (
    _Shard,
    build_index,
    quantize_vector,
    search_top_k,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import measured_stages, rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, queries, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in vectors if i != query_id
        ]
        results += [
            (query_id, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k])
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [2, 40, 1_000_000])
def test_matches_brute_force_across_shards_with_heavily_duplicated_vector(
    spark, largest
):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (600, 12))
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    index = build_index(table(spark, vectors, VECTOR_SCHEMA), shard_rows=150)
    top_k_df = search_top_k(
        index, table(spark, vectors[::10], VECTOR_SCHEMA), k=7, block_rows=25
    )
    assert rows(top_k_df) == brute_force_top_k(vectors, vectors[::10], 7)


def test_handles_edge_case_rows(spark):
    valid = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 5]),
        (4, [-1, 1]),
        (-5, [2, 2]),
    ]
    invalid = [(None, [9, 9]), (6, None), (7, [1, None]), (8, [2**40])]
    vectors_df = with_conflicting_columns(table(spark, valid + invalid, VECTOR_SCHEMA))
    queries = valid[:2] + valid[3:]
    assert rows(
        search_top_k(build_index(vectors_df), vectors_df, 20)
    ) == brute_force_top_k(valid, queries, 20)


def test_single_vector_has_no_neighbors(spark):
    vectors_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    assert rows(search_top_k(build_index(vectors_df), vectors_df, 3)) == []


def test_quantization_floors_components_and_nulls_non_finite_values(spark):
    embeddings_df = table(
        spark, [(1, [0.51, -0.01, math.nan, -math.inf, None])], "embeddings"
    )
    assert embeddings_df.select(quantize_vector("embedding", 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
    ]


def test_early_termination_skips_low_impact_postings():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 2, (2_000, 16))
    vectors[np.arange(2_000), rng.integers(0, 16, 2_000)] = rng.integers(32, 128, 2_000)
    shard = _Shard.of(np.arange(2_000), vectors)
    # Set impact-1 postings to an out-of-range index so that reading any of them fails.
    shard.postings[shard.segments[shard.tier_ends[-2], 2] :] = 60_000
    for query_index, candidates in shard.possible_members(
        np.full(5, -1), vectors[:5], k=10
    ):
        scores = vectors @ vectors[query_index]
        assert set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(candidates)
        assert len(candidates) <= 40


def test_search_shuffle_size_does_not_scale_with_index_size(spark):
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-40, 40, (3_200, 32)).tolist())
    )
    shuffle_bytes = []
    for size in (400, 3_200):
        index = build_index(table(spark, vectors[:size], VECTOR_SCHEMA), shard_rows=100)
        with measured_stages(spark) as stages:
            assert (
                len(
                    search_top_k(
                        index, table(spark, vectors[:200], VECTOR_SCHEMA), 5, 50
                    ).collect()
                )
                == 1_000
            )
        shuffle_bytes.append(sum(stage.shuffleWriteBytes() for stage in stages))
    assert 0 < shuffle_bytes[1] < 1.2 * shuffle_bytes[0]
