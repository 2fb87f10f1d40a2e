"""Test SimHash fingerprints, threshold allocation and near-duplicate groups against brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from forecourt.llm import hamming
from forecourt.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows


def find_connected_components(edges) -> set:
    components = {}
    for left, right in edges:
        if right not in components.setdefault(left, frozenset([left])):
            merged = components[left] | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    cases = {
        "A b\tÉ  d\ne": ["a b É d", "b É d e"],
        "x x x x x x y": ["x x x x"] * 3 + ["x x x y"],
        " Two\xa0in one ": ["two\xa0in one"],
        " \n": [],
    }
    for text, shingles in cases.items():
        hashes = [xxhash64(lit(shingle)) for shingle in shingles]
        actual, *hashes = spark.range(1).select(fingerprint(lit(text)), *hashes).first()
        votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        assert actual % 2**64 == sum(
            1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes)
        )


@pytest.mark.parametrize("part_count", [None, 2, 3, 7])
def test_spanning_edges_yield_same_components_as_all_pairs(spark, part_count):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 60, dtype=np.uint64).repeat(10)
    centres[::3] = centres[0]
    bit_flips = np.uint64(1) << rng.integers(0, 64, (600, 3), dtype=np.uint64)
    fingerprints = np.unique(centres ^ np.bitwise_or.reduce(bit_flips, axis=1))
    pairs = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4, 1)
    )

    signed = fingerprints.view(np.int64)
    fingerprints_df = table(spark, zip(signed.tolist()), "fingerprint bigint")
    edges = hamming.find_spanning_edges(
        fingerprints_df, 4, part_count, block_rows=40
    ).collect()
    assert find_connected_components(edges) == find_connected_components(
        signed[pairs].tolist()
    )
    assert len(find_connected_components(edges)) > 20 and len(edges) < len(pairs)


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(2).random((3, 6, 50)).cumsum(axis=1)
    feasible = [
        thresholds
        for thresholds in product(range(-1, 5), repeat=3)
        if sum(thresholds) == 4 - 3 + 1
    ]
    for query_costs, actual in zip(
        costs.transpose(2, 0, 1), hamming.allocate_thresholds(costs).T
    ):
        assert tuple(actual) == min(
            feasible, key=lambda t: query_costs[range(3), np.add(t, 1)].sum()
        )


def test_correlated_bits_are_grouped_together():
    group_ids = np.arange(64) % 4
    parts = hamming.group_bits(-0.5 * (group_ids[:, None] == group_ids), 4)
    assert sorted(map(sorted, parts)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_grouping_and_deduplication_handle_edge_cases(spark):
    long_text = prose(1, 200_000)
    records = [
        (9, long_text),
        (8, f"{long_text} and more"),
        (8, f"{long_text} and more"),
    ]
    records += [
        (None, long_text),
        (5, None),
        (6, ""),
        (5, prose(2, 50)),
        (None, prose(3, 50)),
    ]
    records += [(n, prose(4, 50)) for n in range(100, 400)]
    documents = with_conflicting_columns(table(spark, records))
    assert rows(near_duplicate_groups(documents)["doc_id", "component_id"]) == [
        *[(None, None), (None, 8), (5, 5), (5, 5), (6, 5), (8, 8), (8, 8), (9, 8)],
        *[(n, 100) for n in range(100, 400)],
    ]
    deduplicated_df = drop_near_duplicates(documents)
    assert rows(deduplicated_df["doc_id",]) == [(None,), (5,), (5,), (8,), (100,)]
    assert (
        deduplicated_df.columns == documents.columns
        and preserves_conflicting_columns(deduplicated_df.collect())
    )
