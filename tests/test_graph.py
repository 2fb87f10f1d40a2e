"""Tests for connected components."""

import random

from forecourt.operators.graph import (
    symmetrise_edges,
    connected_components,
    deduplicate_edges,
    with_group_and_size,
)
from tests.support import make_df, rows

EDGE_SCHEMA = "src string, dst string"


def test_deduplicate_and_symmetrise_edges(spark):
    edges_df = make_df(
        spark, [("b", "a"), ("a", "b"), ("c", "c"), ("c", None)], EDGE_SCHEMA
    )
    assert rows(deduplicate_edges(edges_df)) == [("a", "b")]
    assert rows(symmetrise_edges(deduplicate_edges(edges_df))) == [
        ("a", "b"),
        ("b", "a"),
    ]


def test_connected_components_on_chain_star_and_pairs(spark):
    nodes = [f"node {i}" for i in range(2_000)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:1_000]
    star = nodes[1_000:1_700]
    rest = nodes[1_700:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [*zip(chain, chain[1:]), *[(star[0], leaf) for leaf in star], *pairs]
    graph_edges = [(1, *edge) for edge in edges] + [(2, chain[0], star[0])]
    groups = [(1, group) for group in (chain, star, *pairs)] + [
        (2, [chain[0], star[0]])
    ]

    edges_df = make_df(spark, graph_edges, f"graph int, {EDGE_SCHEMA}")
    labels_df = connected_components(edges_df, ["graph"])
    result_df = with_group_and_size(labels_df, "node", "first", ["graph"])
    expected = [
        (graph, node, min(group), len(group))
        for graph, group in groups
        for node in group
    ]
    assert rows(result_df) == sorted(expected)
