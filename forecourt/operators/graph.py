"""Connected components of a graph given as an edge list with ``src`` and ``dst`` columns.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each node is merged into the node reached by two hops, each to the neighbour
with the minimum hash. Every iteration shrinks the graph by a constant factor regardless of its
diameter, until no edges remain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from forecourt.operators.joins import skew_safe_join, aggregate_for_skew_join
from forecourt.sources.workspace import checkpoint, stage


def symmetrise_edges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return every edge in both directions."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(*scope, inline(array(struct("src", "dst"), reversed_edge)))


def deduplicate_edges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate undirected edges, normalising to ``src`` < ``dst`` and dropping self-loops."""
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return edges.where(col("src") != col("dst")).select(*scope, *endpoints).distinct()


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge to another node.

    A component is labelled with one of its nodes. The ``scope`` columns partition the edges into
    independent graphs. Each iteration is staged, so Spark has size statistics and can split joins
    that are skewed by high-degree nodes.
    """
    scope = list(scope)
    edges = stage(deduplicate_edges(edges, scope))
    merges = []
    while not (merges and edges.isEmpty()):
        min_neighbours = _find_min_hash_neighbours(edges, scope, seed=len(merges))
        merges.append(stage(_compose_merges(min_neighbours, min_neighbours, scope)))
        edges = stage(
            deduplicate_edges(_relabel_edges(edges, merges[-1], scope), scope)
        )

    labels = merges.pop()
    for merge in reversed(merges):
        labels = _compose_merges(merge, labels, scope)
    return labels


def with_group_and_size(
    members: DataFrame, key_col: str, group_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Replace ``component`` with its minimum ``key_col`` as ``group_col``, and add ``group_size``.

    A row with a null component forms a singleton group.
    """
    members = checkpoint(members)
    component_keys = [*scope, "component"]
    groups = members.groupBy(component_keys).agg(
        F.min(key_col).alias(group_col), count("*").alias("group_size")
    )
    joined = skew_safe_join(members, groups, component_keys, "left").drop("component")
    return joined.withColumn(group_col, coalesce(group_col, key_col)).fillna(
        {"group_size": 1}
    )


def _find_min_hash_neighbours(
    edges: DataFrame, scope: list[str], seed: int
) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    candidates = symmetrise_edges(edges, scope).select(
        *scope, col("src").alias("node"), explode(array("src", "dst")).alias("choice")
    )
    priority = struct(xxhash64(lit(seed), "choice"), "choice")
    min_neighbours = aggregate_for_skew_join(
        candidates, [*scope, "node"], F.min(priority)["choice"].alias("component")
    )
    # A self-join would infer this filter on one side only, making Spark compute each separately.
    return min_neighbours.where(col("node").isNotNull())


def _compose_merges(first: DataFrame, second: DataFrame, scope: list[str]) -> DataFrame:
    """Compose two node-to-component mappings, applying ``first`` and then ``second``."""
    joined = first.join(
        second.toDF(*scope, "component", "merged"), [*scope, "component"], "left"
    )
    return joined.select(
        *scope, "node", coalesce("merged", "component").alias("component")
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame, scope: list[str]) -> DataFrame:
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        joined = edges.join(
            labels.withColumnRenamed("node", endpoint), [*scope, endpoint]
        )
        edges = joined.select(*scope, other_endpoint, col("component").alias(endpoint))
    return edges
