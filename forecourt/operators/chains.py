"""Connected components and hop distances for rows within tolerance, without enumerating all pairs.

Two rows are *adjacent* if either is within tolerance of the other. Two properties keep the cost
close to linear even when thousands of rows are mutually adjacent:

* All rows in a *clique*, a cell of the fine grid, are adjacent, so they can be collapsed to one node.
* A tolerance box is larger than a clique, so any overlap includes a corner of the clique. A row
  adjacent to any row of a clique is therefore adjacent to one on the clique's *skyline*.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lag,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from forecourt.operators.graph import connected_components
from forecourt.operators.tolerance import CELL_STEPS, ToleranceSpec, tolerance_join
from forecourt.sources.workspace import checkpoint, stage

# Stored positions are sorted by cell modulo this prime to enable file skipping.
CELL_BUCKETS = 4093

# A frontier with more positions than this is pruned to its skyline before the join.
LARGE_FRONTIER_THRESHOLD = 256


def find_clique_skylines(df: DataFrame, spec: ToleranceSpec) -> DataFrame:
    """Return each ``clique``'s skyline: the positions not dominated toward at least one corner.

    Each input partition is pruned first, so a large clique is never sent whole to a single task.
    """
    positions = df.where(spec.is_comparable()).select(
        *spec.position,
        spec.clique().alias("clique"),
        spark_partition_id().alias("share"),
    )
    clique_keys = [*spec.scope, "clique"]
    local_skylines = _filter_to_skyline(positions, [*clique_keys, "share"], spec).drop(
        "share"
    )
    return _filter_to_skyline(local_skylines, clique_keys, spec)


def build_clique_edges(df: DataFrame, spec: ToleranceSpec) -> DataFrame:
    """Return edges (``src``, ``dst``) between cliques with adjacent rows. May contain duplicates."""
    skyline = checkpoint(find_clique_skylines(df, spec))
    return tolerance_join(skyline, skyline, spec).select(
        *spec.scope, col("base.clique").alias("src"), col("other.clique").alias("dst")
    )


def with_component(
    df: DataFrame, spec: ToleranceSpec, edges: DataFrame | None = None
) -> DataFrame:
    """Add a ``component`` ID identifying each row's connected component within its scope.

    Isolated rows get their own ID; non-comparable rows get null. ``df`` should be materialised or
    checkpointed. Pass ``edges`` to reuse precomputed clique edges.
    """
    scope = list(spec.scope)
    edges = build_clique_edges(df, spec) if edges is None else edges
    labels = connected_components(edges, scope)
    return (
        df.withColumn("node", when(spec.is_comparable(), spec.clique()))
        .join(labels, [*scope, "node"], "left")
        .select(*df.columns, coalesce("component", "node").alias("component"))
    )


def update_components(
    existing: DataFrame, changed: DataFrame, key: str, spec: ToleranceSpec
) -> DataFrame:
    """Incrementally update ``with_component`` output, returning the changed and relabelled rows.

    ``changed`` contains upserts to ``existing`` by ``key``; both should be materialised. A component
    can only split if one of its rows has moved, so edges are rebuilt only for those components. Any
    other component enters the graph as a single node, and only if a moved row is adjacent to it.
    """
    scope = list(spec.scope)
    component = col("component")
    row_keys = [*scope, key]
    component_keys = [*scope, "component"]
    node_keys = [*scope, "node"]
    row_position_keys = [*row_keys, *spec.features]
    changed = stage(
        changed.join(
            existing.select(*row_position_keys, component), row_position_keys, "left"
        )
    )
    moved = changed.where(component.isNull())
    stale_components = stage(
        existing.join(moved, row_keys, "left_semi").select(component_keys).distinct()
    )
    unchanged = existing.join(changed, row_keys, "left_anti")
    current = unchanged.withColumn("_is_changed", lit(False)).unionByName(
        changed.withColumn("_is_changed", lit(True))
    )
    to_recompute = current.join(stale_components, component_keys, "left_semi")
    to_recompute = stage(
        to_recompute.unionByName(moved.withColumn("_is_changed", lit(True)))
    )
    intact = current.where(component.isNotNull()).join(
        stale_components, component_keys, "left_anti"
    )

    # A component's ID is one of its clique IDs, so clique and component nodes can share one graph.
    edges = build_clique_edges(to_recompute, spec).union(
        _build_edges_to_components(moved, intact, spec)
    )
    labels = connected_components(edges, scope).withColumnRenamed("component", "_label")
    nodes = to_recompute.withColumn("node", when(spec.is_comparable(), spec.clique()))
    nodes = nodes.unionByName(intact.withColumn("node", component))
    label = coalesce("_label", "node")
    return (
        nodes.join(stage(labels), node_keys, "left")
        .where(col("_is_changed") | (label != component))
        .withColumn("component", label)
        .select(existing.columns)
    )


def with_hops(
    df: DataFrame,
    is_start: Column,
    spec: ToleranceSpec,
    crowded: int = LARGE_FRONTIER_THRESHOLD,
) -> DataFrame:
    """Add ``hops``, the shortest path length from any start row, and drop unreachable rows.

    Runs a breadth-first search over positions materialised once, by cell. Each iteration reads the
    cells around the frontier and writes only newly reached positions. Edges are undirected, so only
    the last two levels need to be checked for already visited positions.
    """
    position = spec.position
    bucket = pmod("cell", lit(CELL_BUCKETS))
    cell = struct(*spec.scope, "cell")
    features = struct(*spec.features)
    neighbour_cells = spec.cells_around(spec.cell())
    is_adjacent = replace(spec, either_way=True).holds(features, col("_engine"))
    join_condition = (cell == col("_cell")) & is_adjacent

    df = stage(df.where(spec.is_comparable()).withColumn("hops", when(is_start, 0)))
    bucketed = df.select(*position, spec.cell().alias("cell"), "hops")
    bucketed = bucketed.withColumn("bucket", bucket)
    positions = stage(bucketed.drop("hops").distinct().orderBy("bucket", *position))
    reached = bucketed.where("hops = 0").drop("hops").distinct()
    levels = []
    while True:
        observation = Observation()
        metrics = count("*").alias("size"), collect_set("bucket").alias("buckets")
        levels.append(frontier := stage(reached.observe(observation, *metrics)))
        size, buckets = observation.get["size"], observation.get["buckets"]
        if not size:
            break
        if size > crowded:
            frontier = find_clique_skylines(frontier, spec)
        frontier = (
            frontier.withColumn("cell", neighbour_cells)
            .select(cell, features)
            .toDF("_cell", "_engine")
        )
        neighbour_buckets = {
            (bucket_id + step) % CELL_BUCKETS
            for bucket_id in buckets
            for step in CELL_STEPS
        }
        reached = (
            positions.where(f"bucket IN ({', '.join(map(str, neighbour_buckets))})")
            .join(reduce(DataFrame.union, levels[-2:]), position, "left_anti")
            .join(frontier, join_condition, "left_semi")
        )
    # A non-start row at the same position as a start row is still one hop away.
    distances = [
        level.select(*position, lit(max(depth, 1)))
        for depth, level in enumerate(levels)
    ]
    reachable = df.join(
        reduce(DataFrame.union, distances).toDF(*position, "_level"), position
    )
    return reachable.withColumn("hops", coalesce("hops", "_level")).select(df.columns)


def _build_edges_to_components(
    df: DataFrame, members: DataFrame, spec: ToleranceSpec
) -> DataFrame:
    """Return edges from the cliques in ``df`` to the ``component`` of each adjacent member row."""
    scope = list(spec.scope)
    neighbour_cells = spec.cells_around(spec.cell()).alias("cell")
    cells = stage(
        df.where(spec.is_comparable()).select(*scope, neighbour_cells).distinct()
    )
    candidates = members.withColumn("cell", spec.cell()).join(
        cells, [*scope, "cell"], "left_semi"
    )
    # All rows in a clique share a component, so adding it to the scope only preserves the column.
    skyline = stage(
        find_clique_skylines(candidates, replace(spec, scope=(*scope, "component")))
    )
    pairs = tolerance_join(
        find_clique_skylines(df, spec), skyline, replace(spec, either_way=True)
    )
    return pairs.select(*scope, "base.clique", "other.component").toDF(
        *scope, "src", "dst"
    )


def _filter_to_skyline(
    positions: DataFrame, keys: list[str], spec: ToleranceSpec
) -> DataFrame:
    """Deduplicate positions and drop those bounded above and below in y on both sides in x."""
    x, y = spec.features
    is_interior = lit(True)
    for direction in (asc, desc):
        window = Window.partitionBy(keys).orderBy(direction(x), direction(y))
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        is_interior &= col(y).between(
            F.min(y).over(preceding), F.max(y).over(preceding)
        )
    position = struct(x, y)
    is_duplicate = position.eqNullSafe(
        lag(position).over(Window.partitionBy(keys).orderBy(x, y))
    )
    deduplicated = positions.withColumn("_drop", is_duplicate).where(~col("_drop"))
    return (
        deduplicated.withColumn("_drop", is_interior)
        .where("_drop IS NOT TRUE")
        .drop("_drop")
    )
