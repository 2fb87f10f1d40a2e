"""Compute sums and cheapest items over each probe's neighbours without materialising all pairs.

Probes are joined to the points in sparse grid cells, which bounds the number of candidates per
probe. A *dense* cell could yield hundreds of thousands of candidates, so its probes and points are
split into blocks, and each task runs a sort-based search of one probe block against one point
block. Both paths are exact, and their partial results are merged.

``probes`` contains distinct rows of the scope and feature columns; probes with no neighbours are
dropped. ``points`` is read several times and should be persisted or checkpointed. The
``tuning_options`` are ``cell_points`` and ``block_rows``; they affect performance, never results.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forecourt.operators.kernels import (
    ToleranceBoxes,
    codes,
    from_point,
    from_probe,
    to_matrix,
)
from forecourt.operators.ranking import top_rows
from forecourt.operators.tolerance import ToleranceSpec
from forecourt.operators.totals import add_up
from forecourt.sources.workspace import stage

# A cell with more points than this threshold is treated as dense.
CELL_POINTS = 256

# Approximate number of probes, and of points, that each task processes from a dense cell.
BLOCK_ROWS = 100_000

# Maps a probe block and a point block to each result row's probe index and the result columns.
Search = Callable[[pa.Table, pa.Table], tuple[np.ndarray, dict]]


def sum_over_neighbours(
    probes: DataFrame,
    points: DataFrame,
    spec: ToleranceSpec,
    measures: Sequence[str],
    **tuning_options: int,
) -> DataFrame:
    """Sum the measure columns over each probe's neighbouring points."""
    build_boxes = _make_box_finder(spec.features)
    is_symmetric = spec.either_way

    def search(probe_block: pa.Table, point_block: pa.Table) -> tuple[np.ndarray, dict]:
        def sum_measures(base: Callable) -> np.ndarray:
            return build_boxes(probe_block, point_block, base).sums(
                to_matrix(point_block, measures)
            )

        totals = sum_measures(from_probe)
        if is_symmetric:
            # Inclusion-exclusion: add matches with the point as the base, then subtract the overlap.
            totals += sum_measures(from_point) - sum_measures(np.minimum)
        return np.arange(len(probe_block)), dict(zip(measures, totals.T))

    partial_results = _join_candidates(
        probes, points, spec, measures, search, **tuning_options
    )
    return add_up(partial_results, spec.position)


def find_cheapest_neighbours(
    probes: DataFrame,
    points: DataFrame,
    spec: ToleranceSpec,
    price: str,
    item: str,
    k: int,
    **tuning_options: int,
) -> DataFrame:
    """Return the k cheapest items among each probe's neighbours, ranked by ``cheapest_items``.

    The tolerance is always evaluated relative to the probe.
    """
    if spec.either_way:
        raise ValueError(
            "the cheapest items are only defined with the probe as the base"
        )
    build_boxes = _make_box_finder(spec.features)

    def search(probe_block: pa.Table, point_block: pa.Table) -> tuple[np.ndarray, dict]:
        point_block = point_block.sort_by([(price, "ascending"), (item, "ascending")])
        indices = build_boxes(probe_block, point_block, from_probe).first_distinct(
            codes(point_block, [item]), k
        )
        top_points = point_block.take(indices[indices >= 0])
        return np.nonzero(indices >= 0)[0], {
            price: top_points[price],
            item: top_points[item],
        }

    partial_results = _join_candidates(
        probes, points, spec, [price, item], search, **tuning_options
    )
    return cheapest_items(partial_results, spec.position, price, item, k)


def cheapest_items(
    offers: DataFrame, keys: Sequence[str], price: str, item: str, k: int
) -> DataFrame:
    """Return each group's k cheapest distinct items, with their minimum price and 1-based ``rank``."""
    min_prices = offers.groupBy(*keys, item).agg(F.min(price).alias(price))
    return top_rows(min_prices, keys, [price, item], k)


def _make_box_finder(features: Sequence[str]) -> Callable[..., ToleranceBoxes]:
    def build_boxes(
        probe_block: pa.Table, point_block: pa.Table, base: Callable
    ) -> ToleranceBoxes:
        tolerance = probe_block["tolerance"][0].as_py()
        return ToleranceBoxes(
            to_matrix(probe_block, features),
            to_matrix(point_block, features),
            tolerance,
            base,
        )

    return build_boxes


def _join_candidates(
    probes: DataFrame,
    points: DataFrame,
    spec: ToleranceSpec,
    measures: Sequence[str],
    search: Search,
    cell_points: int = CELL_POINTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Join probes to their neighbours' measures: per point in sparse cells, per block in dense ones."""
    scope = list(spec.scope)
    features = list(spec.features)
    cell_keys = [*scope, "cell"]

    def assign_cells(df: DataFrame, *extra_cols: str) -> DataFrame:
        comparable = df.where(spec.is_comparable())
        return comparable.select(
            *scope, *features, *extra_cols, spec.cell().alias("cell")
        )

    points = assign_cells(points, *measures)
    probes = assign_cells(probes).withColumn("cell", spec.cells_around(col("cell")))

    def join_within_tolerance(candidates: DataFrame) -> DataFrame:
        pairs = probes.select(*cell_keys, struct(*features).alias("probe")).join(
            candidates, cell_keys
        )
        matches = pairs.where(spec.holds(col("probe"), struct(*features)))
        return matches.select(*scope, "probe.*", *measures)

    dense_cells = points.groupBy(cell_keys).count().where(col("count") > cell_points)
    if dense_cells.isEmpty():
        return join_within_tolerance(points)

    dense_cells = stage(dense_cells.drop("count"))
    sparse_results = join_within_tolerance(
        points.join(dense_cells, cell_keys, "left_anti")
    )
    probes_and_points = probes.withColumn("is_probe", lit(True)).unionByName(
        points.withColumn("is_probe", lit(False)), allowMissingColumns=True
    )
    blocks = _replicate_to_blocks(
        probes_and_points.join(dense_cells, cell_keys), cell_keys, block_rows
    )

    def search_block(block: pa.Table) -> pa.Table:
        is_probe = block["is_probe"].to_numpy()
        probe_block = block.filter(is_probe)
        point_block = block.filter(~is_probe)
        schema = block.select([*scope, *features, *measures]).schema
        if not (len(probe_block) and len(point_block)):
            return schema.empty_table()
        probe_indices, result_cols = search(probe_block, point_block)
        position_cols = {
            name: probe_block[name].take(probe_indices) for name in (*scope, *features)
        }
        return pa.table({**position_cols, **result_cols}).cast(schema)

    dense_results = (
        blocks.withColumn("tolerance", lit(spec.tolerance))
        .repartition(
            blocks.sparkSession.sparkContext.defaultParallelism, *cell_keys, "block"
        )
        .groupBy(*cell_keys, "block")
        .applyInArrow(search_block, sparse_results.schema.toNullable())
    )
    return sparse_results.union(dense_results)


def _replicate_to_blocks(
    df: DataFrame, cell_keys: list[str], block_rows: int
) -> DataFrame:
    """Salt and replicate rows so each probe shares exactly one ``block`` with each point in its cell."""
    is_probe = col("is_probe")
    block_counts = df.groupBy(cell_keys).agg(
        (floor(count_if(is_probe) / block_rows) + 1).alias("probe_blocks"),
        (floor(count_if(~is_probe) / block_rows) + 1).alias("point_blocks"),
    )
    num_own_blocks = when(is_probe, col("probe_blocks")).otherwise(col("point_blocks"))
    num_other_blocks = when(is_probe, col("point_blocks")).otherwise(
        col("probe_blocks")
    )
    own_block_id = pmod(xxhash64(*df.columns), num_own_blocks)
    other_block_id = col("other_block")
    block_key = when(is_probe, array(own_block_id, other_block_id)).otherwise(
        array(other_block_id, own_block_id)
    )
    return (
        df.join(stage(block_counts), cell_keys)
        .withColumn("other_block", explode(sequence(lit(0), num_other_blocks - 1)))
        .select(*df.columns, block_key.alias("block"))
    )
