"""Match 64-bit fingerprints within a Hamming distance using the general pigeonhole principle (Qin
et al., "GPH: Similarity search in Hamming space", ICDE 2018).

Split the bits into m partitions and give partition i a threshold t_i >= -1, with the thresholds
summing to ``max_distance - m + 1``. Two fingerprints within ``max_distance`` then differ by at most
t_i bits in some partition i. Any such allocation gives exact results, so each fingerprint uses the
one with the lowest estimated cost: it skips partitions where its value is frequent and searches a
larger radius in the others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    xxhash64,
)

from forecourt.llm.arrays import slices_by_weight
from forecourt.llm.sharing import share
from forecourt.operators.joins import skew_safe_join
from forecourt.sources.workspace import stage

BITS = 64

# Maximum bits per cell. Each bit partition has one or more cells, each with an exact histogram.
CELL_BITS = 16

# Approximate cost of one probe in candidate comparisons. Probes cost more as they are shuffled.
PROBE_COST = 100

# Target block size for both sides of a bucket. Each pair of blocks (a tile) is a unit of work,
# which spreads a skewed bucket across the cluster.
BLOCK_ROWS = 512

# Approximate limit on the number of probes or edges a task buffers at a time.
MAX_BUFFERED_ROWS = 1 << 19


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into cells. ``nearby[c][d, v]`` is the fraction of all
    fingerprints whose value in cell c is at Hamming distance exactly d from v."""

    cells: list[list[int]]
    nearby: list[np.ndarray]

    @property
    def bit_values(self) -> list[int]:
        """The single-bit mask for each bit in the partition."""
        return [1 << bit for cell in self.cells for bit in cell]

    def costs(self, fingerprints: np.ndarray, total: int) -> np.ndarray:
        """Estimate the probe and candidate cost per threshold (starting at -1) and fingerprint.

        Cells are assumed independent, so the partition's distance distribution is the convolution
        of the per-cell distributions.
        """
        pmf = np.zeros((len(self.nearby[0]), len(fingerprints)))
        pmf[0] = 1
        for cell, distance_table in zip(self.cells, self.nearby):
            cell_pmf = distance_table[:, _cell_values(fingerprints, cell)]
            pmf = np.array(
                [(pmf[: d + 1] * cell_pmf[d::-1]).sum(0) for d in range(len(cell_pmf))]
            )
        probe_counts = [
            [_hamming_ball_size(len(self.bit_values), radius)]
            for radius in range(len(pmf))
        ]
        costs = total * pmf.cumsum(axis=0) + PROBE_COST * np.array(
            probe_counts, dtype=float
        )
        return np.pad(costs, ((1, 0), (0, 0)))

    def flips(self, radius: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``radius`` bits of the partition."""
        subsets = (combinations(self.bit_values, count) for count in range(radius + 1))
        return np.array(
            [sum(bits) for group in subsets for bits in group], dtype=np.uint64
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    part_count: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``src``/``dst`` edges spanning the graph of fingerprint pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and should be materialized. Every matching
    pair is found and verified, but each task emits only a spanning forest, so a large cluster of
    near-duplicates never expands into all its pairs. ``part_count``, the number of bit partitions,
    defaults to the cheapest for the input size and does not affect the connected components.
    """
    total, correlation = _bit_correlation(fingerprints)
    part_count = part_count or _choose_partition_count(total, max_distance)
    parts = _build_bit_partitions(
        fingerprints, group_bits(correlation, part_count), max_distance
    )
    shared_parts = share(fingerprints.sparkSession, parts)

    def index_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_index_entries(
                _to_uint64(batch[0]), shared_parts.value, total
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _verify_candidates(batches, max_distance):
            yield pa.record_batch(list(spanning_forest(edges)), ["src", "dst"])

    schema = "part int, signature long, is_probe boolean, fingerprint long"
    entries = fingerprints.select("fingerprint").mapInArrow(index_and_probe, schema)
    return _pair_blocks(entries, block_rows).mapInArrow(verify, "src long, dst long")


def group_bits(correlation: np.ndarray, part_count: int) -> list[list[int]]:
    """Build near-equal bit partitions by greedily adding the most correlated unassigned bit."""
    abs_corr = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned = list(range(BITS))
    parts = []
    for size in map(len, np.array_split(unassigned, part_count)):
        part = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for an exact search, by bit partition and fingerprint.

    ``costs[i, t + 1, f]`` is the cost of threshold t in partition i for fingerprint f. Threshold t
    uses t + 1 units of a budget of exactly ``max_distance + 1``. This knapsack problem is solved
    by dynamic programming over the partitions.
    """
    _, levels, count = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(count, levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(count)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return np.array([nodes, nodes[root]]).compress(nodes != nodes[root], axis=1)


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _cell_values(fingerprints: np.ndarray, cell: list[int]) -> np.ndarray:
    return sum((fingerprints >> bit & 1) << pos for pos, bit in enumerate(cell)).astype(
        np.int64
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, count) for count in range(radius + 1))


def _choose_partition_count(total: int, max_distance: int) -> int:
    """Choose the number of bit partitions with the lowest estimated cost.

    Wider partitions need more probes, while narrower ones produce more false-positive candidates.
    """

    def estimate_cost(part_count: int) -> float:
        bits = BITS // part_count
        budgets = map(len, np.array_split(range(max_distance + 1), part_count))
        return sum(_hamming_ball_size(bits, budget - 1) for budget in budgets) * (
            PROBE_COST + total / 2**bits
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def _sum_count_vectors(fingerprints: DataFrame, size: int, count_fn) -> np.ndarray:
    """Sum the fixed-size count vectors that ``count_fn`` returns for each batch of fingerprints."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_to_uint64(batch[0])) for batch in batches), np.zeros(size, int)
        )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        sum_batches, "slot long, n long"
    )
    slots, counts = partial_counts.groupBy("slot").sum("n").toArrow().columns
    return np.bincount(slots.to_numpy(), counts.to_numpy(), size)


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the pairwise bit correlation matrix."""

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & 1).astype(float)
        return np.append(bits.T @ bits, len(values)).astype(int)

    sums = _sum_count_vectors(fingerprints, BITS * BITS + 1, count_cooccurrences)
    joint_probs = sums[:-1].reshape(BITS, BITS) / max(sums[-1], 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(min=1e-12))
    return int(sums[-1]), covariance / np.outer(stddev, stddev)


def _build_bit_partitions(
    fingerprints: DataFrame, bit_groups: list[list[int]], max_distance: int
) -> list[BitPartition]:
    """Build bit partitions with distance tables of at most ``2 ** CELL_BITS`` values per cell."""
    layout = [
        [
            cell.tolist()
            for cell in np.array_split(bits, math.ceil(len(bits) / CELL_BITS))
        ]
        for bits in bit_groups
    ]
    cells = [cell for part in layout for cell in part]
    sizes = [1 << len(cell) for cell in cells]

    def value_counts(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_cell_values(values, cell), minlength=1 << len(cell))
                for cell in cells
            ]
        )

    histograms = iter(
        np.split(
            _sum_count_vectors(fingerprints, sum(sizes), value_counts), np.cumsum(sizes)
        )
    )
    return [
        BitPartition(
            part, [_build_distance_table(next(histograms), max_distance) for _ in part]
        )
        for part in layout
    ]


def _build_distance_table(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    distance_table = np.zeros((max_distance + 1, len(histogram)), dtype=np.float32)
    distance_table[0] = histogram / max(histogram.sum(), 1)
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        distance_table[1:] += distance_table[:-1, values ^ (1 << bit)]
    return distance_table


def _generate_index_entries(
    fingerprints: np.ndarray, parts: list[BitPartition], total: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index entry and any probe entries for every bit partition."""
    thresholds = allocate_thresholds(
        np.array([part.costs(fingerprints, total) for part in parts])
    )
    for part_id, (part, radii) in enumerate(zip(parts, thresholds)):
        probe_groups = [
            (True, t, fingerprints[radii == t]) for t in np.unique(radii[radii >= 0])
        ]
        for is_probe, radius, members in [(False, 0, fingerprints), *probe_groups]:
            flip_masks = part.flips(radius)
            for rows in slices_by_weight(
                np.full(len(members), len(flip_masks)), MAX_BUFFERED_ROWS
            ):
                signatures = (
                    members[rows, None] & np.uint64(sum(part.bit_values))
                ) ^ flip_masks
                yield pa.record_batch(
                    {
                        "part": np.full(signatures.size, part_id, dtype=np.int32),
                        "signature": signatures.ravel().view(np.int64),
                        "is_probe": np.full(signatures.size, is_probe),
                        "fingerprint": members[rows]
                        .repeat(len(flip_masks))
                        .view(np.int64),
                    }
                )


def _pair_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """Join each block of ``probes`` to every block of ``indexed`` fingerprints in its bucket."""
    bucket_keys = ["part", "signature"]
    side_keys = [*bucket_keys, "is_probe"]
    block_counts = entries.groupBy(side_keys).agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    block_id = pmod(xxhash64("fingerprint"), coalesce("blocks", lit(1))).alias("block")
    blocks = stage(
        skew_safe_join(
            entries, block_counts.where(col("blocks") > 1), side_keys, "left"
        )
        .groupBy(*side_keys, block_id)
        .agg(collect_list("fingerprint").alias("members"))
    )
    probes = (
        blocks.where("is_probe")
        .drop("is_probe")
        .toDF(*bucket_keys, "probe_block", "probes")
    )
    indexed = (
        blocks.where("NOT is_probe")
        .drop("is_probe")
        .toDF(*bucket_keys, "index_block", "indexed")
    )
    # Either endpoint would find an edge, so only search from the larger fingerprint.
    tiles = probes.join(indexed, bucket_keys).where(
        array_max("probes") > array_min("indexed")
    )
    # Sort deterministically so that a retried task produces the same spanning forests.
    tile_keys = [*bucket_keys, "probe_block", "index_block"]
    return (
        tiles.repartition(*tile_keys)
        .sortWithinPartitions(tile_keys)
        .select("probes", "indexed")
    )


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield candidate pairs within ``max_distance`` as (2, n) edge arrays of bounded size."""
    buffer, count = [], 0
    for batch in tiles:
        sides = (side.to_numpy(zero_copy_only=False) for side in batch.columns)
        for probes, indexed in zip(*sides):
            distances = np.bitwise_count((probes[:, None] ^ indexed).view(np.uint64))
            rows, columns = np.nonzero(
                (distances <= max_distance) & (probes[:, None] > indexed)
            )
            if len(rows):
                buffer.append(np.array([probes[rows], indexed[columns]]))
                count += len(rows)
            if count >= MAX_BUFFERED_ROWS:
                yield np.hstack(buffer)
                buffer, count = [], 0
    if buffer:
        yield np.hstack(buffer)
