"""NumPy kernels that run inside Spark tasks on blocks of bounded size."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of points, in price order, tested against the active boxes in each chunk.
CHUNK_POINTS = 64

# Topic mixture inference: texts per chunk, iterations per chunk, and the smoothing prior, which is
# a pseudocount of words added to each topic in every text.
CHUNK_TEXTS = 256
MIXTURE_STEPS = 10
MIXTURE_PRIOR = 0.05


def to_matrix(table: pa.Table, columns) -> np.ndarray:
    """Convert the given numeric columns to a matrix with one row per table row."""
    return np.column_stack([table[name].to_numpy() for name in columns])


def codes(table: pa.Table, columns) -> np.ndarray:
    """Encode each row as a zero-based integer identifying its values in ``columns`` (any type)."""
    row_codes = np.zeros(len(table), dtype=np.int64)
    for name in columns:
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        row_codes = np.unique(
            row_codes * len(table) + encoded.indices, return_inverse=True
        )[1]
    return row_codes


def from_probe(probe: np.ndarray, _point: np.ndarray) -> np.ndarray:
    """Use the probe's value as the denominator of the relative difference."""
    return probe


def from_point(_probe: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Use the point's value as the denominator of the relative difference."""
    return point


class ToleranceBoxes:
    """2D range queries over each probe's tolerance box, stored as point rank ranges per axis.

    The bounds are found by binary search with the exact predicate, so no boundary point is missed.
    """

    def __init__(
        self,
        probes: np.ndarray,
        points: np.ndarray,
        tolerance: float,
        denominator: Callable = from_probe,
    ):
        sorted_points = np.sort(points, axis=0)

        def is_within_tolerance(value: np.ndarray) -> np.ndarray:
            return np.abs(probes - value) / denominator(probes, value) <= tolerance

        def binary_search(predicate: Callable) -> np.ndarray:
            counts = np.zeros(probes.shape, dtype=np.int64)
            for bit in reversed(range(len(points).bit_length())):
                next_counts = np.minimum(counts + (1 << bit), len(points))
                counts = np.where(
                    predicate(np.take_along_axis(sorted_points, next_counts - 1, 0)),
                    next_counts,
                    counts,
                )
            return counts

        self.ranks = points.argsort(axis=0).argsort(axis=0)
        self.low = binary_search(
            lambda value: (value < probes) & ~is_within_tolerance(value)
        )
        self.high = binary_search(
            lambda value: (value < probes) | is_within_tolerance(value)
        )

    def counts(self) -> np.ndarray:
        """Count the points in each box."""
        return self.sums(np.ones((len(self.ranks), 1)))[:, 0]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the points in each box.

        As in a Fenwick tree, each prefix of the first axis decomposes into a few segments with
        power-of-two lengths. Each segment is queried using prefix sums along the second axis.
        """
        num_points = len(self.ranks)
        sums = np.zeros((len(self.low), weights.shape[1]), dtype=np.longdouble)
        for bit in range(num_points.bit_length()):
            keys = (self.ranks[:, 0] >> bit) * num_points + self.ranks[:, 1]
            order = keys.argsort()
            prefix_sums = np.insert(weights[order], 0, 0, axis=0).cumsum(
                axis=0, dtype=np.longdouble
            )
            for bound, sign in ((self.high, 1), (self.low, -1)):
                box_indices = np.flatnonzero(bound[:, 0] >> bit & 1)
                offset = ((bound[box_indices, 0] >> bit) - 1) * num_points
                span = keys[order].searchsorted(
                    [
                        offset + self.low[box_indices, 1],
                        offset + self.high[box_indices, 1],
                    ]
                )
                sums[box_indices] += sign * (
                    prefix_sums[span[1]] - prefix_sums[span[0]]
                )
        return sums.astype(np.float64)

    def first_distinct(self, items: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each box's first k points with distinct items, padded with -1."""
        matches = np.full((len(self.low), k), -1)
        remaining = self.counts()
        for start in range(0, len(items), CHUNK_POINTS):
            active_boxes = np.flatnonzero((matches[:, -1] < 0) & (remaining > 0))
            chunk = slice(start, start + CHUNK_POINTS)
            ranks = self.ranks[chunk]
            in_box = (
                (self.low[active_boxes, None] <= ranks)
                & (ranks < self.high[active_boxes, None])
            ).all(2)
            remaining[active_boxes] -= in_box.sum(axis=1)
            for slot in range(k):
                fill_mask = (matches[active_boxes, slot] < 0) & in_box.any(axis=1)
                matches[active_boxes[fill_mask], slot] = start + in_box[
                    fill_mask
                ].argmax(axis=1)
                in_box &= items[chunk] != items[matches[active_boxes, slot], None]
        return matches


def infer_topic_mixtures(
    texts: pa.ListArray, model: np.ndarray, expected_counts: np.ndarray | None = None
) -> np.ndarray:
    """Infer the topic mixture of each text, given as a non-empty list of term indices.

    ``model[term, topic]`` is the probability of the term given the topic. If ``expected_counts``
    is given, each topic's responsibility for every token is added to it in place.
    """
    mixtures = np.ones((len(texts), model.shape[1]))
    for start in range(0, len(texts), CHUNK_TEXTS):
        chunk = slice(start, start + CHUNK_TEXTS)
        term_indices = texts[chunk].flatten().to_numpy()
        lengths = texts[chunk].value_lengths().to_numpy()
        term_probs = np.ascontiguousarray(model[term_indices].T)
        mixture = mixtures[chunk].T
        for _ in range(MIXTURE_STEPS):
            responsibilities = term_probs * mixture.repeat(lengths, axis=1)
            responsibilities /= responsibilities.sum(axis=0)
            mixture = (
                np.add.reduceat(responsibilities, lengths.cumsum() - lengths, axis=1)
                + MIXTURE_PRIOR
            )
        mixtures[chunk] = (mixture / mixture.sum(axis=0)).T
        if expected_counts is not None:
            for topic, topic_responsibilities in enumerate(responsibilities):
                np.add.at(
                    expected_counts[:, topic], term_indices, topic_responsibilities
                )
    return mixtures
