"""Tests for executor-side kernels, checked against brute-force results."""

import pickletools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from forecourt.operators.kernels import ToleranceBoxes, codes

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def is_near(base, other):
    return np.abs(base - other) / base <= 0.1


@deterministic_settings
@given(st.integers(1, 300), st.integers(0, 2**32))
def test_tolerance_boxes_match_brute_force(size, seed):
    rng = np.random.default_rng(seed)
    probes, points = (rng.integers(85, 125, (n, 2)).astype(float) for n in (40, size))
    weights = rng.integers(0, 99, (size, 2))
    items = rng.integers(0, 9, size)
    in_range = is_near(probes[:, None], points).all(axis=2)

    boxes = ToleranceBoxes(probes, points, tolerance=0.1)
    assert (boxes.sums(weights) == in_range @ weights).all()
    for actual, members in zip(
        boxes.first_distinct(items, 8), map(np.flatnonzero, in_range)
    ):
        first_indices = np.sort(
            members[np.unique(items[members], return_index=True)[1]]
        )
        assert actual[actual >= 0].tolist() == first_indices[:8].tolist()


def test_codes_are_unique_per_distinct_row():
    table = pa.table({"a": ["x", "x\0y", None, "x", "x"], "b": [1, 1, 1, 2, 1]})
    row_codes = codes(table, ["a", "b"])
    assert sorted(row_codes[:4]) == [0, 1, 2, 3] and row_codes[4] == row_codes[0]


def test_kernels_are_pickled_by_value():
    opcode_args = [
        arg for _, arg, _ in pickletools.genops(cloudpickle.dumps(ToleranceBoxes))
    ]
    assert "searchsorted" in opcode_args
