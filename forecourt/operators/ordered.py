"""Skew-safe running totals and previous or next values within ordered groups.

A window function processes each group in a single task. Here, oversized groups are instead
range-partitioned into consecutive slices. Each slice is scanned by its own task, and one summary
row per slice propagates the result across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.sources.workspace import stage

TASK_ROWS = 100_000

# Expected number of rows sampled from a group at the size limit.
SAMPLED_ROWS = 500


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    adds_up: bool
    from_end: bool


def total_before(value: Column) -> RunningAggregate:
    """Sum over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, adds_up=True, from_end=False)


def total_after(value: Column) -> RunningAggregate:
    """Sum over the following rows, defaulting to 0 if there are none."""
    return RunningAggregate(value, adds_up=True, from_end=True)


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value among the preceding rows."""
    return RunningAggregate(value, adds_up=False, from_end=False)


def first_after(value: Column) -> RunningAggregate:
    """Take the first non-null value among the following rows."""
    return RunningAggregate(value, adds_up=False, from_end=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by keys and ordered within each group. Create instances with ``of``.

    Attributes:
        whole: rows of the groups that fit in a single task.
        sliced: rows of the oversized groups, if any, each with its ``_slice`` ID.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        task_rows: int = TASK_ROWS,
    ) -> OrderedGroups:
        """Range-partition the groups with more than about ``task_rows`` rows into slices.

        The ``order_by`` columns must be unique within a group. Sampling only determines which
        groups are sliced; the results are always exact.
        """
        staged = stage(df)
        fraction = min(1.0, SAMPLED_ROWS / task_rows)
        sample_counts = (
            staged.sample(fraction, seed=0)
            .groupBy(xxhash64(*keys).alias("_hash"))
            .count()
        )
        large_groups = sample_counts.where(col("count") > fraction * task_rows)
        num_sampled = large_groups.agg(F.sum("count")).first()[0]
        if not num_sampled:
            return cls(keys, order_by, staged)

        large_groups = stage(large_groups.select("_hash"))
        is_large = xxhash64(*keys) == col("_hash")
        num_slices = math.ceil(2 * num_sampled / fraction / task_rows)
        partitioned = staged.join(
            large_groups, is_large, "left_semi"
        ).repartitionByRange(num_slices, *keys, *order_by)
        sliced = stage(partitioned.withColumn("_slice", spark_partition_id()))
        return cls(
            keys, order_by, staged.join(large_groups, is_large, "left_anti"), sliced
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including any columns added by ``scan``."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop("_slice"))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent scans see only the matching rows."""
        sliced = None if self.sliced is None else stage(self.sliced.where(condition))
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def scan(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add a column for each running aggregate."""

        def with_aggregates(df: DataFrame, partition_col: str) -> DataFrame:
            window_keys = [partition_col, *self.keys]
            return df.withColumns(
                {
                    name: _apply_over_window(agg, agg.value, window_keys, self.order)
                    for name, agg in aggregates.items()
                }
            )

        # Sorting on a hash first avoids most comparisons of the keys themselves.
        hashed = self.whole.withColumn("_hash", xxhash64(*self.keys))
        whole = with_aggregates(hashed, "_hash").drop("_hash")
        if self.sliced is None:
            return replace(self, whole=whole)
        is_same_slice = struct("_slice", *self.keys) == col("_carried_to")
        sliced = (
            with_aggregates(self.sliced, "_slice")
            .join(stage(self._carried(aggregates)), is_same_slice)
            .withColumns(
                {name: _apply_carry(agg, name) for name, agg in aggregates.items()}
            )
            .drop("_carried_to", "_carry")
        )
        return replace(self, whole=whole, sliced=sliced)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute each slice's carry-in values from the other slices of its group."""
        summaries = self.sliced.groupBy("_slice", *self.keys).agg(
            *[
                _aggregate_slice(agg, self.order).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        carry_cols = [
            _apply_over_window(agg, col(name), self.keys, ["_slice"]).alias(name)
            for name, agg in aggregates.items()
        ]
        return summaries.select(
            struct("_slice", *self.keys).alias("_carried_to"),
            struct(*carry_cols).alias("_carry"),
        )


def _apply_over_window(
    agg: RunningAggregate, value: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    # Avoid shrinking frames that end at the last row, since Spark recomputes them for every row.
    base_window = Window.partitionBy(*keys)
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    if not agg.adds_up:
        window = base_window.orderBy(*map(desc if agg.from_end else asc, order_by))
        return F.last(value, ignorenulls=True).over(window.rowsBetween(first, -1))

    def sum_until(frame_end: int) -> Column:
        return zeroifnull(
            F.sum(value).over(
                base_window.orderBy(*order_by).rowsBetween(first, frame_end)
            )
        )

    return (
        sum_until(last) - sum_until(Window.currentRow)
        if agg.from_end
        else sum_until(-1)
    )


def _aggregate_slice(agg: RunningAggregate, order_by: Sequence[str]) -> Column:
    if agg.adds_up:
        return F.sum(agg.value)
    select_by = min_by if agg.from_end else max_by
    return select_by(agg.value, when(agg.value.isNotNull(), struct(*order_by)))


def _apply_carry(agg: RunningAggregate, name: str) -> Column:
    carry = col(f"_carry.{name}")
    return col(name) + carry if agg.adds_up else coalesce(name, carry)
