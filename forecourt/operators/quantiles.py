"""Exact order statistics, without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from forecourt.operators.ordered import (
    TASK_ROWS,
    OrderedGroups,
    total_after,
    total_before,
)


def rank_values(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add cumulative counts to a table with the ``count`` of each distinct value per group.

    ``last_position`` is the 1-based position of the value's last occurrence when its group is
    sorted ascending. ``group_size`` is the total number of values in the group.
    """
    count = col("count")
    groups = OrderedGroups.of(value_counts, keys, [value_col], task_rows)
    ranked = groups.scan(lower=total_before(count), higher=total_after(count)).rows
    last_position = col("lower") + count
    return ranked.select(
        *value_counts.columns,
        last_position.alias("last_position"),
        (last_position + col("higher")).alias("group_size"),
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate n ranked values into the nearest-rank quantile, at ``ceil(probability * n)``."""
    return _value_at(value_col, col("group_size") * probability)


def median(value_col: str) -> Column:
    """Aggregate ranked values into the median, averaging the middle two if the count is even."""
    return (
        quantile(value_col, 0.5) + _value_at(value_col, (col("group_size") + 1) / 2)
    ) / 2


def _value_at(value_col: str, position: Column) -> Column:
    return F.min(when(col("last_position") >= position, col(value_col)))
