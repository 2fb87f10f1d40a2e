"""Merging of partial aggregates (counts and sums)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    measures = [name for name in totals.columns if name not in keys]
    return totals.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])
