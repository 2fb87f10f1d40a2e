"""Skew-safe joins between rows and their group-level aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from forecourt.sources.workspace import stage


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per key, tolerating skew.

    Spark cannot split a skewed join whose other side comes directly from an aggregation, and it
    can only estimate that side's size. Once the lookup table is staged, Spark broadcasts it if it
    is below the broadcast threshold, and otherwise splits the hot keys across several tasks.
    """
    return df.join(stage(lookup_df), list(keys), how)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that Spark can split a skewed join on them without staging.

    Grouping by a single struct hides the output partitioning, so Spark reshuffles the result for
    the join. This is cheaper than ``skew_safe_join`` if the result is used within a single job.
    """
    aggregated = df.groupBy(struct(*keys).alias("_keys")).agg(*aggregates)
    return aggregated.select("_keys.*", *aggregated.columns[1:])
