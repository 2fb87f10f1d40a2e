"""Calibrate a filter's rejection threshold by minimising classification errors on labelled rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lag,
    least,
    lit,
    struct,
)

# Scores are binned at this width, so the number of rows per group is bounded by the score range.
BIN_WIDTH = 1 / 1024


def find_best_thresholds(
    scored: DataFrame, group_keys: Sequence[str], usual: float, min_examples: int = 5
) -> DataFrame:
    """Find the ``threshold`` per group at which ``score >= threshold`` makes the fewest errors.

    ``scored`` must have a ``score`` and a boolean ``label``. Ties go to the threshold closest to
    the default, ``usual``. Groups with fewer than ``min_examples`` of either label are omitted.
    """
    bins = scored.groupBy(
        *group_keys, floor(col("score") / BIN_WIDTH).alias("bin")
    ).agg(count_if("label").alias("ones"), count_if(~col("label")).alias("zeros"))
    group_window = Window.partitionBy(*group_keys)
    running_window = group_window.orderBy("bin")
    false_negatives = F.sum("ones").over(running_window) - col("ones")
    false_positives = (
        F.sum("zeros").over(group_window)
        - F.sum("zeros").over(running_window)
        + col("zeros")
    )
    # All thresholds in the gap below a bin produce the same errors.
    gap_start = (lag("bin").over(running_window) + 1) * BIN_WIDTH
    threshold = least(greatest(lit(usual), gap_start), col("bin") * BIN_WIDTH)
    candidate = struct(
        false_negatives + false_positives,
        F.abs(threshold - usual),
        threshold.alias("threshold"),
    )
    return (
        bins.withColumn("choice", candidate)
        .groupBy(*group_keys)
        .agg(
            F.min("choice")["threshold"].alias("threshold"),
            least(F.sum("ones"), F.sum("zeros")).alias("examples"),
        )
        .where(col("examples") >= min_examples)
        .drop("examples")
    )
