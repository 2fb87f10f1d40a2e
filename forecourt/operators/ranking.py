"""Top-k rows per group and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from forecourt.sources.workspace import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
POSITION_BITS = 33


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top k rows of each group, numbered from 1 in ``rank_col``.

    For k up to 1000, Spark limits each group to k rows before the shuffle, so hot keys are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def top_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top row of each group, with all of its columns."""
    return top_rows(df, keys, order_by, 1, "_rank").drop("_rank")


def first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first n rows in the given order with their ``row_no``, avoiding a full sort."""
    sorted_rows = sort_array(
        collect_list(struct(*order_by, struct(*df.columns).alias("_row")))
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sorted_rows["_row"].alias("rows"))
        .select(posexplode("rows"))
        .select((col("pos") + 1).alias("row_no"), "col.*")
    )


def number_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort all rows and add a consecutive ``row_no`` starting at 1.

    Each range partition is numbered by its own task and offset by the sizes of the preceding
    partitions. The result stays sorted, so output files are written in that order.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", POSITION_BITS).cast("int")
    # Collects only one row per partition to the driver.
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [1]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    row_no = get(lit(offsets), partition_id) + col("_id") % 2**POSITION_BITS
    return sorted_df.select(row_no.alias("row_no"), *df.columns)
