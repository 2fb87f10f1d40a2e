"""Random sampling that is deterministic across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    lit,
    pmod,
    rand,
    xxhash64,
)

from forecourt.operators.ranking import top_rows


def with_sample_key(df: DataFrame, seed: int = 0) -> DataFrame:
    """Add a random sample key, ``lot``, that differs even between duplicate rows.

    Apply this directly to a file scan: only there is row order stable across task retries.
    """
    return df.withColumn("lot", rand(seed))


def sample_per_group(df: DataFrame, keys: Sequence[str], sample_size: int) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per group from ``with_sample_key`` output."""
    return top_rows(df, keys, ["lot"], sample_size, "_draw").drop("lot", "_draw")


def row_hash_bucket(df: DataFrame, seed: int = 0) -> Column:
    """Return a uniform hash bucket from 0 to 99, based only on the seed and the row's content."""
    columns = [df[index] for index in range(len(df.columns))]
    # xxhash64 skips nulls, so hash null flags too; otherwise (null, "a") and ("a", null) collide.
    null_flags = [column.isNull() for column in columns]
    return pmod(xxhash64(lit(seed), *columns, *null_flags), lit(100))


def scale(df: DataFrame, percents: Sequence[int], seed: int = 0) -> DataFrame:
    """Downsample or upsample the rows to each ``size_percent`` in a single pass.

    For a given seed, each sample is a superset of all smaller ones.
    """
    if min(percents) < 0:
        raise ValueError(f"a size cannot be negative: {min(percents)}")
    num_copies = floor((col("size_percent") + 99 - col("_percentile")) / 100).cast(
        "int"
    )
    return (
        df.withColumn("_percentile", row_hash_bucket(df, seed))
        .withColumn("size_percent", explode(lit(list(percents))))
        .withColumn("_copy", explode(array_repeat(lit(0), num_copies)))
        .drop("_percentile", "_copy")
    )
