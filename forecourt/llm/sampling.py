"""Size-bounded sampling of classifier training data."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64


def bounded_sample(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts, up to ``max_rows`` rows and ``max_bytes`` in total.

    Texts are selected by hash, so the sample is deterministic. Every other column takes its maximum
    value across a text's duplicates. Null texts are excluded.
    """
    text_hash = xxhash64(text_col)
    text_bytes = octet_length(text_col)
    df = df.where(text_bytes <= max_bytes)
    candidates = (
        df.select(text_hash.alias("lot"), text_bytes)
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
        .toArrow()
    )
    hashes = candidates[0].to_numpy()[np.cumsum(candidates[1].to_numpy()) <= max_bytes]
    sampled_df = (
        df.where(text_hash <= int(hashes.max())) if len(hashes) else df.limit(0)
    )
    agg_exprs = [F.max(name).alias(name) for name in df.columns if name != text_col]
    return (
        sampled_df.groupBy(text_col).agg(*agg_exprs)
        if agg_exprs
        else sampled_df.distinct()
    )
