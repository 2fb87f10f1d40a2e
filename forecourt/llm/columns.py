"""Helpers for adding computed columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from forecourt.functions.reuse import evaluate_once
from forecourt.llm.arrays import CHUNK_BYTES, text_slices
from forecourt.operators.joins import skew_safe_join


def unused_column_name(df: DataFrame, name: str = "spare") -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_text_batches(
    func: Callable[..., pa.Array],
    text: Column | str,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    beside: Sequence[Column] = (),
) -> Column:
    """Apply ``func`` to size-bounded chunks of whole texts, producing one value per text.

    ``func`` receives the texts, followed by the corresponding rows of each column in ``beside``.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*[column[rows] for column in columns]) for rows in slices]
        )

    return arrow_udf(apply_in_chunks, result_type)(make_valid_utf8(text), *beside)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once per row."""
    struct_name = unused_column_name(df)
    return _expand_struct(
        df.withColumn(struct_name, evaluate_once(struct)), struct_name
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the columns of ``lookup`` by joining its ``key`` column to the ``join_key`` expression.

    The lookup table is materialised first, so Spark broadcasts it only if its actual size allows,
    and can otherwise split skewed keys.
    """
    key_name = unused_column_name(df, "key")
    struct_name = unused_column_name(df, "facts")
    packed = lookup.select("key", F.struct(lookup.drop("key").columns)).toDF(
        key_name, struct_name
    )
    joined = skew_safe_join(
        df.withColumn(key_name, join_key), packed, [key_name], how
    ).drop(key_name)
    return _expand_struct(joined, struct_name)


def row_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    # Match the type read back from Parquet, so that joining to stored keys needs no cast. A cast
    # would prevent the next step from reusing the join's partitioning.
    key = F.struct("doc_id", xxhash64(coalesce("text", lit(""))))
    return key.cast("struct<doc_id: long, text_hash: long>")


def _expand_struct(df: DataFrame, struct_name: str) -> DataFrame:
    field_names = df.schema[struct_name].dataType.names
    return df.withColumns({name: col(struct_name)[name] for name in field_names}).drop(
        struct_name
    )
