"""Row-level reconciliation of two versions of a table."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    struct,
    when,
)


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.0,
    unordered: Collection[str] = (),
) -> DataFrame:
    """Return one row per key on either side, with non-key columns in ``left`` and ``right``.

    ``status`` is ``left_only``, ``right_only``, ``different`` or ``equal``, and
    ``differing_columns`` is the sorted list of columns in which matched rows differ. Doubles may
    differ by up to ``tolerance``, and element order is ignored in the ``unordered`` array columns.
    Comparisons are null-safe, including on keys. Both sides must have the same columns and unique
    keys, so the join cannot be skewed.
    """
    if sorted(left.columns) != sorted(right.columns):
        raise ValueError(
            f"the sides have different columns: {left.columns} and {right.columns}"
        )
    value_types = {name: dtype for name, dtype in left.dtypes if name not in keys}

    def to_key_value(df: DataFrame, alias: str) -> DataFrame:
        return df.select(struct(*keys).alias("key"), struct(*value_types).alias(alias))

    def diff_column(name: str) -> Column:
        left_value = col("left")[name]
        right_value = col("right")[name]
        if name in unordered:
            left_value = sort_array(left_value)
            right_value = sort_array(right_value)
        is_equal = left_value.eqNullSafe(right_value)
        if value_types[name] == "double":
            is_equal |= coalesce(
                F.abs(left_value - right_value) <= tolerance, lit(False)
            )
        return when(
            col("left").isNotNull() & col("right").isNotNull() & ~is_equal, name
        )

    status = (
        when(col("right").isNull(), "left_only")
        .when(col("left").isNull(), "right_only")
        .when(size("differing_columns") > 0, "different")
        .otherwise("equal")
    )
    differing_columns = array(*map(diff_column, sorted(value_types))).cast(
        "array<string>"
    )
    return (
        to_key_value(left, "left")
        .join(to_key_value(right, "right"), "key", "full")
        .withColumn("differing_columns", array_compact(differing_columns))
        .select("key.*", status.alias("status"), "differing_columns", "left", "right")
    )
