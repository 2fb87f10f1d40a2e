"""Similarity joins on two positive features, within a relative tolerance.

A relative difference is a fixed distance in log space. Rows are therefore bucketed on a log-scale
grid, an equi-join on the same or adjacent cells generates candidate pairs, and the exact predicate
filters those candidates.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forecourt.operators.joins import aggregate_for_skew_join

TOLERANCE = 0.1

# Packs a cell's two coordinates into one integer ID: x * CELL_STRIDE + y.
CELL_STRIDE = 2**32

# Cell ID offsets for a cell itself and its eight adjacent cells.
CELL_STEPS = tuple(dx * CELL_STRIDE + dy for dx in (-1, 0, 1) for dy in (-1, 0, 1))

# Relative safety margin on cell widths, well above the floating-point error of a logarithm.
MARGIN = 1e-6

# Target rows per block. Cells are salted into blocks so that several tasks can process one cell.
BLOCK_ROWS = 256


@dataclass(frozen=True)
class ToleranceSpec:
    """The predicate ``|a - b| / a <= tolerance`` on two features, where a is the *base*.

    It is asymmetric: 120 matches the base 133, but 133 does not match the base 120.

    Attributes:
        features: the two columns to compare.
        tolerance: a number from 0.0001 to 0.5, or an expression over the scope columns.
        scope: equi-join keys; rows are compared only if these columns are equal.
        either_way: make the predicate symmetric by allowing either row to be the base.
    """

    features: tuple[str, str] = ("avg_hp", "avg_ed")
    tolerance: float | Column = TOLERANCE
    scope: tuple[str, ...] = ()
    either_way: bool = False

    def __post_init__(self):
        if (
            not isinstance(self.tolerance, Column)
            and not 0.0001 <= self.tolerance <= 0.5
        ):
            raise ValueError(
                f"the tolerance must be from 0.0001 to 0.5, not {self.tolerance}"
            )

    @property
    def position(self) -> list[str]:
        """The scope and feature columns, which together determine a row's matches."""
        return [*self.scope, *self.features]

    def holds(self, base: Column, other: Column) -> Column:
        """Return whether the feature struct ``other`` is within tolerance of ``base``."""
        forward = self._within(base, other)
        return forward | self._within(other, base) if self.either_way else forward

    def is_comparable(self) -> Column:
        """Return whether both features are finite and positive. Other rows never match."""
        x, y = ((col(name) > 0) & (col(name) < float("inf")) for name in self.features)
        return x & y

    def cell(self) -> Column:
        """Return the cell ID on a coarse grid where matches are in the same or adjacent cells."""
        return self._cell(-log1p(-lit(self.tolerance)) * (1 + MARGIN))

    def cells_around(self, cell: Column) -> Column:
        """Explode a cell ID into itself and its eight adjacent cell IDs."""
        return explode(array([cell + offset for offset in CELL_STEPS]))

    def clique(self) -> Column:
        """Return the cell ID on a fine grid where all rows in a cell match each other."""
        return self._cell(log1p(lit(self.tolerance)) * (1 - MARGIN))

    def _within(self, base: Column, other: Column) -> Column:
        x, y = (
            try_divide(F.abs(base[name] - other[name]), base[name]) <= self.tolerance
            for name in self.features
        )
        return x & y

    def _cell(self, width: Column) -> Column:
        x, y = (floor(log(name) / width) for name in self.features)
        return x * CELL_STRIDE + y


def tolerance_join(
    base_df: DataFrame,
    other_df: DataFrame,
    spec: ToleranceSpec,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Join each row of ``base_df`` to every row of ``other_df`` within tolerance of it.

    The result has the scope columns and the two rows as structs ``base`` and ``other``. Skewed
    cells are salted into blocks to spread their pairs across tasks. ``other_df`` is read twice
    and should be materialised or checkpointed.
    """
    scope = list(spec.scope)
    cell_keys = [*scope, "cell"]

    def assign_cells(df: DataFrame, struct_name: str) -> DataFrame:
        row_struct = struct(*df.drop(*scope).columns).alias(struct_name)
        comparable = df.where(spec.is_comparable())
        return comparable.select(*scope, spec.cell().alias("cell"), row_struct)

    other_df = assign_cells(other_df, "other")
    block_counts = aggregate_for_skew_join(
        other_df, cell_keys, ceil(count("*") / block_rows).alias("blocks")
    )
    salted = other_df.join(block_counts, cell_keys).select(
        *cell_keys, pmod(xxhash64("other"), "blocks").alias("block"), "other"
    )
    probes = (
        assign_cells(base_df, "base")
        .repartition(base_df.sparkSession.sparkContext.defaultParallelism, "base")
        .withColumn("cell", spec.cells_around(col("cell")))
        .join(block_counts, cell_keys)
        .select(
            *cell_keys,
            explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
            "base",
        )
    )
    candidate_pairs = probes.join(salted, [*cell_keys, "block"])
    matches = candidate_pairs.where(spec.holds(col("base"), col("other")))
    return matches.select(*scope, "base", "other")


def forward_pairs(df: DataFrame, key: str, spec: ToleranceSpec) -> DataFrame:
    """Pair each row with itself and with the rows within tolerance whose key sorts later."""
    return tolerance_join(df, df, spec).where(col(f"base.{key}") <= col(f"other.{key}"))


def mirrored_pairs(
    df: DataFrame, key: str, spec: ToleranceSpec, with_self: bool = False
) -> DataFrame:
    """Match pairs using the smaller key as the base, then return them in both directions."""
    forward = struct("base", "other")
    reverse = struct(col("other").alias("base"), col("base").alias("other"))
    directions = when(
        col(f"base.{key}") != col(f"other.{key}"), array(forward, reverse)
    )
    if with_self:
        directions = directions.otherwise(array(forward))
    return forward_pairs(df, key, spec).select(*spec.scope, inline(directions))


def either_pairs(df: DataFrame, key: str, spec: ToleranceSpec) -> DataFrame:
    """Return pairs of distinct rows that match with either as the base, once in each direction."""
    pairs = tolerance_join(df, df, replace(spec, either_way=True))
    return pairs.where(col(f"base.{key}") != col(f"other.{key}"))
