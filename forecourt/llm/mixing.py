"""Mix sources to target weights by allocating a token budget down a tree. Uses only Spark SQL
expressions, joins and windows.

Typical tree levels are domain, language and source. A node's capacity is its documents' token count
times the maximum number of epochs. Each node splits its budget among its children by weight, and a
child's shortfall is redistributed to its siblings. A shortfall therefore propagates to an
ancestor's siblings only once the whole subtree is exhausted.

Each leaf orders its documents by epoch, with a separate seeded order for each epoch, and selects
the shortest prefix of that sequence that meets its budget.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.reuse import evaluate_once
from forecourt.llm.columns import unused_column_name, join_lookup
from forecourt.operators.joins import skew_safe_join
from forecourt.operators.ordered import (
    TASK_ROWS,
    OrderedGroups,
    total_after,
    total_before,
)
from forecourt.sources.workspace import stage


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree.

    Attributes:
        value: the column or expression that identifies a document's node at this level.
        weights: each node's weight relative to its siblings. A key is either a value at this level
            or a tuple with the full path from the top level. Path keys take precedence.
        default: the weight of unlisted nodes, including the null node. Weight 0 excludes a node.
    """

    value: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        """Return the weight of the node at ``path``, scaled to a 30-bit integer."""
        _, exponent = math.frexp(max([self.default, *self.weights.values()]))

        def scale_weight(weight: float) -> Column:
            return lit(math.ceil(math.ldexp(weight, 30 - exponent))).cast("long")

        path_cases, value_cases = [], []
        for key, weight in self.weights.items():
            if isinstance(key, tuple):
                path_cases.append(when(path == lit(list(key)), scale_weight(weight)))
            else:
                value_cases.append(
                    when(element_at(path, -1) == key, scale_weight(weight))
                )
        return coalesce(*path_cases, *value_cases, scale_weight(self.default))


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for sampling a data mixture.

    Attributes:
        levels: the tree levels, from the top down.
        total_tokens: the token budget. If None, it is ``corpus_share`` of the corpus token count.
        max_epochs: the maximum number of times a document may be selected.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def leaf(self) -> Column:
        """Return the path to a document's leaf as an array of strings."""
        values = (level.value for level in self.levels)
        return array(
            [(col(v) if isinstance(v, str) else v).cast("string") for v in values]
        )


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a token count that needs no tokenizer."""
    return regexp_count(text, lit(r"\S+"))


def sample_mixture(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return the sampled documents with all their columns, one row per selected 0-based ``epoch``.

    ``token_count`` is a document's size and defaults to its word count. A leaf overshoots its
    budget by less than the size of its last document. If the total budget exceeds the tree's
    capacity, everything available is selected. Documents whose size is null or 0 are never
    selected. A null level value is treated as a regular node. Rows in a leaf that share an id,
    including a null id, all count towards the budget and are selected together. An existing
    ``epoch`` column is replaced, and empty input returns no rows.
    """
    token_count = (word_count() if token_count is None else token_count).cast("long")
    doc_sizes = documents.select(
        "doc_id",
        config.leaf().alias("path"),
        evaluate_once(token_count).alias("tokens"),
    )
    doc_sizes = stage(doc_sizes.where(col("tokens") > 0))
    leaves = stage(
        doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), count("*").alias("rows")
        )
    )
    leaf_plans = stage(
        leaves.join(allocate_leaf_budgets(leaves, config), "path").select(
            "path",
            expr("budget div supply").cast("int").alias("full_epochs"),
            (col("budget") % col("supply")).alias("remainder"),
            ceil(sqrt("rows")).alias("slices"),
        )
    )
    quota_col = unused_column_name(documents)
    quotas = leaf_plans.join(
        _find_cutoff_keys(doc_sizes, leaf_plans, config.seed), "path", "left"
    ).select(
        col("path").alias("key"), struct("full_epochs", "last_place").alias(quota_col)
    )

    full_epochs = col(quota_col)["full_epochs"]
    in_partial_epoch = (
        _epoch_sort_key(config.seed, full_epochs) <= col(quota_col)["last_place"]
    )
    last_epoch = when(in_partial_epoch, full_epochs).otherwise(full_epochs - 1)
    epochs = when((last_epoch >= 0) & (token_count > 0), sequence(lit(0), last_epoch))
    with_quotas = join_lookup(documents, config.leaf(), quotas)
    return with_quotas.withColumn("epoch", explode(epochs)).drop(quota_col)


def with_epochs(sampled_df: DataFrame) -> DataFrame:
    """Restore a sample's dropped ``epoch`` column by numbering each row's duplicates from 0."""
    epoch = explode(sequence(lit(0), (col("count") - 1).cast("int")))
    row_counts = sampled_df.select(struct("*").alias("row")).groupBy("row").count()
    return row_counts.select("row.*", epoch.alias("epoch"))


def training_order(config: MixtureConfig) -> list[Column]:
    """Return sort keys that order rows by epoch, with a separate seeded order for each epoch.

    The sampling key is rehashed because a partially sampled leaf keeps only documents with low
    hashes. Sorting by the original key would end each epoch with the fully selected leaves.
    """
    return [col("epoch"), xxhash64(_epoch_sort_key(config.seed, col("epoch")))]


def allocate_leaf_budgets(
    leaves: DataFrame, config: MixtureConfig, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Allocate an integer ``budget`` to each leaf, given its ``path`` and token ``supply``.

    The budgets sum to the total budget, capped at the tree's capacity. Leaves with a zero weight on
    their path are omitted. A node with more than about ``task_rows`` children is split across tasks.
    """
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            config.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    levels = list(enumerate(config.levels, start=1))
    for depth, level in levels:
        leaves = leaves.where(level.weight_of(F.slice("path", 1, depth)) > 0)

    budgets = None
    for depth, level in levels:
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumn("parent", F.slice("path", 1, depth - 1))
            .withColumn("weight", level.weight_of(col("path")))
        )
        if budgets is None:
            nodes = nodes.withColumn("shared", lit(total_budget).cast("long"))
        else:
            nodes = skew_safe_join(nodes, budgets.toDF("parent", "shared"), ["parent"])
        budgets = _allocate_sibling_budgets(nodes, task_rows)
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame, task_rows: int) -> DataFrame:
    """Allocate by water-filling: each node gets ``min(capacity, weight * rate)``, at the rate that
    exhausts the parent's budget. Nodes saturate in order of their capacity-to-weight ratio.
    """
    capacity = col("capacity")
    weight = col("weight")
    parent_budget = col("shared")
    is_saturated = col("dry_at") <= (parent_budget - col("used")) / (
        weight + col("later_weight")
    )
    unsaturated_weight = when(is_saturated, 0).otherwise(weight)
    nodes = nodes.withColumn("dry_at", capacity / weight)
    siblings = (
        OrderedGroups.of(nodes, ["parent"], ["dry_at", "path"], task_rows)
        .scan(used=total_before(capacity), later_weight=total_after(weight))
        .scan(
            drained=total_before(when(is_saturated, capacity).otherwise(0)),
            open_before=total_before(unsaturated_weight),
            open_after=total_after(unsaturated_weight),
        )
    )

    def cumulative_budget(cumulative_weight: Column) -> Column:
        fraction = cumulative_weight / (col("open_before") + weight + col("open_after"))
        return F.round((parent_budget - col("drained")) * fraction).cast("long")

    # Rounding the running total, rather than each share, keeps the sum exact.
    node_share = cumulative_budget(col("open_before") + weight) - cumulative_budget(
        col("open_before")
    )
    budget = least(capacity, when(~is_saturated, node_share))
    return siblings.rows.select("path", budget.alias("budget"))


def _epoch_sort_key(seed: int, epoch: Column) -> Column:
    """Return a document's sort key within an epoch: a seeded hash, with ties broken by id."""
    doc_hash = xxhash64(lit(seed), epoch, "doc_id")
    return struct(doc_hash.alias("lot"), col("doc_id").alias("doc_id"))


def _find_cutoff_keys(
    doc_sizes: DataFrame, leaf_plans: DataFrame, seed: int
) -> DataFrame:
    """Find ``last_place``, the sort key of the last document in each leaf's partial epoch.

    To avoid sorting a whole leaf, its n rows are split into about sqrt(n) buckets by sort key range.
    The bucket totals show where the budget is reached, and only that bucket's rows are sorted.
    """
    bucketed_df = (
        doc_sizes.join(leaf_plans.where(col("remainder") > 0), "path")
        .withColumn("place", _epoch_sort_key(seed, col("full_epochs")))
        .withColumn("slice", floor(col("place.lot") / 2.0**64 * col("slices")))
    )
    cutoff_buckets = _find_budget_cutoff(bucketed_df, "slice")
    candidates = skew_safe_join(
        bucketed_df.drop("remainder"), cutoff_buckets, ["path", "slice"]
    )
    return _find_budget_cutoff(candidates, "place").select(
        "path", col("place").alias("last_place")
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's running token total reaches ``remainder``.

    The returned ``remainder`` is the budget left before that value's tokens are counted.
    """
    totals = df.groupBy("path", "remainder", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    totals = totals.withColumn("remainder", col("remainder") - preceding_tokens)
    return totals.where(col("remainder").between(1, col("tokens"))).drop("tokens")
