"""Measure overlap between document filters and what each removes under every filter order.

Texts are scanned once, and each document is reduced to the set of filters it fails. All metrics
derive from the document count per set, so no filter order is actually executed and no text is
shuffled. Map-side aggregation handles skewed sources.
"""

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sha2,
    split,
    substr,
    unhex,
    when,
)

from forecourt.llm.columns import map_text_batches, join_lookup, with_struct_fields
from forecourt.llm.text_counts import COUNTS_TYPE, SYMBOLS, Transducer
from forecourt.sources.workspace import stage

# Seven filters have 5,040 permutations, which produce 35,280 rows per corpus part.
MAX_FILTERS = 7

# Small enough for one chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def compute_document_metrics(
    documents: DataFrame, part: Column | str = "source", symbols: str = SYMBOLS
) -> DataFrame:
    """Return ``doc_id``, ``part`` and the metrics used by filters for each input row.

    The metrics are ``n_words`` and ``n_distinct_words`` (split on ASCII whitespace,
    case-sensitive), ``n_code_points``, ``n_capitals`` (A-Z), ``n_symbols`` and ``is_copy``, which
    is true if any row with a smaller id has the same text, compared by SHA-256.

    Null texts and parts are treated as empty, and texts are never truncated. Rows that share the
    smallest id for their text are not flagged as duplicates. A row with a null id is neither a
    duplicate nor an original. Other columns are ignored, and empty input returns no rows.
    """
    text = coalesce("text", lit(""))
    counts = map_text_batches(
        Transducer.counting(symbols).count, "text", COUNTS_TYPE, CHUNK_BYTES
    )
    df = documents.select("doc_id", "text", part).toDF("doc_id", "text", "part")
    df = df.withColumns(
        {
            "part": coalesce(col("part").cast("string"), lit("")),
            "digest": unhex(sha2(text, 256)),
        }
    )
    doc_metrics = stage(with_struct_fields(df, counts).drop("text"))
    originals = (
        doc_metrics.groupBy(col("digest").alias("key"))
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    is_duplicate = coalesce(col("original") < col("doc_id"), lit(False))
    joined = join_lookup(doc_metrics, col("digest"), originals)
    return joined.withColumn("is_copy", is_duplicate).drop("digest", "original")


def audit_filters(
    doc_metrics: DataFrame, filters: Mapping[str, Column], labels: DataFrame
) -> DataFrame:
    """Return the following document counts per ``part``, ``filter_order`` and ``step``.

    * ``kept``: remaining after the step. ``removed``: removed by the step.
    * ``redundant``: failing the step's ``filter``, but removed by an earlier step.
    * ``unique_fails``: failing only that filter.
    * ``good_lost`` and ``toxic_lost``: removed by the step and labelled good or toxic.
    * ``shapley``: removed by that filter, summed over all orders. Divide by the number of orders
      to get the filter's Shapley value.

    ``filters`` maps single-letter names to failure predicates on ``doc_metrics``; a null result
    passes. A document is good or toxic if any of its ``labels`` has ``quality`` or ``toxic`` equal
    to 1, respectively. Duplicate rows are counted separately, and empty input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS or not all(map(_is_letter, filters)):
        raise ValueError(f"give 1 to {MAX_FILTERS} filters, each named by one letter")
    failed_mask = col("failed")
    filter_bit = col("own")
    prefix_mask = col("earlier")
    fails_current = failed_mask.bitwiseAND(filter_bit) != 0
    fails_earlier = failed_mask.bitwiseAND(prefix_mask) != 0
    is_removed = fails_current & ~fails_earlier

    def sum_if(condition: Column, weight: Column = col("documents")) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    # Among the filters a document fails, each runs first in the same number of orders.
    contribution = F.expr(
        f"documents * ({factorial(len(filters))} div bit_count(failed))"
    )
    aggregations = {
        "kept": sum_if(~fails_current & ~fails_earlier),
        "removed": sum_if(is_removed),
        "redundant": sum_if(fails_current & fails_earlier),
        "unique_fails": sum_if(failed_mask == filter_bit),
        "good_lost": sum_if(is_removed, col("good")),
        "toxic_lost": sum_if(is_removed, col("toxic")),
        "shapley": sum_if(fails_current, contribution),
    }
    orders = _group_orders_by_prefix(list(filters))
    mask_pairs = lit([list(mask_pair) for mask_pair in orders])
    matching_orders = split(
        get(lit([" ".join(group) for group in orders.values()]), "pos"), " "
    )
    step = bit_count(get(mask_pairs, "pos")[0]) + 1
    return (
        _count_failure_patterns(doc_metrics, filters, labels)
        .select("*", posexplode(mask_pairs))
        .withColumns({"earlier": col("col")[0], "own": col("col")[1]})
        .groupBy("part", "pos")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .select(
            "part",
            explode(matching_orders).alias("filter_order"),
            step.alias("step"),
            *aggregations,
        )
        .withColumn("filter", substr("filter_order", "step", lit(1)))
    )


def _count_failure_patterns(
    doc_metrics: DataFrame, filters: Mapping[str, Column], labels: DataFrame
) -> DataFrame:
    """Count total, good and toxic documents per ``part`` and bitmask of ``failed`` filters."""
    failed_mask = sum(
        when(predicate, 1 << bit).otherwise(0)
        for bit, predicate in enumerate(filters.values())
    )
    doc_labels = labels.groupBy(col("doc_id").alias("key")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    filter_results = doc_metrics.select("doc_id", "part", failed_mask.alias("failed"))
    return (
        join_lookup(filter_results, col("doc_id"), doc_labels)
        .groupBy("part", "failed")
        .agg(
            count("*").alias("documents"),
            count_if("good").alias("good"),
            count_if("toxic").alias("toxic"),
        )
    )


def _group_orders_by_prefix(names: list[str]) -> dict[tuple[int, int], list[str]]:
    """Group filter orders by (bitmask of preceding filters, current filter's bit) at each step.

    A step's metrics depend on which filters precede it, but not on their order.
    """
    orders = {}
    for order in permutations(names):
        prefix_mask = 0
        for filter_bit in (1 << names.index(name) for name in order):
            orders.setdefault((prefix_mask, filter_bit), []).append("".join(order))
            prefix_mask |= filter_bit
    return orders


def _is_letter(name: str) -> bool:
    return len(name) == 1 and name.isalpha()
