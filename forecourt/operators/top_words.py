"""Exact top-k words for large groups, without shuffling their texts or full vocabularies.

Based on Cao and Wang, "Efficient top-k query calculation in distributed networks", PODC 2004:

1. Each task counts words locally and emits, per group, only its top words and a threshold
   (``floor``), the highest count it omitted.
2. A word's lower bound is the sum of its reported counts. Its upper bound adds the thresholds of
   the tasks that did not report it. Words that cannot reach the k-th lower bound are pruned.
3. The few remaining candidates are recounted exactly, without shuffling the texts.

A group whose thresholds are too high to prune unreported words falls back to a full count. The
approach suits large groups; with many small groups, the extra passes over the texts gain little.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    struct,
    to_json,
    when,
    zeroifnull,
)

from forecourt.functions.words import Tokenizer
from forecourt.operators.band_words import rank_words, word_counts
from forecourt.operators.joins import skew_safe_join
from forecourt.operators.ranking import top_rows
from forecourt.sources.workspace import stage

# By default, each task emits its top k * LOCAL_TOP_K_FACTOR words per group.
LOCAL_TOP_K_FACTOR = 8

# Above this many buffered counts, a task compacts its buffer and flushes it if still over half full.
MAX_BUFFERED_COUNTS = 1 << 20

# A group with more candidates than this falls back to a full count.
MAX_CANDIDATES = 256


def top_words(
    listings: DataFrame,
    keys: Sequence[str],
    tokenizer: Tokenizer,
    k: int = 3,
    local_top_k: int | None = None,
    max_buffered_counts: int = MAX_BUFFERED_COUNTS,
) -> DataFrame:
    """Return the k most frequent description words per group.

    Equivalent to applying ``rank_words`` to ``word_counts``. ``local_top_k`` and
    ``max_buffered_counts`` affect performance but never the result.
    """
    words = tokenizer(col("description"))
    texts = listings.select(*keys, "description", to_json(struct(*keys)).alias("group"))
    summaries = _summarise_partitions(
        texts.select("group", words),
        local_top_k or LOCAL_TOP_K_FACTOR * k,
        max_buffered_counts,
    )
    candidates = stage(contenders(summaries, k))
    candidate_counts = (
        texts.join(candidates.where(col("contenders").isNotNull()), "group")
        .withColumn("word", explode(words))
        .where(array_contains("contenders", col("word")))
        .groupBy(*keys, "word")
        .agg(count("*").alias("word_count"))
    )
    fallback_texts = texts.join(
        candidates.where(col("contenders").isNull()), "group", "left_semi"
    )
    return rank_words(
        candidate_counts.union(word_counts(fallback_texts, keys, tokenizer)), keys, k
    )


def contenders(summaries: DataFrame, k: int) -> DataFrame:
    """Return the top-k candidate words per ``group``, or null if the group needs a full count.

    ``summaries`` has each reported ``word`` with its ``count`` and its task's threshold
    (``floor``), plus one row with a null word for each threshold.
    """
    word = col("word")
    lower_bound = col("at_least")
    threshold_sum = col("floors")
    totals = stage(
        summaries.groupBy("group", word).agg(
            F.sum("count").alias("at_least"), F.sum("floor").alias("floors")
        )
    )
    # The null-word row, which sums all thresholds, ranks first, so the k-th word has rank k + 1.
    bounds = (
        top_rows(totals, ["group"], [word.isNotNull(), lower_bound.desc()], k + 1)
        .groupBy("group")
        .agg(
            F.max(when(word.isNull(), threshold_sum)).alias("unreported"),
            zeroifnull(F.max(when(col("rank") == k + 1, lower_bound))).alias("needed"),
        )
    )
    max_unreported = col("unreported")
    kth_lower_bound = col("needed")
    is_bounded = (max_unreported < kth_lower_bound) | (max_unreported == 0)
    is_candidate = lower_bound + max_unreported - threshold_sum >= kth_lower_bound
    candidates = skew_safe_join(totals, bounds, ["group"]).where(
        word.isNull() | (is_bounded & is_candidate)
    )
    is_complete = bool_and(is_bounded) & (count(word) <= MAX_CANDIDATES)
    return (
        top_rows(candidates, ["group"], [word.asc_nulls_first()], MAX_CANDIDATES + 2)
        .groupBy("group")
        .agg(when(is_complete, collect_list(word)).alias("contenders"))
    )


def _summarise_partitions(
    word_lists: DataFrame, local_top_k: int, max_buffered_counts: int
) -> DataFrame:
    """Build the summaries for ``contenders`` from (group, word list) rows, without a shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["group", "word"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def summarise_counts(counts: pa.Table) -> list[pa.RecordBatch]:
        counts = counts.sort_by([("group", "ascending"), ("count", "descending")])
        ends = pc.run_end_encode(counts["group"].combine_chunks()).run_ends.to_numpy()
        sizes = np.diff(ends, prepend=0)
        starts = ends - sizes
        thresholds = counts["count"].to_numpy().take(
            starts + local_top_k, mode="clip"
        ) * (sizes > local_top_k)
        counts = counts.append_column("floor", [np.repeat(thresholds, sizes)])
        top_counts = counts.filter(
            np.arange(len(counts)) - np.repeat(starts, sizes) < local_top_k
        )
        null_words = pa.nulls(len(starts), counts["word"].type)
        threshold_rows = counts.take(starts).set_column(1, "word", null_words)
        return [*top_counts.to_batches(), *threshold_rows.to_batches()]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for groups, word_arrays in (batch.columns for batch in batches):
            if len(words := pc.list_flatten(word_arrays)):
                groups = groups.take(pc.list_parent_indices(word_arrays))
                ones = pa.repeat(1, len(words))
                buffer.append(
                    merge_counts(
                        [pa.table({"group": groups, "word": words, "count": ones})]
                    )
                )
            if sum(map(len, buffer)) > max_buffered_counts:
                buffer = [merge_counts(buffer)]
                if 2 * len(buffer[0]) > max_buffered_counts:
                    yield from summarise_counts(buffer.pop())
        if buffer:
            yield from summarise_counts(merge_counts(buffer))

    return word_lists.mapInArrow(
        count_words, "group string, word string, count long, floor long"
    )
