"""Test substring deduplication against a brute-force implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.substring_dedup import (
    _find_hot_buckets,
    _WindowPartitioner,
    remove_repeated_windows,
)
from forecourt.llm.words import Words
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)


def brute_force_dedup(records, window_size):
    def get_windows(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(records):
        words = text.split()
        first_doc_ids = [
            first_doc_by_window.setdefault(window, doc_id)
            for window in get_windows(words)
        ]
        starts = [
            i for i, first_doc_id in enumerate(first_doc_ids) if first_doc_id < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        results.append(
            (doc_id, len(removed), [w for i, w in enumerate(words) if i not in removed])
        )
    return sorted(results)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_brute_force_with_skewed_data_and_low_memory(spark, setting, window):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(window)
    passages = [prose(seed, rng.randrange(5, 40), 900) for seed in range(150)]
    passages += [passages[0]] * 40 + [prose(seed, 30, 2) for seed in range(20)]
    records = [(n - 50, "\n".join(rng.choices(passages, k=n % 4))) for n in range(150)]
    rng.shuffle(records)
    result_rows = remove_repeated_windows(
        table(spark, records), window, held_strings=3
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_removed, row.kept_text.split()) for row in result_rows
    )
    assert actual == brute_force_dedup(records, window)


def test_handles_edge_cases(spark):
    long_text = prose(1, 300_000)
    cases = [
        (None, "a b c", "a b c"),
        (1, "a b c x a b c", "a b c x a b c"),
        (2, "one\n\ta\x0bb  c\r\ntwo\n", "one\n\ttwo\n"),
        (2, "one\n\ta\x0bb  c\r\ntwo\n", "one\n\ttwo\n"),
        (2, "same id but other words", "same id but other words"),
        (3, "A b c a\xa0b c", "A b c a\xa0b c"),
        (4, None, ""),
        (5, "", ""),
        (6, long_text, long_text),
        (7, f"é {long_text} end", "é end"),
    ]
    documents = with_conflicting_columns(table(spark, [case[:2] for case in cases]))
    actual = (
        remove_repeated_windows(documents, window=3).orderBy("doc_id", "text").collect()
    )
    assert [(row.doc_id, row.text, row.kept_text) for row in actual] == cases
    assert (actual[2].n_words, actual[2].n_removed, actual[2].removed_spans) == (
        5,
        3,
        [(1, 3)],
    )
    assert preserves_conflicting_columns(actual)


def test_hot_bucket_handling_reduces_skew_from_common_phrase(spark):
    phrase = "one common phrase of six words"
    texts = [f"{prose(n, 12)} {phrase} {prose(n + 3_000, 12)}" for n in range(3_000)]
    partitioner = _WindowPartitioner(13, 200)
    words = Words.of(pa.array(texts))
    hot_buckets = _find_hot_buckets(table(spark, enumerate(texts)), partitioner)
    before, after = (
        np.bincount(partitioner.buckets(words, bits)) for bits in (None, hot_buckets)
    )
    assert before.max() > 10 * before.mean() and after.max() < 2 * after.mean()
