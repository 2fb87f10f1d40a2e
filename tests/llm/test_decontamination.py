"""Test containment search against a brute-force comparison of documents and benchmark items."""

import random

import pytest

from forecourt.llm.decontamination import find_contained_items, decontaminate
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows


def shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_matches_brute_force_on_edited_items(spark, broadcast_rows):
    rng = random.Random(1)
    items = [(n, prose(n, rng.choice([5, 9, 14, 20, 37, 60, 150]))) for n in range(40)]
    documents = []
    for n in range(400):
        words = items[0 if n % 3 == 0 else rng.randrange(40)][1].split()[
            rng.randrange(4) :
        ]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "edited"
        documents.append(
            (n, f"{prose(n + 99, n)} {' '.join(words)} {prose(n + 999, 50)}")
        )

    scored_pairs = [
        (doc_id, item_id, len(doc_shingles & shingles(item)) / len(shingles(item)))
        for doc_id, doc_shingles in (
            (doc_id, shingles(text)) for doc_id, text in documents
        )
        for item_id, item in items
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= 0.8]
    matches_df = find_contained_items(
        table(spark, documents),
        table(spark, items, "benchmark"),
        broadcast_rows=broadcast_rows,
    )
    assert rows(matches_df) == expected
    assert 0.8 in [pair[2] for pair in expected] and any(
        0.7 < pair[2] < 0.8 for pair in scored_pairs
    )


def test_handles_edge_case_rows(spark):
    question = "Où est la gare, s'il vous plaît?"
    items = [(1, question), (1, question), (None, "two words"), (3, None), (4, "?!")]
    items = with_conflicting_columns(table(spark, items, "benchmark"))
    long_text = f"{prose(1, 300_000)}\n{question.upper()}"
    contaminated = [
        (1, long_text),
        (None, question),
        (2, "Two, words"),
        (6, "more than two words"),
    ] * 2
    clean = [
        (None, "x"),
        (1, "same id"),
        (3, None),
        (4, ""),
        (4, ""),
        (5, "two more words"),
    ]
    documents_df = with_conflicting_columns(table(spark, contaminated + clean))
    matches = rows(find_contained_items(documents_df, items))
    assert matches == [(None, 1, 1.0), (1, 1, 1.0), (2, None, 1.0), (6, None, 1.0)]
    clean_df = decontaminate(documents_df, items)
    assert rows(clean_df["doc_id", "text"]) == clean
    assert clean_df.columns == documents_df.columns and preserves_conflicting_columns(
        clean_df.collect()
    )


def test_finds_short_and_unsegmented_items_in_long_documents(spark):
    documents = [(n, prose(n, 3 + 20 * n, 300)) for n in range(60)]
    items = [
        (n, " ".join(documents[n][1].split()[-1 - n % 5 :])) for n in range(0, 60, 3)
    ]
    padded = [(doc_id, f" {text} ") for doc_id, text in documents]
    expected = [
        (d, i, 1.0) for d, text in padded for i, item in items if f" {item} " in text
    ]
    items += [
        (100, "Who wrote Moby Dick?"),
        (101, "白鲸记的作者是谁？"),
        (102, "作者不是谁"),
    ]
    documents.append(
        (100, f"{prose(1, 9_000)} who wrote Moby-Dick 请问白鲸记的作者是谁呢 w")
    )
    matches_df = find_contained_items(
        table(spark, documents), table(spark, items, "benchmark")
    )
    assert rows(matches_df.where("doc_id < 100")) == expected
    assert rows(matches_df.where("item_id >= 100")) == [
        (100, 100, 1.0),
        (100, 101, 1.0),
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    documents_df = table(spark, [(1, prose(1, 30)), (2, None)])
    assert rows(decontaminate(documents_df, table(spark, [], "benchmark"))) == rows(
        documents_df
    )
