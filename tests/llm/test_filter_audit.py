"""Test the byte transducer against string methods and the filter audit against brute force."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from forecourt.llm.filter_audit import audit_filters, compute_document_metrics
from forecourt.llm.queries import filter_interactions, quality_filters
from forecourt.llm.text_counts import Spans, Transducer, insert_spans
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import read_records, rows

TRANSDUCER = Transducer.counting()


def compute_text_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n_uppercase, n_symbols = (
        len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]")
    )
    return len(words), len(set(words)), len(text), n_uppercase, n_symbols


def audit_filter_permutations(documents, labels):
    """Compute the expected audit of (id, text, source) rows by applying filters in every order."""
    min_id_by_text = {}
    for doc_id, text, _ in sorted(
        (row for row in documents if row[0] is not None), key=str
    ):
        min_id_by_text[text or ""] = min(doc_id, min_id_by_text.get(text or "", doc_id))
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    docs_by_source = {}
    for doc_id, text, source in documents:
        n_words, n_distinct, n_code_points, n_uppercase, n_symbols = compute_text_stats(
            text
        )
        is_duplicate = doc_id is not None and min_id_by_text[text or ""] < doc_id
        violations = [
            n_words < 50,
            100 * n_distinct < 65 * n_words,
            100 * n_uppercase > 5 * n_code_points,
        ]
        failed_filters = {
            name
            for name, fails in zip("ABCDE", [*violations, n_symbols, is_duplicate])
            if fails
        }
        docs_by_source.setdefault(source or "", []).append((doc_id, failed_filters))

    steps, shapley = [], Counter()
    for source_key, source_docs in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining = source_docs
            for step, name in enumerate(order, 1):
                removed = [
                    doc_id
                    for doc_id, failed_filters in remaining
                    if name in failed_filters
                ]
                remaining = [doc for doc in remaining if name not in doc[1]]
                n_redundant = sum(
                    name in failed_filters for _, failed_filters in source_docs
                ) - len(removed)
                n_exclusive = sum(
                    failed_filters == {name} for _, failed_filters in source_docs
                )
                removed_per_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                shapley[source_key, name] += len(removed)
                step_key = (source_key, "".join(order), step)
                steps.append(
                    (
                        *step_key,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_exclusive,
                        *removed_per_label,
                        name,
                    )
                )
    return sorted((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in steps)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text() | st.text("aA# \n\0é\xa0€😀"), min_size=1))
def test_transducer_counts_match_reference(texts):
    actual = TRANSDUCER.count(pa.array(["before", *texts], pa.string())[1:]).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        compute_text_stats(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.binary() | st.lists(st.sampled_from(b" a\x80\xbf\xc3\xe2\xf0")).map(bytes))
def test_vectorized_run_matches_sequential_scan_including_invalid_utf8(data):
    state, expected = 0, []
    for byte in data:
        expected.append(TRANSDUCER.events[state * 256 + byte])
        state = int(TRANSDUCER.next_state[state * 256 + byte])
    assert TRANSDUCER.run(np.frombuffer(data, np.uint8)).tolist() == expected


def test_hash_collisions_do_not_merge_distinct_words():
    prefix = b"x" * 24
    groups = [
        [b"a", b"a\0", b"b", b"a", prefix + b"1", prefix + b"2", prefix + b"1", prefix],
        [],
        [b"a"],
    ]
    words = [word for group in groups for word in group]
    lengths = np.array([len(word) for word in words])
    spans = Spans.of(
        np.frombuffer(b"".join(words), np.uint8), lengths.cumsum() - lengths, lengths
    )
    inserted_mask = insert_spans(
        spans, np.full(len(words), 23, np.uint64), np.array([8, 0, 1])
    )
    inserted_words = [
        word for word, was_inserted in zip(words, inserted_mask) if was_inserted
    ]
    assert sorted(inserted_words) == sorted([*set(groups[0]), b"a"])


def test_query_matches_brute_force_over_filter_permutations(spark, data_root):
    data_dir = data_root / "sf0.01"
    documents = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_records(data_dir, "documents")
    ]
    labels = [tuple(record.values()) for record in read_records(data_dir, "labels")]
    assert rows(filter_interactions(spark, str(data_dir))) == audit_filter_permutations(
        documents, labels
    )


def test_handles_edge_case_rows_and_filter_boundaries(spark):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{n % n_distinct}" for n in range(n_words))

    long_text = prose(1, 400_000, 10**9)
    texts = [
        make_text(49, 49),
        make_text(50, 50),
        make_text(64, 100),
        make_text(65, 100),
        "A" + "é" * 19,
    ]
    texts += [
        "A" + "é" * 18,
        f"{make_text(60, 60)} |",
        None,
        "",
        " ",
        long_text,
        f"{long_text} #",
    ]
    documents = [
        (n, text, [None, "", "web"][n % 3]) for n, text in enumerate(texts * 2)
    ]
    documents += [
        documents[1],
        documents[13],
        (None, texts[1], "web"),
        (None, "alone", "none"),
    ]
    labels = [
        (0, 1, 0),
        (0, 1, 1),
        (13, 1, None),
        (7, None, 1),
        (None, 1, 1),
        (99, 1, 1),
    ]

    documents_df = with_conflicting_columns(
        table(spark, documents, "doc_id bigint, text string, source string")
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(["part", "digest", "n_words"], lit(0))
    )
    labels_df = with_conflicting_columns(table(spark, labels, "labels"))
    audit_df = audit_filters(
        compute_document_metrics(documents_df), quality_filters(), labels_df
    )
    assert rows(audit_df) == audit_filter_permutations(documents, labels)
    assert [dtype for _, dtype in audit_df.dtypes[:10]] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]


def test_custom_filters_symbols_and_grouping_column_without_labels(spark):
    documents_df = table(
        spark, [(1, "a@b", "en"), (2, "a b @", "en"), (3, "a b #", "en")]
    )
    metrics_df = compute_document_metrics(documents_df, part="lang", symbols="@")
    filters = {"s": col("n_words") < 2, "m": col("n_symbols") > 0}
    audit_df = audit_filters(metrics_df, filters, table(spark, [], "labels"))
    assert rows(
        audit_df["filter_order", "step", "kept", "removed", "good_lost", "shapley"]
    ) == [
        ("ms", 1, 1, 2, 0, 3),
        ("ms", 2, 1, 0, 0, 1),
        ("sm", 1, 2, 1, 0, 1),
        ("sm", 2, 1, 1, 0, 3),
    ]
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(metrics_df, {"short": filters["s"]}, table(spark, [], "labels"))
