"""Test the Arrow fill-in-the-middle transform against a Python reference, including round trips."""

import re
from dataclasses import replace
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forecourt.llm.fill_in_middle import (
    UNIT_PATTERNS,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from forecourt.llm.queries import INFILLING, infilling_digests
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import read_records, rows


def digest(text):
    return sha256(text.encode()).hexdigest()


def compute_hash_draws(doc_id):
    return [
        int(digest(f"42:{doc_id}")[offset : offset + 8], 16)
        for offset in range(0, 32, 8)
    ]


def reference_fim_transform(text, draws, unit="words"):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 80:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


TEXTS = st.none() | st.text() | st.text("a \n\v<PS>\0ÿ\xa0😀")
DRAWS = st.tuples(*[st.integers(0, 2**32 - 1)] * 4)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(TEXTS, DRAWS), min_size=1), st.sampled_from(list(UNIT_PATTERNS))
)
def test_batch_transform_matches_reference(cases, unit):
    texts = pa.array(["before", *[text for text, _ in cases]], pa.string())[1:]
    draws = [pa.array(column) for column in zip(*[row_draws for _, row_draws in cases])]
    actual = replace(INFILLING, unit=unit).apply(texts, *draws).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_fim_transform(*case, unit) for case in cases
    ]


def test_query_matches_reference(spark, data_root):
    expected = []
    for record in read_records(data_root / "sf0.01", "documents"):
        *split_metadata, output = reference_fim_transform(
            record["text"], compute_hash_draws(record["doc_id"])
        )
        expected.append(
            (
                record["doc_id"],
                *split_metadata,
                digest(output),
                digest(record["text"] or ""),
            )
        )
    assert rows(infilling_digests(spark, str(data_root / "sf0.01"))) == sorted(expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        " é  😀\t",
        "has <M> inside",
        "< P > <S <M",
        prose(1, 300_000),
    ]
    records = [(n - 20, texts[n % len(texts)]) for n in range(48)]
    records += [records[4], (2**62, "a b c")]
    documents_df = with_conflicting_columns(
        table(spark, [*records, (None, "a b")])
    ).withColumn("form", lit(1))
    actual = (
        fill_in_middle(documents_df, INFILLING)
        .withColumn("back", restore_text())
        .collect()
    )

    expected = {
        doc_id: reference_fim_transform(text, compute_hash_draws(doc_id))
        for doc_id, text in records
    }
    expected[None] = (2, "plain", None, None, "a b")
    assert len(actual) == len(records) + 1 and preserves_conflicting_columns(actual)
    for row in actual:
        split_metadata = (row.n_units, row.form, row.prefix_chars, row.middle_chars)
        assert (*split_metadata, row.output) == expected[row.doc_id] and row.back == (
            row.text or ""
        )


def test_round_trip_with_splits_inside_partial_sentinels(spark):
    config = InfillingConfig(
        7, "code_points", 100, sentinels=("[pre]", "[mid]", "[suf]")
    )
    documents_df = table(spark, [(n, "[[mid[suf pre]]") for n in range(300)])
    restored_df = fill_in_middle(documents_df, config).select(
        "form", restore_text(config)
    )
    assert set(rows(restored_df)) == {
        ("psm", "[[mid[suf pre]]"),
        ("spm", "[[mid[suf pre]]"),
    }


@pytest.mark.parametrize(
    "options",
    [
        {"sentinels": ("<P>", "<P>", "<S>")},
        {"sentinels": ("|p|", "<M>", "<S>")},
        {"sentinels": ("", "<M>", "<S>")},
        {"unit": "pages"},
        {"percent": 101},
    ],
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        InfillingConfig(**options)
