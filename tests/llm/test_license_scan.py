"""Test license template automata against regular expressions and hand-labeled notices."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.license_scan import Automaton, scan_licenses
from forecourt.llm.license_templates import TEMPLATES, Template
from forecourt.llm.queries import license_findings
from tests.llm import license_texts
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

PATTERNS = {
    "a [b [c]] a": "a(bc?)?a",
    "b <x:3> c [<y:1> a]": "b.{1,3}c(.a)?",
    "[a] c c": "a?cc",
}
PATTERNS |= {"{a|b c} d [a|{b|c} d]": "(a|bc)d(a|[bc]d)?"}


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abcd", max_size=20), min_size=1, max_size=4))
def test_automaton_matches_regex_reference(texts):
    automaton = Automaton.compile(
        [Template("", template_text) for template_text in PATTERNS]
    )
    findings = automaton.findings(
        pa.array([" ".join(text) for text in texts])
    ).to_pylist()
    for text, finding in zip(texts, findings, strict=True):
        expected = {
            (start, template_index): end - start
            for start in range(len(text))
            for template_index, pattern in enumerate(PATTERNS.values())
            for end in range(start, len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        }
        matches = finding["matches"]
        assert {
            (m["first_word"], m["template"]): m["n_words"] for m in matches
        } == expected


@pytest.mark.parametrize(
    "wording", ["", "[a]", "a [b", "a ] b", "<x:2> a", "a <x> b", "a|b", "a {b]"]
)
def test_rejects_invalid_template_syntax(wording):
    with pytest.raises(ValueError):
        Automaton.compile([Template("bad", wording)])


def test_requires_mandatory_text_and_handles_edge_case_rows(spark):
    cases = [
        (
            "Licensed under the APACHE License,\nVersion 2.0 (the License)",
            ["apache-2.0"],
        ),
        ("under the terms of the Apache Software License 2.0", ["apache-2.0"]),
        ("Licensed under the Apache License, Version 1.1", []),
        ("Copyright 2020 Made Up Ltd. All rights reserved.", ["reserved"]),
        (
            "This is not free and unencumbered software released into the public domain",
            [],
        ),
        (prose(1, 300_000) + " Released under the MIT License.", ["mit"]),
        ("Released under the", []),
        ("MIT License", []),
        ("", []),
        (None, []),
    ]
    records = [(n, text) for n, (text, _) in enumerate(cases)] + [
        (None, cases[0][0])
    ] * 2
    actual = (
        scan_licenses(with_conflicting_columns(table(spark, records)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == [
        labels for _, labels in [cases[0]] * 2 + cases
    ]
    assert preserves_conflicting_columns(actual)


@pytest.mark.parametrize(
    ("name", "label"),
    [
        ("MIT", "mit"),
        ("ISC", "isc"),
        ("UNLICENSE", "unlicense"),
        ("BSD_0", "0bsd"),
        ("BSD_2", "bsd-2-clause"),
        ("BSD_3", "bsd-3-clause"),
        ("BSD_3_AUTHOR", "bsd-3-clause"),
        ("BSD_4", "bsd-4-clause"),
    ],
)
def test_matches_only_complete_unmodified_license_text(name, label):
    text = getattr(license_texts, name)
    terms, _, disclaimer = text.rpartition("\n\n")
    # These modifications are synthetic test data.
    modified_texts = [
        f"{terms} The Software shall be used for Good, not Evil. {disclaimer}",
        f"{terms} No commercial use. {disclaimer}",
        text.replace("IN NO EVENT", "IN ANY EVENT"),
        text.rsplit(maxsplit=3)[0],
    ]
    findings = (
        Automaton.compile(TEMPLATES)
        .findings(pa.array([text, *modified_texts]))
        .to_pylist()
    )
    original_matches, *modified_matches = [
        [(m["label"], m["n_words"]) for m in finding["matches"]] for finding in findings
    ]
    assert original_matches == [(label, findings[0]["n_words"])]
    assert modified_matches == [[]] * len(modified_texts)


# The two restrictions added to the MIT license are synthetic test data.
LICENSE_NOTICES = {
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "cc-by-nc-sa",
    "Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
    "Creative Commons Attribution 4.0 International License": "cc-by",
    "Creative Commons Attribution-NoDerivatives 4.0 International": "cc-by-nd",
    "under CC BY-NC-ND 4.0": "cc-by-nc-nd",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "revenue attribution 2.0 explained": "",
    "// SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0 mit",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "SPDX-License-Identifier: MIT-0": "",
    "under the GNU General Public License, but not version 3": "",
    license_texts.MIT.replace(
        '"Software"),', '"Software") for non-commercial use only,'
    ): "",
    license_texts.MIT.replace(
        "HOLDERS BE", "HOLDERS, except to paying customers, BE"
    ): "",
}


def test_labels_only_recognized_license_notices():
    findings = (
        Automaton.compile(TEMPLATES)
        .findings(pa.array(list(LICENSE_NOTICES)))
        .to_pylist()
    )
    labels = [
        " ".join(sorted({match["label"] for match in finding["matches"]}))
        for finding in findings
    ]
    assert labels == list(LICENSE_NOTICES.values())


def test_counts_every_base_phrase_occurrence(spark, tmp_path):
    text = "CC_BY é cc-by; écc by. Under the GNU General Public License, version 3"
    findings_df = license_findings(
        spark, write_corpus(tmp_path, documents=[(1, text), (2, None)])
    )
    assert rows(findings_df) == [
        (1, 15, 3, 0, 10, "cc-by,gpl", "cc-by,gpl,gpl-3.0", 0.8),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
