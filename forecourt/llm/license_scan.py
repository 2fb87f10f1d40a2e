"""Licence notice detection using templates compiled into a single word-level automaton.

The automaton has one state per template word (Glushkov's construction). An optional region adds
transitions that skip it. A replaceable region becomes an alternation or, for a name, a chain of
wildcard states that match any non-restricting word. An accepting path must include every mandatory
word, so a notice with a changed or inserted word, such as "not", does not match.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from forecourt.llm.arrays import (
    as_lists,
    as_structs,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from forecourt.llm.columns import map_text_batches, with_struct_fields
from forecourt.llm.license_templates import RESTRICTING_WORDS, TEMPLATES, Template
from forecourt.llm.words import ALPHANUMERIC_TRANSLATION, Words

TEMPLATE_TOKEN = re.compile(
    r"(?P<open>[\[{])|(?P<other>\|)|(?P<close>[\]}])"
    r"|<[^<>:]*:(?P<most>[1-9]\d*)>|(?P<text>[^\[\]{}|<>]+)|."
)

CLOSING_BRACKETS = {"[": "]", "{": "}"}

# Sentinel symbols for wildcard states and out-of-vocabulary words.
ANY_WORD, OTHER_WORD = -1, -2

RESULT_TYPE = (
    "struct<n_words: long, "
    "matches: array<struct<template: long, label: string, first_word: long, n_words: long>>>"
)


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``matches`` and their sorted distinct ``labels``.

    Each match has a ``template`` index, ``label``, zero-based ``first_word`` and ``n_words``. Only
    the longest match per template and start position is returned, and matches may overlap. Words
    are runs of ASCII letters, digits and non-ASCII characters; ASCII letters are case-insensitive.
    Null or empty text has no words and no matches. Rows are scanned independently, so duplicates
    are preserved. Existing output columns are replaced. Empty input returns no rows.
    """
    automaton = Automaton.compile(templates)
    scanned_df = with_struct_fields(
        documents, map_text_batches(automaton.findings, "text", RESULT_TYPE)
    )
    return scanned_df.withColumn("labels", sort_array(array_distinct("matches.label")))


@dataclass(frozen=True)
class Automaton:
    """A nondeterministic finite automaton (NFA) that matches all templates.

    Attributes:
        labels: the label of each template.
        words: the template vocabulary, with restricting words first. A word's index is its symbol.
        symbols: the input symbol that transitions into each state.
        accepts: the index of the template accepted at each state, or -1.
        successors, successor_bounds: flattened successor states and their per-state offsets.
        entries, entry_bounds: flattened start states and their per-symbol offsets.
        vetoes: negative lookaheads, each a (template, next symbol) pair encoded as one integer.
    """

    labels: pa.Array
    words: pa.Array
    symbols: np.ndarray
    accepts: np.ndarray
    successors: np.ndarray
    successor_bounds: np.ndarray
    entries: np.ndarray
    entry_bounds: np.ndarray
    vetoes: np.ndarray

    @classmethod
    def compile(cls, templates: Sequence[Template]) -> "Automaton":
        """Compile the templates into one automaton.

        Raises ``ValueError`` for invalid markup, or a template that need not start with a word.
        """
        vocabulary = {
            word.encode(): symbol for symbol, word in enumerate(RESTRICTING_WORDS)
        }
        symbols, successors, entries, accepts, vetoes = [], [], [], {}, []

        def encode_words(text: str) -> list[int]:
            words = text.encode().translate(ALPHANUMERIC_TRANSLATION).split()
            return [vocabulary.setdefault(word, len(vocabulary)) for word in words]

        def add_state(symbol: int, predecessors: list[int | None]) -> list[int]:
            for predecessor in predecessors:
                (entries if predecessor is None else successors[predecessor]).append(
                    len(symbols)
                )
            symbols.append(symbol)
            successors.append([])
            return [len(symbols) - 1]

        for template_id, template in enumerate(templates):
            # Predecessor states for the next word; None marks the start of a match.
            frontier = [None]
            # Stack of open regions: (closing bracket, preceding states, exit states so far).
            regions = []
            for token in TEMPLATE_TOKEN.finditer(template.wording):
                if token["open"]:
                    regions.append(
                        (
                            CLOSING_BRACKETS[token[0]],
                            frontier,
                            [*frontier] if token[0] == "[" else [],
                        )
                    )
                elif token["other"] and regions:
                    regions[-1][2].extend(frontier)
                    frontier = regions[-1][1]
                elif regions and token["close"] == regions[-1][0]:
                    frontier = [*{*frontier, *regions.pop()[2]}]
                elif token["most"] and None not in frontier:
                    chain = [
                        frontier := add_state(ANY_WORD, frontier)
                        for _ in range(int(token["most"]))
                    ]
                    frontier = [state for (state,) in chain]
                elif token["text"]:
                    for symbol in encode_words(token["text"]):
                        frontier = add_state(symbol, frontier)
                else:
                    raise ValueError(f"misplaced {token[0]!r} in {template.wording!r}")
            if regions or None in frontier:
                raise ValueError(
                    f"unclosed region or no mandatory word in {template.wording!r}"
                )
            accepts |= dict.fromkeys(frontier, template_id)
            vetoes += [
                next_symbol * len(templates) + template_id
                for next_symbol in encode_words(template.not_before)
            ]

        entries_by_symbol = [
            [state for state in entries if symbols[state] == n]
            for n in vocabulary.values()
        ]
        return cls(
            pa.array([template.label for template in templates], pa.string()),
            pa.array(list(vocabulary), pa.large_binary()),
            np.array(symbols, dtype=int),
            np.array(
                [accepts.get(state, -1) for state in range(len(symbols))], dtype=int
            ),
            *_flatten_lists(successors),
            *_flatten_lists(entries_by_symbol),
            np.array(vetoes, dtype=int),
        )

    def findings(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and template matches for each text."""
        words = Words.of(texts, ALPHANUMERIC_TRANSLATION)
        candidates = np.hstack([np.zeros((3, 0), dtype=int), *self._accepted(words)])
        starts, templates, lengths = candidates[
            :, np.lexsort((-candidates[2], candidates[1], candidates[0]))
        ]
        is_longest = run_starts(starts, templates)
        starts = starts[is_longest]
        templates = templates[is_longest]
        lengths = lengths[is_longest]
        matches = as_structs(
            template=templates,
            label=self.labels.take(templates),
            first_word=starts - words.bounds[words.text_of(starts)],
            n_words=lengths,
        )
        matches_by_text = as_lists(matches, starts.searchsorted(words.bounds))
        return as_structs(n_words=np.diff(words.bounds), matches=matches_by_text)

    def _accepted(self, words: Words):
        """Advance all NFA runs in lockstep, yielding match starts, template ids and lengths."""
        vocab_symbols = (
            pc.index_in(words.vocabulary, self.words).fill_null(OTHER_WORD).to_numpy()
        )
        input_symbols = vocab_symbols[words.codes]
        starts = np.flatnonzero(input_symbols != OTHER_WORD)
        starts, states = _expand_states(
            starts, input_symbols[starts], self.entries, self.entry_bounds
        )
        length = 1
        while len(starts):
            has_next = starts + length < words.bounds[words.text_of(starts) + 1]
            lookahead = input_symbols.take(starts + length, mode="clip") * len(
                self.labels
            )
            is_rejected = has_next & np.isin(
                lookahead + self.accepts[states], self.vetoes
            )
            is_match = (self.accepts[states] >= 0) & ~is_rejected
            yield [
                starts[is_match],
                self.accepts[states[is_match]],
                np.full(is_match.sum(), length),
            ]
            starts, states = _expand_states(
                starts[has_next],
                states[has_next],
                self.successors,
                self.successor_bounds,
            )
            expected = self.symbols[states]
            actual = input_symbols[starts + length]
            is_restricting = (actual >= 0) & (actual < len(RESTRICTING_WORDS))
            can_advance = (expected == actual) | (
                expected == ANY_WORD
            ) & ~is_restricting
            runs = np.unique(
                starts[can_advance] * len(self.symbols) + states[can_advance]
            )
            starts, states = np.divmod(runs, len(self.symbols))
            length += 1


def _flatten_lists(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    values = np.array([value for values in lists for value in values], dtype=int)
    return values, lengths_to_offsets([len(values) for values in lists])


def _expand_states(
    starts: np.ndarray, keys: np.ndarray, states: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each NFA run into one run per state listed under its key."""
    counts = offsets[keys + 1] - offsets[keys]
    return starts.repeat(counts), states[concat_ranges(offsets[keys], counts)]
