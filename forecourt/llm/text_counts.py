"""Count the words, uppercase letters, code points and symbols of texts in one pass over their bytes.

A finite-state transducer scans UTF-8. Its state tracks whether it is between words or inside one,
and how many continuation bytes the current character still needs. Two lookup tables map each state
and byte to the next state and the emitted events. Words are deduplicated in a hash table that
compares their bytes, so a hash collision never merges two distinct words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    as_structs,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    splitmix64,
)

COUNTS_TYPE = "n_words long, n_distinct_words long, n_code_points long, n_capitals long, n_symbols long"

SPACES = b" \t\n\v\f\r"
SYMBOLS = "#$%&*|"

# Transducer states. State IN_WORD + k expects k more continuation bytes.
BETWEEN_WORDS, IN_WORD = 0, 1
MAX_CONTINUATION_BYTES = 3
NUM_STATES = IN_WORD + MAX_CONTINUATION_BYTES + 1

# Event bit flags.
WORD_START = 1
WORD_END = 2
CONTINUATION = 4
CAPITAL = 8
SYMBOL = 16

# Words are hashed and compared in chunks of one machine word.
CHUNK_BYTES = 8
CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(CHUNK_BYTES + 1)], np.uint64
)

SLOTS_PER_WORD = 3


@dataclass(frozen=True)
class Transducer:
    """Transition tables ``next_state`` and ``events``, indexed by ``state * 256 + byte``."""

    next_state: np.ndarray
    events: np.ndarray

    @classmethod
    def counting(cls, symbols: str = SYMBOLS) -> "Transducer":
        """Build a transducer that counts the given ASCII characters as symbols."""
        if not symbols.isascii():
            raise ValueError(f"symbols must be ASCII characters, not {symbols!r}")
        transitions = [
            _compute_transition(state, byte, symbols)
            for state in range(NUM_STATES)
            for byte in range(256)
        ]
        return cls(*np.array(transitions, np.uint8).T.copy())

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the event flags for each byte.

        Only a continuation byte's next state depends on the previous state, with a lookback of at
        most three bytes. All other bytes take one vectorized pass; continuation bytes take three.
        """
        states = np.zeros(len(data) + 1, np.uint16)
        states[1:] = self.next_state.take(data)
        continuations = np.flatnonzero(data >> 6 == 0b10)
        for _ in range(MAX_CONTINUATION_BYTES):
            states[continuations + 1] = self.next_state.take(
                states[continuations] << 8 | data[continuations]
            )
        return self.events.take(states[:-1] << 8 | data)

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``COUNTS_TYPE`` struct for each text. Null texts are treated as empty."""
        data, offsets = flatten_bytes(texts)
        # Append a space to each text to terminate its last word and reset the state.
        data = np.insert(data, offsets[1:], SPACES[0])
        text_starts = offsets[:-1] + np.arange(len(texts))
        text_ends = text_starts + np.diff(offsets)
        events = self.run(data)

        def find_positions(event: int) -> np.ndarray:
            return np.flatnonzero(events & event != 0)

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return positions.searchsorted(text_ends) - positions.searchsorted(
                text_starts
            )

        starts = find_positions(WORD_START)
        words = Spans.of(data, starts, find_positions(WORD_END) - starts)
        n_words = count_per_text(starts)
        return as_structs(
            n_words=n_words,
            n_distinct_words=count_per_text(
                starts[insert_spans(words, words.hashes(), n_words)]
            ),
            n_code_points=text_ends
            - text_starts
            - count_per_text(find_positions(CONTINUATION)),
            n_capitals=count_per_text(find_positions(CAPITAL)),
            n_symbols=count_per_text(find_positions(SYMBOL)),
        )


@dataclass(frozen=True)
class Spans:
    """Non-empty byte strings. Span ``i`` is ``chunks[bounds[i]:bounds[i + 1]]``, zero-padded."""

    lengths: np.ndarray
    chunks: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> "Spans":
        """Extract spans from ``data`` with the given start offsets and lengths."""
        n_chunks = -(-lengths // CHUNK_BYTES)
        byte_offsets = concat_ranges(0, n_chunks) * CHUNK_BYTES
        chunk_view = np.ndarray(
            len(data), "<u8", np.pad(data, (0, CHUNK_BYTES)), strides=1
        )
        masks = CHUNK_MASKS.take(
            np.repeat(lengths, n_chunks) - byte_offsets, mode="clip"
        )
        return cls(
            lengths,
            chunk_view[np.repeat(starts, n_chunks) + byte_offsets] & masks,
            lengths_to_offsets(n_chunks),
        )

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each span."""
        position_hashes = splitmix64(concat_ranges(0, np.diff(self.bounds)))
        return np.add.reduceat(
            splitmix64(self.chunks ^ position_hashes), self.bounds[:-1]
        )

    def are_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of spans, given by index, for byte equality."""
        left_starts = self.bounds[left]
        right_starts = self.bounds[right]
        equal = self.lengths[left] == self.lengths[right]
        equal &= self.chunks[left_starts] == self.chunks[right_starts]
        multi_chunk = np.flatnonzero(equal & (self.lengths[left] > CHUNK_BYTES))
        tail_sizes = (self.lengths[left[multi_chunk]] - 1) // CHUNK_BYTES
        left_tails, right_tails = (
            self.chunks[concat_ranges(starts[multi_chunk] + 1, tail_sizes)]
            for starts in (left_starts, right_starts)
        )
        equal[np.repeat(multi_chunk, tail_sizes)[left_tails != right_tails]] = False
        return equal


def insert_spans(
    spans: Spans, hashes: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Insert spans into a hash table and return a mask of one span per distinct value in each group.

    Groups are contiguous, and each uses linear probing in its own region of the table. Probing is
    vectorized: in each round, a span claims its slot, finds a duplicate there, or advances.
    """
    region_offsets = lengths_to_offsets(group_sizes * SLOTS_PER_WORD)
    starts = np.repeat(region_offsets[:-1], group_sizes)
    ends = np.repeat(region_offsets[1:], group_sizes)
    slots = starts + (hashes % (ends - starts).astype(np.uint64)).astype(np.int64)
    table = np.full(region_offsets[-1], -1)
    is_inserted = np.zeros(len(hashes), bool)
    pending = np.arange(len(hashes))
    while len(pending):
        is_free = table[slots] < 0
        table[slots[is_free]] = pending[is_free]
        occupants = table[slots]
        is_inserted[occupants] = True
        collisions = np.flatnonzero(occupants != pending)
        mismatches = collisions[
            ~spans.are_equal(pending[collisions], occupants[collisions])
        ]
        pending = pending[mismatches]
        slots = slots[mismatches] + 1
        slots = np.where(slots < ends[pending], slots, starts[pending])
    return is_inserted


def _compute_transition(state: int, byte: int, symbols: str) -> tuple[int, int]:
    """Return the next state and events. An unexpected continuation byte counts as a character."""
    if byte >> 6 == 0b10 and state > IN_WORD:
        return state - 1, CONTINUATION
    flags = CAPITAL * ("A" <= chr(byte) <= "Z") | SYMBOL * (chr(byte) in symbols)
    if byte in SPACES:
        return BETWEEN_WORDS, flags | WORD_END * (state != BETWEEN_WORDS)
    n_continuation_bytes = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
    return IN_WORD + n_continuation_bytes, flags | WORD_START * (state == BETWEEN_WORDS)
