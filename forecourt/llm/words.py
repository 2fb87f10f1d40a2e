"""Tokenize texts into dictionary-encoded word arrays for vectorised processing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
    splitmix64,
)

_BYTES = [bytes([value]) for value in range(256)]

# Byte translation tables for tokenization. Each maps every separator to a space.
# Split on ASCII whitespace and leave words unchanged:
WHITESPACE_TRANSLATION = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
# Keep runs of ASCII letters, digits and non-ASCII characters, and lowercase A-Z:
ALPHANUMERIC_TRANSLATION = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        vocabulary: the distinct words, as UTF-8 bytes.
        codes: the vocabulary index of each word, concatenated across texts.
        bounds: offsets into ``codes``; text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
    ) -> "Words":
        """Tokenize texts using one of the translation tables above. Null texts have no words."""
        data, offsets = flatten_bytes(texts)
        tokens = pc.split_pattern(
            unflatten_bytes(data.tobytes().translate(translation), offsets), " "
        )
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index(b"").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[tokens.offsets],
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return self.bounds.searchsorted(positions, side="right") - 1

    def window_counts(self, window_size: int) -> np.ndarray:
        """Count the sliding windows of ``window_size`` words in each text."""
        return (np.diff(self.bounds) - window_size + 1).clip(min=0)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start position of every sliding window of ``window_size`` words."""
        return concat_ranges(self.bounds[:-1], self.window_counts(window_size))

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each span with single spaces."""
        words = self.vocabulary.take(self.codes[concat_ranges(starts, lengths)])
        return pc.binary_join(
            as_lists(words, lengths_to_offsets(lengths)), pa.scalar(b" ", words.type)
        )

    def hashes(self, prefix_lengths: tuple[int, ...] = ()) -> np.ndarray:
        """Return one row per vocabulary word: its hash, followed by one hash per prefix length.

        Prefix lengths are in bytes, and a prefix hash is 0 if the word is too short. Hashes depend
        only on the bytes, so they are consistent across tasks.
        """
        data, offsets = flatten_bytes(self.vocabulary)
        starts, lengths = offsets[:-1], np.diff(offsets)
        cumulative = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(splitmix64(concat_ranges(0, lengths) << 8 | data), out=cumulative[1:])
        columns = [splitmix64(cumulative[offsets[1:]] - cumulative[starts])]
        for prefix_length in prefix_lengths:
            columns.append(
                cumulative[starts + prefix_length * (lengths >= prefix_length)]
                - cumulative[starts]
            )
        return np.column_stack(columns)
