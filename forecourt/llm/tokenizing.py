"""Encode texts with a pretrained tokenizer, tokenizing each distinct word only once.

A byte-level BPE tokenizer pre-tokenizes with a fixed regex and never merges across its boundaries.
Splitting a text at guaranteed boundaries and encoding the fragments separately therefore produces
the same token ids. Other tokenizer types receive each text unsplit.
"""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.arrays import lengths_to_offsets, unflatten_bytes, flatten_bytes

# Approximate size limit of each worker's cache of encoded fragments, which is reused across tasks.
CACHE_BYTES = 48 << 20

# Maximum number of fragments per tokenizer call.
FRAGMENTS_PER_CALL = 4096

# The pre-tokenizer always splits between an ASCII letter and one of these bytes.
TERMINATOR_BYTES = b".,!?;:\n"

# UTF-8 lead bytes of non-ASCII whitespace.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Encoder:
    """A caching wrapper around a ``tokenizers`` tokenizer, built from its JSON definition.

    With ``encode_special_tokens``, special tokens in the input are encoded as ordinary text.
    Padding and truncation are disabled.
    """

    def __init__(self, tokenizer_json: str, encode_special_tokens: bool = False):
        self._definition = tokenizer_json
        self._plain_specials = encode_special_tokens
        self._may_split = _is_plain_byte_level(json.loads(tokenizer_json))
        self._token_bytes = _token_lengths(tokenizer_json)
        self._tokenizer = None
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def highest_id(self) -> int:
        """Return the maximum token id that the tokenizer can produce."""
        return len(self._token_bytes) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        data, offsets = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, dtype=bool)
        if self._may_split:
            is_split[1:-2] = _is_safe_split(data[:-2], data[1:-1], data[2:])
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        fragments = unflatten_bytes(data, split_offsets).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[split_offsets.searchsorted(offsets)],
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return token ids per fragment, tokenizing only cache misses. Fragments must be distinct."""
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses[i : i + FRAGMENTS_PER_CALL]
            for i in range(0, len(misses), FRAGMENTS_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._tokenized, batches)])
        if self._known.nbytes + misses.nbytes + ids.nbytes <= CACHE_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        # Growing the cache copies it. Release the old buffers so the worker does not retain them.
        pa.default_memory_pool().release_unused()
        return ids.take(cache_indices)

    def _tokenized(self, fragments: pa.Array) -> pa.Array:
        """Tokenize fragments, concatenating them at guaranteed split points to reduce per-string
        overhead. Fragment boundaries are recovered from the known byte length of each token.
        """
        if not self._may_split:
            return self._whole(fragments)
        data, offsets = flatten_bytes(fragments)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        keep_boundary = np.append(
            ~_is_word_start(data[offsets[:-1]], second_bytes), True
        )
        keep_boundary[0] = True
        ids = self._whole(unflatten_bytes(data, offsets[keep_boundary])).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(token_offsets.searchsorted(offsets), ids)

    def _whole(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.large_string()).to_pylist()
        encodings = self._loaded().encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._known_ids.type)

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = self._plain_specials
            self._tokenizer.no_padding()
            self._tokenizer.no_truncation()
        return self._tokenizer


def _token_lengths(tokenizer_json: str) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. Only valid for byte-level tokenizers."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is a lossless byte-level BPE that splits only on the fixed regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    may_cross_splits = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & set(TERMINATOR_BYTES + b" ")
        for token in config["added_tokens"]
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or may_cross_splits
        )
    )


def _is_word_start(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return whether each byte pair is a space followed by a byte that cannot start whitespace."""
    is_non_space = np.arange(256) > ord(" ")
    is_non_space[list(UNICODE_SPACE_LEAD_BYTES)] = False
    return (first == ord(" ")) & is_non_space.take(second)


def _is_safe_split(
    previous: np.ndarray, current: np.ndarray, following: np.ndarray
) -> np.ndarray:
    """Return whether the pre-tokenizer splits before each ``current`` byte in any wider context."""
    is_terminator = np.isin(np.arange(256), list(TERMINATOR_BYTES))
    follows_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    return _is_word_start(current, following) | (
        is_terminator.take(current) & follows_letter
    )
