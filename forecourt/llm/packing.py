"""Dictionary compression for strings that are too short to compress well individually.

All tasks share one Zstandard dictionary that captures the corpus's characters and common words.
It is trained on a bounded sample and affects only a string's compressed size, never its content.
"""

from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

from forecourt.llm.arrays import flatten_bytes

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 1 << 18

# The dictionary is trained on about SAMPLE_BYTES from at most SAMPLE_TEXTS excerpts, split into
# chunks as short as the strings that will be compressed.
SAMPLE_BYTES = 8 << 20
SAMPLE_TEXTS = 4_000
EXCERPT_CHARS = 2_000
STRING_BYTES = 128


@dataclass(frozen=True)
class Packer:
    """Compresses and decompresses individual byte strings using a shared dictionary."""

    dictionary: bytes = b""

    @classmethod
    def learned_from(cls, texts: DataFrame, total_bytes: int) -> "Packer":
        """Train a packer on a sample of the ``text`` column, whose full size is ``total_bytes``."""
        sample = texts.sample(min(1.0, SAMPLE_BYTES / max(total_bytes, 1)), seed=0)
        excerpts = sample.select(substring("text", 1, EXCERPT_CHARS)).limit(
            SAMPLE_TEXTS
        )
        data = flatten_bytes(excerpts.toArrow()[0].combine_chunks())[0].tobytes()
        if len(data) < DICTIONARY_BYTES:
            # The sample is too small to train on, so use it directly as the dictionary.
            return cls(data)
        chunks = [
            data[start : start + STRING_BYTES]
            for start in range(0, len(data), STRING_BYTES)
        ]
        zstd_dict = zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=200, d=6, level=COMPRESSION_LEVEL
        )
        return cls(zstd_dict.as_bytes())

    def pack(self, strings: pa.Array) -> pa.BinaryArray:
        """Compress each string independently."""
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        )
        return pa.array(map(compressor.compress, strings.to_pylist()), pa.binary())

    def unpack(self, compressed: pa.Array) -> pa.LargeBinaryArray:
        """Decompress strings produced by ``pack``."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        return pa.array(
            map(decompressor.decompress, compressed.to_pylist()), pa.large_binary()
        )
