"""Test that dictionary compression of short strings is lossless for any training corpus."""

import pyarrow as pa
import pytest

from forecourt.llm.packing import Packer
from tests.llm.support import prose, table

CORPORA = {
    "empty": [],
    "null": [None, ""],
    "tiny": ["a"],
    "one_letter": ["a" * 3_000] * 200,
    "prose": [prose(seed, 300) for seed in range(400)],
}


def train_packer(spark, corpus: str) -> Packer:
    texts = CORPORA[corpus]
    return Packer.learned_from(
        table(spark, enumerate(texts)), sum(map(len, filter(None, texts)))
    )


@pytest.mark.parametrize("corpus", CORPORA)
def test_round_trip(spark, corpus):
    strings = [b"", b"\0\xff", "é😀 unseen".encode(), prose(1, 50_000).encode()]
    packer = train_packer(spark, corpus)
    assert packer.unpack(packer.pack(pa.array(strings))).to_pylist() == strings


def test_trained_dictionary_improves_short_string_compression(spark):
    strings = pa.array([prose(seed, 18).encode() for seed in range(1_000, 1_500)])
    assert (
        train_packer(spark, "prose").pack(strings).nbytes
        < 0.9 * Packer().pack(strings).nbytes
    )
