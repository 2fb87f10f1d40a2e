"""Test token files against the tokenizer's encoding of each full text."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from forecourt.llm.tokenizing import Encoder
from tests.llm.support import prose, table, with_conflicting_columns

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
TEXT_FRAGMENTS = [*"   \n\t\r\x1c\x00\x7f\x85\xa0\u2003\u3000.,!'aZ7é¿—日😀"]
TEXT_FRAGMENTS += ["'s", "the", "<|endoftext|>"]


def read_tokenizer_definition(filename: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / filename).read_text()


@pytest.mark.parametrize(
    ("name", "plain"), [(BYTE_LEVEL, False), (BYTE_LEVEL, True), (WORD_LEVEL, False)]
)
def test_fragment_encoding_matches_full_text_encoding(name, plain):
    encoder = Encoder(read_tokenizer_definition(name), plain)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = plain

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_cases_round_trip_across_multiple_shards(
    spark, setting, tmp_path, end_id, dtype
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [(None, "no id"), (-3, None), (0, ""), (1, "a"), (1, "b"), (1, "b")]
    records += [(2, prose(0, 100_000))] + [(n, prose(n, n)) for n in range(3, 60)]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTE_LEVEL))
    expected = [[*tokenizer.encode(text or "").ids, end_id] for _, text in records]
    starts = np.cumsum([0, *map(len, expected)]).tolist()

    output_dir = tmp_path / "token files"
    documents = with_conflicting_columns(table(spark, records[::-1]))
    manifest = write_token_files(
        documents, str(output_dir), resolve_tokenizer_path(BYTE_LEVEL), end_id
    )
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in records]
    assert [row.start for row in actual] == starts[:-1]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected

    shards = manifest.orderBy("shard").collect()
    shard_tokens = [
        np.memmap(output_dir / f"{row.shard}.tokens", dtype, "r") for row in shards
    ]
    offsets = [
        np.fromfile(output_dir / f"{row.shard}.offsets", "<u8") + row.token_base
        for row in shards
    ]
    assert len(shards) > 3 and np.concatenate(shard_tokens).tolist() == sum(
        expected, []
    )
    assert np.unique(np.concatenate(offsets)).tolist() == starts
    with pytest.raises(FileExistsError):
        write_token_files(
            documents, str(output_dir), resolve_tokenizer_path(BYTE_LEVEL), end_id
        )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_same_id_are_distributed_across_shards_in_text_order(
    spark, setting, tmp_path, doc_id
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [f"{prose(n // 3, 10)} {prose(n + 1_000, n % 5)}" for n in range(300)]
    documents = table(spark, [(doc_id, text) for text in texts])
    output_dir = str(tmp_path / "tokens")
    manifest = write_token_files(
        documents, output_dir, resolve_tokenizer_path(BYTE_LEVEL), 2
    )
    assert max(row.documents for row in manifest.collect()) < len(texts) / 4

    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTE_LEVEL))
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [(doc_id, [*tokenizer.encode(text).ids, 2]) for text in sorted(texts)]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
