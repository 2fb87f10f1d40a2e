"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

Documents are range-partitioned by id, and each partition writes one shard of three headerless
files of little-endian integers:

* ``shard-N.tokens``: all token ids, as unsigned 16-bit integers, or 32-bit for large vocabularies.
* ``shard-N.offsets``: unsigned 64-bit; each document's start offset, then the final end offset.
* ``shard-N.doc_ids``: signed 64-bit; each document's id.

The Parquet table ``manifest`` is written last and has one row per shard. Its ``token_base``, the
total token count of all earlier shards, converts a shard offset to a global corpus offset.
"""

import os
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, make_valid_utf8, when

from forecourt.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    pieces,
    slices_by_weight,
)
from forecourt.llm.sharing import open_shared, share
from forecourt.llm.tokenizing import Encoder
from forecourt.sources import storage

BATCH_BYTES = 2 << 20

# Many rows may have the same id or a null id. Adding a text prefix of this length to the partition
# key splits them across shards in full-text sort order, while keeping the range bounds small.
BOUND_CHARS = 32

MANIFEST = "manifest"
SHARD_FILES = ("tokens", "offsets", "doc_ids")
SHARD_SCHEMA = (
    "shard string, id_bytes long, documents long, without_id long, tokens long"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, by default the local ``TOKENIZER_DIR``."""
    return storage.join_path(
        folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}", name
    )


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    encode_special_tokens: bool = False,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write in ``doc_id`` order; return the manifest.

    ``tokenizer_path`` is a ``tokenizers`` JSON file. ``location`` must be new or empty, and on
    storage that executors share and PyArrow can open. A null or empty text yields only ``end_id``.
    Every row is written: duplicate ids are sorted by text, and null ids come first. Empty input
    produces an empty manifest. If ``order`` is given, rows with a non-null id are sorted by it
    instead, with ``doc_id`` as the tiebreaker.
    """
    spark = documents.sparkSession
    if storage.list_names(spark, location):
        raise FileExistsError(f"{location} is not empty")
    encoder = Encoder(
        storage.read_text_file(spark, tokenizer_path), encode_special_tokens
    )
    write_partition = partial(
        _write_shard,
        folder=storage.qualify_path(spark, location),
        encoder=share(spark, encoder),
        end_id=end_id,
        id_bytes=2 if max(encoder.highest_id(), end_id) < 1 << 16 else 4,
    )
    # Null ids must sort first: the format has no null marker, only a per-shard count of leading nulls.
    sort_keys = {
        f"key_{i}": when(col("doc_id").isNotNull(), key) for i, key in enumerate(order)
    }
    df = documents.select(
        *sort_keys.values(), col("doc_id").cast("long"), make_valid_utf8("text")
    )
    df = df.toDF(*sort_keys, "doc_id", "text")
    partitioned_df = df.repartitionByRange(
        *sort_keys, "doc_id", left("text", lit(BOUND_CHARS))
    )
    sorted_df = partitioned_df.sortWithinPartitions(*df.columns)
    # Only one row per partition is collected to the driver.
    shards = (
        sorted_df.mapInArrow(write_partition, SHARD_SCHEMA).toArrow().sort_by("shard")
    )
    shards = shards.append_column(
        "token_base", [lengths_to_offsets(shards["tokens"].to_numpy())[:-1]]
    )
    spark.createDataFrame(shards).coalesce(1).write.parquet(
        storage.join_path(location, MANIFEST)
    )
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest: ``documents``, ``tokens``, ``token_base`` and ``id_bytes`` per ``shard``."""
    return spark.read.parquet(storage.join_path(location, MANIFEST))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary value of little-endian unsigned 32-bit integers, regardless of stored width.
    """
    manifest = read_manifest(spark, location)
    read_partition = partial(_read_shards, folder=storage.qualify_path(spark, location))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast[Encoder],
    end_id: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a shard to temporary files and rename them, so failed or retried attempts are safe."""
    batch_iter = pieces(batches, BATCH_BYTES)
    if (first_batch := next(batch_iter, None)) is None:
        return
    file_system, folder = open_shared(folder)
    file_system.create_dir(folder)
    shard = f"shard-{TaskContext.get().partitionId():08d}"
    attempt_id = uuid4().hex
    temp_paths = [
        posixpath.join(folder, f"_draft-{attempt_id}.{kind}") for kind in SHARD_FILES
    ]
    counts = {"documents": 0, "without_id": 0, "tokens": 0}
    with ExitStack() as stack:
        streams = map(file_system.open_output_stream, temp_paths)
        tokens_file, offsets_file, doc_ids_file = map(stack.enter_context, streams)
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batch_iter):
            ids, offsets = encoder.value.encode(batch["text"])
            end_offsets = offsets[1:] + np.arange(1, len(offsets))
            tokens_file.write(
                np.insert(ids, offsets[1:], end_id).astype(f"<u{id_bytes}")
            )
            offsets_file.write((counts["tokens"] + end_offsets).astype("<u8"))
            doc_ids_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            counts["documents"] += len(batch)
            counts["without_id"] += batch["doc_id"].null_count
            counts["tokens"] += int(end_offsets[-1])
    for temp_path, kind in zip(temp_paths, SHARD_FILES):
        file_system.move(temp_path, posixpath.join(folder, f"{shard}.{kind}"))
    yield pa.RecordBatch.from_pylist([{"shard": shard, "id_bytes": id_bytes, **counts}])


def _read_shards(
    manifest: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = open_shared(folder)
    for shard in (row for batch in manifest for row in batch.to_pylist()):
        read = partial(
            _read_integers, file_system, posixpath.join(folder, shard["shard"])
        )
        offsets = read("offsets", "<i8", 0, shard["documents"] + 1)
        for row_slice in slices_by_weight(np.diff(offsets), BATCH_BYTES // 4):
            batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
            ids = read(
                "tokens", f"<u{shard['id_bytes']}", batch_offsets[0], batch_offsets[-1]
            ).astype("<u4")
            is_null_id = (
                np.arange(row_slice.start, row_slice.stop) < shard["without_id"]
            )
            doc_ids = pa.array(
                read("doc_ids", "<i8", row_slice.start, row_slice.stop), mask=is_null_id
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": shard["token_base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": unflatten_bytes(
                        ids, 4 * (batch_offsets - batch_offsets[0])
                    ).cast(pa.binary()),
                }
            )


def _read_integers(
    file_system: fs.FileSystem, shard: str, kind: str, dtype: str, start: int, stop: int
) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    with file_system.open_input_file(f"{shard}.{kind}") as file:
        file.seek(start * itemsize)
        return np.frombuffer(
            file.read_buffer((stop - start) * itemsize), dtype, stop - start
        )
