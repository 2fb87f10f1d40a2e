"""Cross-document substring deduplication using super-k-mer partitioning (Li et al.,
"Memory efficient minimum substring partitioning", VLDB 2013).

A *window* is k consecutive words, and its *minimiser* is the lowest hash among its short word
n-grams. Identical windows have the same minimiser, so bucketing by minimiser co-locates them.
Adjacent windows usually share a minimiser, so each such run is shuffled as one packed string, the
super-k-mer. Within a bucket, windows are sorted and compared word by word, so hash collisions
cannot cause false matches.

Two measures limit the skew caused by frequent passages:

* Each input chunk is deduplicated map-side, so only the earliest document's copies are shuffled.
* A first pass counts windows per bucket. Those in hot buckets are rebucketed by full-window hash.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    make_valid_utf8,
    octet_length,
)

from forecourt.llm.arrays import (
    as_lists,
    as_structs,
    lengths_to_offsets,
    pieces,
    run_starts,
    splitmix64,
)
from forecourt.llm.columns import unused_column_name, join_lookup, with_struct_fields
from forecourt.llm.packing import Packer
from forecourt.llm.words import Words
from forecourt.sources.workspace import stage

WINDOW_WORDS = 13
MINIMISER_WORDS = 3

# Approximate amount of input text per bucket.
BUCKET_BYTES = 3 << 20

# Super-k-mers are several times larger than their source text, so scale up the shuffle task count.
# Buckets are assigned round-robin, since hashing would give some tasks several and others none.
TASKS_PER_PARTITION = 6

# A bucket is hot if its window count exceeds this multiple of the mean.
HOT_BUCKET_FACTOR = 1.5

# Approximate number of super-k-mers a task buffers per bucket before dropping known duplicates.
MAX_BUFFERED_STRINGS = 200_000

# Shuffle payload from one input chunk to one bucket: compressed super-k-mers and source positions.
PACKED_WINDOWS_SCHEMA = (
    "struct<packed: binary, doc_ids: array<long>, first_words: array<int>>"
)

# A span of words to remove. Its checksum distinguishes texts that share an ID.
SPAN_SCHEMA = "struct<doc_id: long, first_word: long, n_words: long, checksum: long>"

RESULT_SCHEMA = (
    "struct<n_words: long, n_removed: long, kept_text: string, "
    "removed_spans: array<struct<first_word: long, n_words: long>>>"
)


def remove_repeated_windows(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
    held_strings: int = MAX_BUFFERED_STRINGS,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``kept_text`` and ``removed_spans`` to every row.

    Words are split on ASCII whitespace and compared verbatim. A word is removed if a window
    covering it also occurs in the input text of a smaller ``doc_id``, so repeats within one ID are
    kept. Retained words keep their trailing whitespace. Null text has no words and an empty
    ``kept_text``. Duplicate rows get identical results. Rows with a null ID are excluded from
    matching. Existing columns with the output names are replaced, and empty input returns no rows.

    ``documents`` should be materialised: it is read several times, and a retried task must see its
    rows in the same order.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    texts = texts.where(col("doc_id").isNotNull())
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    router = _WindowPartitioner(
        window, max(num_partitions, math.ceil(text_bytes / bucket_bytes))
    )
    num_tasks = min(router.bucket_count, TASKS_PER_PARTITION * num_partitions)
    hot_buckets = spark.sparkContext.broadcast(_find_hot_buckets(texts, router))
    packer = Packer.learned_from(texts, text_bytes)

    spans_column = unused_column_name(documents)
    partition_batches = partial(
        _partition_windows, router=router, crowded=hot_buckets, packer=packer
    )
    spans = (
        texts.mapInArrow(
            partition_batches,
            f"bucket long, parcel {PACKED_WINDOWS_SCHEMA}, span {SPAN_SCHEMA}",
        )
        .withColumn("task", (col("bucket") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bucket")
        .applyInArrow(
            _make_bucket_deduplicator(window, held_strings, packer),
            f"span {SPAN_SCHEMA}",
        )
        .groupBy(col("span.doc_id").alias("key"))
        .agg(collect_set(col("span").dropFields("doc_id")).alias(spans_column))
    )
    dedup_result = arrow_udf(_remove_spans, RESULT_SCHEMA)(
        make_valid_utf8("text"), spans_column
    )
    return with_struct_fields(
        join_lookup(documents, col("doc_id"), spans), dedup_result
    ).drop(spans_column)


@dataclass(frozen=True)
class _Passages:
    """Tokenised documents or super-k-mers, each with its document ID and starting word offset."""

    words: Words
    doc_ids: np.ndarray
    first_words: np.ndarray
    window: int

    @classmethod
    def unpack(
        cls, payloads: list[pa.StructArray], window: int, packer: Packer
    ) -> "_Passages":
        packed, doc_ids, first_words = pa.concat_arrays(payloads).flatten()
        words = Words.of(pc.split_pattern(packer.unpack(packed), "\n").flatten())
        return cls(
            words,
            doc_ids.flatten().to_numpy(),
            first_words.flatten().to_numpy(),
            window,
        )

    def sort_out(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start and whether it also occurs under a smaller ID in this batch.

        Windows with a unique hash cannot be duplicates and are ruled out first. The remaining
        candidates are sorted by their words to group exact matches.
        """
        starts = self.words.window_starts(self.window)
        hashes = _rolling_hashes(self.words.codes.astype(np.uint64), self.window)[
            starts
        ]
        order = hashes.argsort()
        is_first = run_starts(hashes[order])
        candidates = order[~(is_first & np.roll(is_first, -1))]
        codes = self.words.codes[starts[candidates, None] + np.arange(self.window)]
        window_keys = codes.view(f"V{codes.itemsize * self.window}")[:, 0]
        distinct_keys, group_ids = np.unique(window_keys, return_inverse=True)

        candidate_doc_ids = self.doc_ids.repeat(self.words.window_counts(self.window))[
            candidates
        ]
        min_doc_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, candidate_doc_ids)
        is_duplicate = np.zeros(len(starts), dtype=bool)
        is_duplicate[candidates] = candidate_doc_ids > min_doc_ids[group_ids]
        return starts, is_duplicate

    def spans(self, starts: np.ndarray) -> pa.StructArray:
        """Merge each run of consecutive windows into a span."""
        _, strings, doc_ids, first_words, lengths = self._runs(
            starts, np.zeros_like(starts)
        )
        checksums = np.fromiter(map(crc32, strings.to_pylist()), np.int64)
        return as_structs(
            doc_id=doc_ids, first_word=first_words, n_words=lengths, checksum=checksums
        )

    def parcels(
        self, starts: np.ndarray, buckets: np.ndarray, packer: Packer
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Return the windows' distinct buckets and one payload of packed super-k-mers for each."""
        buckets, strings, doc_ids, first_words, _ = self._runs(starts, buckets)
        offsets = np.append(np.flatnonzero(run_starts(buckets)), len(buckets))
        lines = pc.binary_join(
            as_lists(strings, offsets), pa.scalar(b"\n", strings.type)
        )
        return buckets[offsets[:-1]], as_structs(
            packed=packer.pack(lines),
            doc_ids=as_lists(doc_ids, offsets),
            first_words=as_lists(first_words.astype(np.int32), offsets),
        )

    def _runs(self, starts: np.ndarray, buckets: np.ndarray) -> tuple:
        """Merge consecutive windows in the same bucket into runs, sorted by bucket. Return each
        run's bucket, text, document ID, starting word offset and word count."""
        passage_ids = np.arange(len(self.doc_ids)).repeat(np.diff(self.words.bounds))[
            starts
        ]
        run_offsets = np.flatnonzero(
            run_starts(starts - np.arange(len(starts)), passage_ids, buckets)
        )
        lengths = np.diff(run_offsets, append=len(starts)) + self.window - 1
        order = buckets[run_offsets].argsort(kind="stable")
        run_offsets = run_offsets[order]
        lengths = lengths[order]
        starts = starts[run_offsets]
        passage_ids = passage_ids[run_offsets]
        first_words = (
            self.first_words[passage_ids] + starts - self.words.bounds[passage_ids]
        )
        strings = self.words.joined(starts, lengths)
        return (
            buckets[run_offsets],
            strings,
            self.doc_ids[passage_ids],
            first_words,
            lengths,
        )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns each window to a bucket based only on its words."""

    window: int
    bucket_count: int

    def buckets(self, words: Words, crowded: np.ndarray | None = None) -> np.ndarray:
        """Return each window's bucket. ``crowded`` is a bitmap of hot buckets to redistribute."""
        hashes = words.hashes()[words.codes, 0]
        starts = words.window_starts(self.window)
        width = min(MINIMISER_WORDS, self.window)
        ngram_hashes = splitmix64(_rolling_hashes(hashes, width))
        minimisers = ngram_hashes.copy()
        for shift in range(1, self.window - width + 1):
            np.minimum(
                minimisers[:-shift], ngram_hashes[shift:], out=minimisers[:-shift]
            )
        buckets = (minimisers[starts] % self.bucket_count).astype(np.int64)
        if crowded is not None:
            hot_indices = np.flatnonzero(crowded[buckets >> 3] >> (buckets & 7) & 1)
            window_hashes = splitmix64(
                _rolling_hashes(hashes, self.window)[starts[hot_indices]]
            )
            buckets[hot_indices] = window_hashes % self.bucket_count
        return buckets


def _rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` consecutive values starting at each position."""
    hashes = values.copy()
    for shift in range(1, width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes[:-shift] += values[shift:]
    return hashes


def _find_hot_buckets(texts: DataFrame, router: _WindowPartitioner) -> np.ndarray:
    """Return a bitmap of hot buckets, which takes about one bit per ``bucket_bytes`` of text."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            counts = pc.value_counts(router.buckets(Words.of(chunk["text"])))
            yield pa.record_batch(counts.flatten(), ["bucket", "windows"])

    bucket_sizes = texts.mapInArrow(count_windows, "bucket long, windows long")
    bucket_sizes = stage(
        bucket_sizes.groupBy("bucket").agg(F.sum("windows").alias("windows"))
    )
    mean_size = (
        bucket_sizes.agg(F.sum("windows")).first()[0] or 0
    ) / router.bucket_count
    is_hot = np.zeros(router.bucket_count, dtype=bool)
    is_hot[
        bucket_sizes.where(col("windows") > HOT_BUCKET_FACTOR * mean_size)
        .toArrow()["bucket"]
        .to_numpy()
    ] = True
    return np.packbits(is_hot, bitorder="little")


def _partition_windows(
    batches: Iterator[pa.RecordBatch],
    router: _WindowPartitioner,
    crowded: Broadcast[np.ndarray],
    packer: Packer,
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle payloads for unresolved windows and spans for duplicates within each chunk."""
    for chunk in pieces(batches):
        words = Words.of(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        passages = _Passages(words, doc_ids, np.zeros_like(doc_ids), router.window)
        starts, is_duplicate = passages.sort_out()
        buckets = router.buckets(words, crowded.value)
        buckets, payloads = passages.parcels(
            starts[~is_duplicate], buckets[~is_duplicate], packer
        )
        spans = passages.spans(starts[is_duplicate])
        span_buckets = (
            splitmix64(spans.field("doc_id").to_numpy()) % router.bucket_count
        ).astype(int)
        column_names = ["bucket", "parcel", "span"]
        yield pa.record_batch(
            [buckets, payloads, pa.nulls(len(payloads), spans.type)], column_names
        )
        yield pa.record_batch(
            [span_buckets, pa.nulls(len(spans), payloads.type), spans], column_names
        )


def _make_bucket_deduplicator(window: int, held_strings: int, packer: Packer):
    def deduplicate_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a bucket's duplicate spans. Memory scales with distinct, not total, windows."""
        buffer = []
        buffered_count = 0
        buffer_limit = held_strings
        for batch in batches:
            yield pa.record_batch([batch["span"].drop_null()], ["span"])
            if buffered_count > buffer_limit:
                passages = _Passages.unpack(buffer, window, packer)
                starts, is_duplicate = passages.sort_out()
                yield pa.record_batch([passages.spans(starts[is_duplicate])], ["span"])
                unresolved_starts = starts[~is_duplicate]
                _, compacted = passages.parcels(
                    unresolved_starts, np.zeros_like(unresolved_starts), packer
                )
                buffer = [compacted]
                buffered_count = len(compacted.field("doc_ids").flatten())
                buffer_limit = max(buffer_limit, 2 * buffered_count)
            buffer.append(batch["parcel"].drop_null())
            buffered_count += len(buffer[-1].field("doc_ids").flatten())
        passages = _Passages.unpack(buffer, window, packer)
        starts, is_duplicate = passages.sort_out()
        yield pa.record_batch([passages.spans(starts[is_duplicate])], ["span"])

    return deduplicate_bucket


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    word_counts = []
    kept_texts = []
    removed_ranges = []
    for scalar, spans in zip(texts.cast(pa.large_binary()), found):
        text = scalar.as_py() or b""
        words = text.split()
        is_removed = np.zeros(len(words) + 2, dtype=bool)
        for span in spans.as_py() or ():
            start = span["first_word"]
            end = span["first_word"] + span["n_words"]
            if crc32(b" ".join(words[start:end])) == span["checksum"]:
                is_removed[start + 1 : end + 1] = True
        if is_removed.any():
            text = b"".join(
                compress(re.findall(rb"\S+\s*", text), (~is_removed[1:]).tolist())
            )
        word_counts.append(len(words))
        kept_texts.append(text)
        removed_ranges.append(np.flatnonzero(np.diff(is_removed)).reshape(-1, 2))
    starts, ends = np.concatenate(removed_ranges).T
    offsets = lengths_to_offsets([len(row_ranges) for row_ranges in removed_ranges])
    return as_structs(
        n_words=np.array(word_counts),
        n_removed=np.diff(lengths_to_offsets(ends - starts)[offsets]),
        kept_text=pa.array(kept_texts, pa.string()),
        removed_spans=as_lists(
            as_structs(first_word=starts, n_words=ends - starts), offsets
        ),
    )
