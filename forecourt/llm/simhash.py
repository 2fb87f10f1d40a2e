"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Exact duplicates share a fingerprint and are collapsed first, so they add no search cost. Distinct
fingerprints are linked by ``hamming.find_spanning_edges``, and each connected component is a group.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from forecourt.llm.columns import map_text_batches, row_key, unused_column_name
from forecourt.llm.hamming import find_spanning_edges
from forecourt.operators.graph import connected_components
from forecourt.operators.joins import skew_safe_join
from forecourt.sources.workspace import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. Text shorter than ``shingle_words``
    words is treated as a single shingle. Null text or text with no words has fingerprint 0.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum ID).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``, so
    all texts with no words share a group. Duplicate rows and duplicate IDs are preserved. Rows with
    a null ID are grouped normally; a group with only null IDs has a null ``component_id``. Other
    columns are ignored, and empty input returns no rows.
    """
    fingerprinted, representatives = _fingerprint_and_cluster(
        documents, shingle_words, max_distance
    )
    return skew_safe_join(fingerprinted, representatives, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing one with the smallest ID. All columns are kept."""
    _, representatives = _fingerprint_and_cluster(
        documents, shingle_words, max_distance
    )
    key_column = unused_column_name(documents)
    keys_to_keep = representatives.select(col("leader").alias(key_column)).distinct()
    representative_rows = skew_safe_join(
        documents.withColumn(key_column, row_key()),
        keys_to_keep,
        [key_column],
        "left_semi",
    )
    return representative_rows.dropDuplicates([key_column]).drop(key_column)


def _fingerprint_and_cluster(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and a mapping from each fingerprint to its
    group's representative key (``leader``)."""
    text_fingerprint = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprinted = stage(documents.select(row_key().alias("key"), text_fingerprint))
    distinct_fingerprints = stage(
        fingerprinted.groupBy("fingerprint").agg(_min_key().alias("key"))
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    members = stage(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    component_min_keys = members.groupBy("component").agg(_min_key().alias("leader"))
    member_representatives = skew_safe_join(
        members, component_min_keys, ["component"]
    ).select("fingerprint", "leader")
    representatives = distinct_fingerprints.join(
        member_representatives, "fingerprint", "left"
    )
    return fingerprinted, representatives.select(
        "fingerprint", coalesce("leader", "key").alias("leader")
    )


def _min_key() -> Column:
    return F.min(struct(isnull("key.doc_id"), "key"))["key"]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), dtype=bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = (text or b"").lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
