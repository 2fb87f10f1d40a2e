"""Detect benchmark items in documents with MinHash containment search, using only Spark SQL
expressions and joins.

The containment of an item in a document is the fraction of the item's distinct word shingles that
appear in the document. Unlike Jaccard similarity, it does not decrease as the document grows. Items
and documents are both partitioned by size, in powers of two, and sketched by their lowest shingle
hashes:

* An item's partition determines the length k of its bottom-k MinHash sketch: slightly more than the
  number of shingles that may be missing from a match of the partition's largest item. A document
  that contains an item is therefore *guaranteed* a known minimum number of sketch hits.
* A document's partition determines the maximum hash kept in its MinHash sketch: the highest hash in
  the sketches of the item partitions small enough to match it. The sketch therefore grows with the
  document, whereas a fixed-length sketch would miss a short item in a long text.

An item shorter than the shingle width is treated as a single shorter shingle, and documents are
shingled at every width used by the items.

Candidate pairs with enough hits are then verified against the shingle text, so there are no false
negatives or false positives.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.functions.reuse import evaluate_once
from forecourt.llm.columns import row_key, unused_column_name
from forecourt.operators.joins import skew_safe_join
from forecourt.sources.workspace import stage

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPTS = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
WORD = rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]])++|[\p{{L}}\p{{M}}\p{{N}}]"

# Enough for any document, since an array holds fewer than 2 ** 31 words.
SIZE_PARTITIONS = 32

# Sketch hits required of a candidate pair, so that a single common phrase is not enough.
GUARANTEED_SKETCH_HITS = 3

# Tables with a row per benchmark shingle are broadcast up to this many rows, and shuffled above it.
MAX_BROADCAST_ROWS = 2_000_000


def find_contained_items(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs with ``containment >= min_containment``.

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a
    word. An item shorter than one shingle matches every document that contains its words
    consecutively, so exclude items that consist of just a common word.

    Null texts and texts without words match nothing, and long texts are not truncated. Duplicate
    rows count once; rows that share only an id, or have a null id, are evaluated separately. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    matches = _find_matches(
        documents, items, shingle_words, min_containment, broadcast_rows
    )
    return matches.select("document.doc_id", "item.item_id", "containment")


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the rows with no ``find_contained_items`` match, unchanged and including duplicates."""
    matches = _find_matches(
        documents, items, shingle_words, min_containment, broadcast_rows
    )
    key = unused_column_name(documents)
    contaminated = matches.select(col("document").alias(key)).distinct()
    return skew_safe_join(
        documents.withColumn(key, row_key()), contaminated, [key], "left_anti"
    ).drop(key)


def _find_matches(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int,
    min_containment: float,
    broadcast_rows: int,
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"the containment must be above 0 and at most 1, not {min_containment}"
        )
    documents = documents.select(row_key().alias("document"), "text")
    items = stage(_sketch_items(items, shingle_words, min_containment))
    partition_stats = items.groupBy("partition").agg(
        F.min("needed").alias("needed"),
        F.max(array_max("sketch")).alias("ceiling"),
        F.sum("size").alias("shingles"),
        collect_set("width").alias("widths"),
    )
    # Safe to collect: there is only one row per power of two.
    partitions = partition_stats.collect()
    widths = sorted(
        {width for partition in partitions for width in partition.widths}
    ) or [shingle_words]
    can_broadcast = (
        sum(partition.shingles for partition in partitions) <= broadcast_rows
    )
    broadcast_or_stage = broadcast if can_broadcast else stage

    sketches = items.select("item", "sure_hits", explode("sketch").alias("hash"))
    candidates = stage(
        _sketch_documents(documents, widths, partitions)
        .join(broadcast_or_stage(sketches), "hash")
        .groupBy("document", "item", "sure_hits")
        .count()
        .where(col("count") >= col("sure_hits"))
        .select("document", "item")
    )

    candidate_docs = skew_safe_join(
        documents, candidates.select("document").distinct(), ["document"]
    )
    item_hashes = items.select(explode("shingles")).select(
        xxhash64("col").alias("hash")
    )
    doc_shingles = (
        _explode_shingles(candidate_docs, widths)
        .join(broadcast_or_stage(item_hashes.distinct()), "hash", "left_semi")
        .select("document", "shingle")
        .distinct()
    )
    return (
        candidates.join(items, "item")
        .select(
            "document", "item", "size", "needed", explode("shingles").alias("shingle")
        )
        .join(doc_shingles, ["document", "shingle"], "left_semi")
        .groupBy("document", "item", "size", "needed")
        .count()
        .where(col("count") >= col("needed"))
        .select("document", "item", (col("count") / col("size")).alias("containment"))
    )


def _size_partition(size: Column) -> Column:
    """Return the partition p such that 2 ** (p - 1) < size <= 2 ** p."""
    return ceil(log2(size)).cast("int")


def _words() -> Column:
    return evaluate_once(regexp_extract_all(lower("text"), lit(WORD), 0)).alias("words")


def _shingle_starts() -> Column:
    size = array_size("words")
    width = col("width")
    return when(width.between(1, size), sequence(lit(0), size - width))


def _shingle(start: Column, widths: list[int]) -> Column:
    """Join ``width`` words with spaces. The row's ``width`` must be in the range of ``widths``."""
    words = [get("words", start + offset) for offset in range(max(widths))]
    optional_words = [
        when(col("width") > i, words[i]) for i in range(min(widths), max(widths))
    ]
    return concat_ws(" ", *words[: min(widths)], *optional_words)


def _sketch_items(
    items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Compute ``shingles``, the ``needed`` overlap and a ``sketch`` for each distinct ``item``."""

    def min_overlap(size: Column) -> Column:
        return ceil(F.round(size * min_containment, 9))

    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    shingles = array_distinct(
        transform(_shingle_starts(), lambda start: _shingle(start, [1, shingle_words]))
    )
    size = col("size")
    max_size = F.pow(lit(2), "partition").cast("long")
    sketch_length = (max_size - min_overlap(max_size) + GUARANTEED_SKETCH_HITS).cast(
        "int"
    )
    hashes = sort_array(transform("shingles", lambda shingle: xxhash64(shingle)))
    return (
        items.select(item_key, _words())
        .distinct()
        .withColumn("width", least(array_size("words"), lit(shingle_words)))
        .select("item", "width", evaluate_once(shingles).alias("shingles"))
        .withColumn("size", array_size("shingles"))
        .where(size > 0)
        .withColumns({"needed": min_overlap(size), "partition": _size_partition(size)})
        .withColumn("sketch", F.slice(hashes, 1, sketch_length))
        .withColumn("sure_hits", array_size("sketch") - (size - col("needed")))
    )


def _explode_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into one row per ``shingle``, with its ``hash`` and size ``partition``."""
    return (
        documents.select("document", _words())
        .withColumn("partition", _size_partition(array_size("words")))
        .withColumn("width", explode(lit(widths)))
        .withColumn("start", explode(_shingle_starts()))
        .select(
            "document", "partition", _shingle(col("start"), widths).alias("shingle")
        )
        .withColumn("hash", evaluate_once(xxhash64("shingle")))
    )


def _sketch_documents(
    documents: DataFrame, widths: list[int], item_partitions: list[Row]
) -> DataFrame:
    """Return one row per sketch ``hash``. Duplicates are kept, as they can only add candidates."""
    max_hashes = [
        max(
            (
                stats.ceiling
                for stats in item_partitions
                if stats.needed <= 2**partition
            ),
            default=None,
        )
        for partition in range(SIZE_PARTITIONS)
    ]
    max_hash = get(lit(max_hashes).cast("array<long>"), "partition")
    shingles = _explode_shingles(documents, widths)
    return shingles.where(col("hash") <= max_hash).select("document", "hash")
