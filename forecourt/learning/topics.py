"""Topic modelling of listing descriptions, using expectation maximisation (EM).

Words are hashed into buckets, so the model has a fixed size without truncating the vocabulary. Each
iteration scans every distinct text: tasks compute expected counts per topic, and Spark sums them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    get,
    lit,
    mode,
    pmod,
    posexplode,
    size,
    sort_array,
    transform,
)

from forecourt.functions.reuse import evaluate_once
from forecourt.functions.words import content_words
from forecourt.operators.cleaning import clean
from forecourt.operators.kernels import infer_topic_mixtures
from forecourt.sources.tables import read_table, repartition_small_input
from forecourt.sources.workspace import stage

NUM_TOPICS = 8
WORDS_PER_TOPIC = 10
NUM_HASH_BUCKETS = 1 << 18
NUM_ITERATIONS = 12

# Additive smoothing: the pseudo-count added to each bucket for every topic.
BUCKET_PRIOR = 1e-4


def compute_topic_weights(
    listings: DataFrame, group_key: str, num_topics: int = NUM_TOPICS, seed: int = 0
) -> DataFrame:
    """Fit a topic model on the ``description`` column, and return one row per group and topic.

    ``top_words`` describes the topic. ``weight`` is its mean proportion across the group's
    ``listing_count`` descriptions that contain words, so each group's weights sum to 1. Texts are
    deduplicated within each group for training, so that boilerplate does not become a topic.
    """
    words = evaluate_once(content_words(col("description"))).alias("words")
    tokenised = repartition_small_input(listings).select(group_key, words)
    buckets = sort_array(transform("words", _hash_bucket)).alias("slots")
    texts = stage(
        tokenised.where(size("words") > 0).groupBy(group_key, buckets).count()
    )

    expected_counts = np.random.default_rng(seed).gamma(
        1.0, size=(NUM_HASH_BUCKETS, num_topics)
    )
    for _ in range(NUM_ITERATIONS):
        expected_counts = _compute_expected_counts(texts, expected_counts)
    top_words = lit(_top_words(tokenised, expected_counts)).cast("array<array<string>>")
    model = _broadcast_model(texts, expected_counts)

    def infer_mixtures(buckets: pa.Array) -> pa.Array:
        return pa.array(
            list(infer_topic_mixtures(buckets, model.value)), pa.list_(pa.float64())
        )

    mixtures = arrow_udf(infer_mixtures, "array<double>")("slots")
    return (
        texts.select(group_key, "count", posexplode(mixtures).alias("topic", "share"))
        .groupBy(group_key, "topic")
        .agg(
            get(top_words, "topic").alias("top_words"),
            F.sum("count").alias("listing_count"),
            (F.sum(col("share") * col("count")) / F.sum("count")).alias("weight"),
        )
    )


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract eight topics from valid listings' descriptions, with their weights per price band."""
    raw = read_table(spark, data_dir, "listings")
    return compute_topic_weights(
        clean(raw, ["price_band", "description"]), "price_band"
    )


def _hash_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(NUM_HASH_BUCKETS))


def _broadcast_model(texts: DataFrame, expected_counts: np.ndarray):
    """Broadcast each topic's smoothed probability distribution over the hash buckets."""
    smoothed = expected_counts + BUCKET_PRIOR
    model = (smoothed / smoothed.sum(axis=0)).astype(np.float32)
    return texts.sparkSession.sparkContext.broadcast(model)


def _compute_expected_counts(
    texts: DataFrame, previous_counts: np.ndarray
) -> np.ndarray:
    """Run one EM iteration over all texts, and return the expected count per bucket and topic."""
    model = _broadcast_model(texts, previous_counts)
    shape = previous_counts.shape

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            infer_topic_mixtures(batch["slots"], model.value, totals)
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": indices, "share": totals.ravel()[indices]})

    partial_counts = texts.select("slots").mapInArrow(
        run_e_step, "cell long, share double"
    )
    indices, counts = partial_counts.groupBy("cell").sum("share").toArrow().columns
    model.destroy()
    return np.bincount(
        indices.to_numpy(), counts.to_numpy(), previous_counts.size
    ).reshape(shape)


def _top_words(tokenised: DataFrame, expected_counts: np.ndarray) -> list[list[str]]:
    """Return the most common word in each of a topic's most frequent and distinctive buckets."""
    relevance = expected_counts**2 / (
        expected_counts.sum(axis=1, keepdims=True) + BUCKET_PRIOR
    )
    top_buckets = np.argsort(-relevance.T, kind="stable")[:, :WORDS_PER_TOPIC]
    words = tokenised.select(explode("words").alias("word")).withColumn(
        "slot", _hash_bucket(col("word"))
    )
    candidates = words.where(col("slot").isin(top_buckets.ravel().tolist()))
    labels = dict(
        candidates.groupBy("slot").agg(mode("word", deterministic=True)).collect()
    )
    return [
        [labels[bucket] for bucket in buckets if bucket in labels]
        for buckets in top_buckets.tolist()
    ]
