"""Score toxicity with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample of the labelled documents. Nothing else is sampled:
calibration uses the entire holdout set, and every text is scored without truncation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from forecourt.llm.arrays import pack_arrays, unpack_arrays
from forecourt.llm.calibration import find_best_thresholds
from forecourt.llm.columns import map_text_batches, join_lookup, with_struct_fields
from forecourt.llm.sampling import bounded_sample
from forecourt.llm.sharing import share
from forecourt.llm.text_cnn import PIECE_BYTES, TextCnn, TrainingConfig, fit_network
from forecourt.sources.workspace import stage

# Fallback threshold for languages with too few labelled documents to calibrate.
DEFAULT_THRESHOLD = 0.7

# One in this many labelled documents is held out from training to calibrate the thresholds.
CALIBRATION_ONE_IN = 8

MAX_EXAMPLES = 12_000
MAX_EXAMPLE_BYTES = 32 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a lookup table of the ``threshold`` for each calibrated ``lang``."""

    network: Broadcast[TextCnn]
    thresholds: DataFrame


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train and calibrate a model on documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Training uses deduplicated, untruncated texts: at most ``max_examples`` (up to half per class)
    and ``max_example_bytes`` in total. Null ids and labels are ignored, and a document or text with
    conflicting labels counts as toxic. If either class has no examples, the score is constant.
    """
    is_toxic = col("toxic").cast("boolean")
    doc_labels = (
        labels.where(is_toxic.isNotNull())
        .groupBy("doc_id")
        .agg(F.max(is_toxic).alias("label"))
    )
    doc_labels = stage(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    is_holdout = (
        pmod(xxhash64(col("doc_id").cast("long")), lit(CALIBRATION_ONE_IN)) == 0
    )

    train_df = _sample_training_examples(
        documents, doc_labels.where(~is_holdout), max_examples, max_example_bytes
    )
    network = share(documents.sparkSession, _fit_on_executor(train_df, config))

    scored_df = documents.where(is_holdout).select(
        "doc_id", "lang", _score_column(network)
    )
    thresholds = find_best_thresholds(
        scored_df.join(doc_labels, "doc_id"), ["lang"], DEFAULT_THRESHOLD
    )
    return ToxicityModel(network, stage(thresholds))


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity ``score``, the ``threshold`` for the row's ``lang`` and a ``rejected`` flag.

    The score ranges from 0 to 1 and depends only on the full text; all texts without words get the
    same score. Null or uncalibrated languages use ``DEFAULT_THRESHOLD``, and a score at or above
    the threshold is rejected. Rows are scored independently, so duplicates are preserved. Existing
    columns with these three names are overwritten, and empty input produces no rows.
    """
    scored_df = with_struct_fields(documents, struct(_score_column(model.network)))
    joined_df = join_lookup(
        scored_df, col("lang"), model.thresholds.withColumnRenamed("lang", "key")
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined_df.withColumns(
        {"threshold": threshold, "rejected": col("score") >= threshold}
    )


def _score_column(network: Broadcast[TextCnn]) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.value.scores(texts))

    return map_text_batches(score_batch, "text", "double", PIECE_BYTES).alias("score")


def _sample_training_examples(
    documents: DataFrame, doc_labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ids before joining to the documents, so that only sampled texts are shuffled."""
    hash_ordered_df = doc_labels.orderBy(xxhash64(lit("sample"), "doc_id"), "doc_id")
    toxic_df, clean_df = (
        hash_ordered_df.where(condition).limit(max_rows // 2)
        for condition in ("label", "NOT label")
    )
    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    sampled_df = documents.select("doc_id", text).join(
        broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    return bounded_sample(
        stage(sampled_df.select("text", "label")), "text", max_rows, max_bytes
    )


def _fit_on_executor(train_df: DataFrame, config: TrainingConfig) -> TextCnn:
    """Train on the bounded sample on an executor and collect only the weights to the driver."""

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("text").combine_chunks()
        labels = examples["label"].to_numpy().astype(int)
        network = fit_network(examples["text"].chunk(0), labels, config)
        return pa.table({"weights": [pack_arrays(vars(network))]})

    weight_rows = train_df.groupBy().applyInArrow(fit, "weights binary").collect()
    if not weight_rows:
        return fit_network(pa.array([], pa.string()), np.zeros(0, dtype=int), config)
    return TextCnn(**unpack_arrays(weight_rows[0].weights))
