"""A small convolutional text classifier (Kim, "Convolutional neural networks for sentence
classification", EMNLP 2014), with training and inference in NumPy.

A word vector is the sum of the embeddings of the word's hash and its stem hashes, so inflected
forms share parameters. Filters of several widths are convolved over the vectors, and each keeps its
top k responses in the whole text (k-max pooling: Kalchbrenner, Grefenstette and Blunsom, ACL 2014),
which distinguishes an isolated match from several. A logistic output layer combines the pooled
values. Text length is not a feature, so padding a text with benign words cannot dilute its score.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.arrays import find_sorted_indices, concat_ranges, text_slices
from forecourt.llm.words import ALPHANUMERIC_TRANSLATION, Words

STEM_BYTES = (4, 5, 6, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8
REACH = max(FILTER_WIDTHS)
PEAKS = 3

# Non-ASCII punctuation: Latin-1 symbols, general punctuation and CJK punctuation.
PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Number of words convolved per block, regardless of text length.
BLOCK_WORDS = 1 << 14

# Approximate chunk size in bytes for tokenizing and hashing texts.
PIECE_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        steps: number of gradient steps, each on a class-balanced batch of ``batch_texts`` texts.
            Learning rates decay to zero over the second half, so the last batches do not dominate.
        min_texts: minimum document frequency for a hash to get an embedding. Model size is
            therefore bounded by the size of the training set.
        prior_texts: weight of the class prior in each hash's initial embedding.
    """

    steps: int = 600
    batch_texts: int = 32
    filter_rate: float = 0.1
    embedding_rate: float = 0.3
    min_texts: int = 2
    prior_texts: float = 10.0
    seed: int = 0


@dataclass
class TextCnn:
    """The weights of a convolutional text classifier.

    Attributes:
        hashes: sorted vocabulary of hashes that have an embedding.
        embeddings: one row per hash, plus a final zero row for out-of-vocabulary hashes.
        filters: one row of ``REACH * DIMENSIONS`` weights per filter, zero beyond its width.
        biases: bias of each filter.
        head: output-layer weights for each filter's pooled values, from lowest value to highest.
        intercept: output-layer bias.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    head: np.ndarray
    intercept: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        words = _words(texts)
        vectors = self._vectors(self._embedding_rows(words))
        codes, offsets = _pad_sequences(words.codes, words.bounds)
        pooled = np.full((len(texts), *self.head.shape), -np.inf, dtype=np.float32)
        for start in range(0, offsets[-1], BLOCK_WORDS):
            responses = (
                self.filters
                @ _sliding_windows(vectors[codes[start:][: BLOCK_WORDS + REACH - 1]]).T
            )
            first_text = offsets.searchsorted(start, side="right") - 1
            splits = (
                offsets[
                    first_text + 1 : offsets.searchsorted(start + responses.shape[1])
                ]
                - start
            )
            for i, text_responses in enumerate(
                np.hsplit(responses, splits), first_text
            ):
                pooled[i] = np.partition(
                    np.hstack([pooled[i], text_responses]), -PEAKS
                )[:, -PEAKS:]
        return self._output(np.sort(pooled))[1]

    def _embedding_rows(self, words: Words) -> np.ndarray:
        return find_sorted_indices(self.hashes, words.hashes(STEM_BYTES)).astype(
            np.int32
        )

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        """Return one vector per word, plus a final zero vector for padding."""
        return np.pad(self.embeddings[rows.T].sum(axis=0), ((0, 1), (0, 0)))

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.biases[:, None], 0)
        logits = (activations * self.head).sum(
            axis=(1, 2), dtype=float
        ) + self.intercept
        return activations, 0.5 + 0.5 * np.tanh(logits / 2)

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[dict, tuple]:
        """Return mean log loss gradients: dense by parameter name, and sparse by embedding row.

        Each text is an array of the embedding row indices of its words.
        """
        rows = np.concatenate(texts)
        codes, offsets = _pad_sequences(
            np.arange(len(rows)), np.cumsum([0, *map(len, texts)])
        )
        windows = _sliding_windows(self._vectors(rows)[codes])
        responses = self.filters @ windows.T
        top_indices = _find_peak_indices(responses, offsets)
        activations, scores = self._output(
            responses[np.arange(len(responses))[:, None], top_indices]
        )

        logit_grads = ((scores - labels) / len(labels)).astype(np.float32)
        pooled_grads = logit_grads[:, None, None] * self.head * (activations > 0)
        dense_grads = {
            "filters": np.einsum("tfp,tfpw->fw", pooled_grads, windows[top_indices])
            * _build_filter_masks(),
            "biases": pooled_grads.sum(axis=(0, 2)),
            "head": np.tensordot(logit_grads, activations, 1),
            "intercept": logit_grads.sum(keepdims=True),
        }
        vector_grads = (pooled_grads[..., None] * self.filters[:, None]).reshape(
            -1, 1, DIMENSIONS
        )
        word_indices = codes[top_indices[..., None] + np.arange(REACH)].ravel()
        has_grad = (word_indices >= 0) & vector_grads.any(axis=(1, 2))
        return dense_grads, (rows[word_indices[has_grad]], vector_grads[has_grad])


def fit_network(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> TextCnn:
    """Train a network on in-memory texts.

    If either class has no examples, return a constant model that predicts the smoothed frequency
    of label 1.
    """
    rng = np.random.default_rng(config.seed)
    network = _init_network(*_compute_log_odds(texts, labels, config), rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        network.head[:] = 0
        network.intercept[:] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return network

    examples = []
    for chunk in text_slices(texts, PIECE_BYTES):
        words = _words(texts[chunk])
        rows = network._embedding_rows(words)
        examples += [
            (rows, codes) for codes in np.split(words.codes, words.bounds[1:-1])
        ]
    squared_grad_sums = {}
    for lr_scale in np.linspace(
        2, 0, config.steps, endpoint=False, dtype=np.float32
    ).clip(max=1):
        batch_indices = np.concatenate(
            [rng.choice(ids, config.batch_texts // 2) for ids in class_indices]
        )
        batch = [
            rows[codes] for rows, codes in (examples[index] for index in batch_indices)
        ]
        dense_grads, (rows, embedding_grads) = network.gradients(
            batch, labels[batch_indices]
        )
        # Use AdaGrad for the dense weights and plain SGD for the embeddings. SGD keeps updates
        # small for rare words, which would only overfit their texts.
        for name, gradient in dense_grads.items():
            squared_grad_sums[name] = squared_grad_sums.get(name, 1e-6) + gradient**2
            learning_rate = (
                lr_scale * config.filter_rate / np.sqrt(squared_grad_sums[name])
            )
            getattr(network, name)[:] -= learning_rate * gradient
        np.subtract.at(
            network.embeddings, rows, lr_scale * config.embedding_rate * embedding_grads
        )
        network.embeddings[-1] = 0
    return network


def _words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), PUNCTUATION, " ")
    return Words.of(normalized, ALPHANUMERIC_TRANSLATION)


def _pad_sequences(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad texts with code -1 so no window spans two texts and each has at least ``PEAKS`` windows."""
    pad_width = max(REACH - 1, PEAKS)
    padded_offsets = offsets + pad_width * np.arange(len(offsets))
    padded = np.full(padded_offsets[-1] + REACH - 1, -1, dtype=np.int32)
    padded[concat_ranges(padded_offsets[:-1] + pad_width, np.diff(offsets))] = codes
    return padded, padded_offsets


def _sliding_windows(vectors: np.ndarray) -> np.ndarray:
    return sliding_window_view(vectors.ravel(), REACH * DIMENSIONS)[::DIMENSIONS].copy()


def _find_peak_indices(responses: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of the top ``PEAKS`` responses per text and filter, lowest value first."""
    remaining, indices = responses.copy(), []
    for _ in range(PEAKS):
        indices.append(
            np.array(
                [a + remaining[:, a:b].argmax(axis=1) for a, b in pairwise(offsets)]
            )
        )
        remaining[np.arange(len(remaining)), indices[-1]] = -np.inf
    return np.dstack(indices[::-1])


def _build_filter_masks() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return np.arange(REACH * DIMENSIONS) < widths[:, None] * DIMENSIONS


def _compute_log_odds(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary hashes and each one's smoothed log odds ratio for label 1."""
    hashes = np.zeros(0, dtype=np.uint64)
    counts = np.zeros((0, 2), dtype=np.int32)
    for chunk in text_slices(texts, PIECE_BYTES):
        words = _words(texts[chunk])
        chunk_hashes, inverse = np.unique(words.hashes(STEM_BYTES), return_inverse=True)
        chunk_counts = np.zeros((len(chunk_hashes), 2), dtype=np.int32)
        for codes, label in zip(
            np.split(words.codes, words.bounds[1:-1]), labels[chunk]
        ):
            chunk_counts[inverse[codes], label] += 1
        merged = np.sort(
            np.concatenate(
                [hashes, chunk_hashes[find_sorted_indices(hashes, chunk_hashes) < 0]]
            )
        )
        merged_counts = np.zeros((len(merged), 2), dtype=np.int32)
        merged_counts[merged.searchsorted(hashes)] += counts
        merged_counts[merged.searchsorted(chunk_hashes)] += chunk_counts
        hashes, counts = merged, merged_counts

    in_vocab = (counts.sum(axis=1) >= config.min_texts) & (hashes != 0)
    class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    log_counts = np.log(counts[in_vocab] / class_priors + config.prior_texts)
    return hashes[in_vocab], log_counts[:, 1] - log_counts[:, 0]


def _init_network(
    hashes: np.ndarray, log_odds: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize random weights, with log odds in one dimension that one filter per width reads.

    Max pooling propagates gradients to only a few words per text, so a fully random network rarely
    selects the informative ones. Seeding it with the log odds favors them from the first step.
    """
    masks = _build_filter_masks()
    embeddings = rng.normal(0, 0.01, (len(hashes) + 1, DIMENSIONS)).astype(np.float32)
    embeddings[:-1, 0] = log_odds / (len(STEM_BYTES) + 1)
    embeddings[-1] = 0
    filters = (rng.normal(0, 0.1, masks.shape) * masks).astype(np.float32)
    filters[::FILTERS_PER_WIDTH, 0] = 1
    head = np.full((len(masks), PEAKS), 0.1 / PEAKS, dtype=np.float32)
    biases = np.zeros(len(masks), np.float32)
    intercept = np.zeros(1, np.float32)
    return TextCnn(hashes, embeddings, filters, biases, head, intercept)
