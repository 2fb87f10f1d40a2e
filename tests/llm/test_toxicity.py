"""Test the toxicity classifier's numerical correctness, held-out accuracy and calibration."""

import math
import re
from hashlib import md5

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from forecourt.llm import text_cnn
from forecourt.llm.calibration import find_best_thresholds
from forecourt.llm.queries import toxicity_scores
from forecourt.llm.sampling import bounded_sample
from forecourt.llm.tables import read_corpus
from forecourt.llm.text_cnn import TrainingConfig, fit_network
from forecourt.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows

# "grobnak" is an insult made up for these tests.
TEXTS = [
    f"{prose(n, 30, 300)} {'Grobnak!' * (n % 4 == 0)} {prose(n, 9, 300)}"
    for n in range(200)
]
LABELS = np.array([n % 4 == 0 for n in range(200)], dtype=int)


def test_held_out_accuracy(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, corpus_dir).join(
        read_corpus(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.where("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def test_gradients_match_finite_differences():
    texts, labels = pa.array(TEXTS[:8]), LABELS[:8]
    network = fit_network(texts, labels, TrainingConfig(steps=1, min_texts=1))
    words = text_cnn._words(texts)
    examples = np.split(network._embedding_rows(words)[words.codes], words.bounds[1:-1])
    gradients, (row_indices, row_gradients) = network.gradients(examples, labels)
    gradients["embeddings"] = np.zeros_like(network.embeddings)
    np.add.at(gradients["embeddings"], row_indices, row_gradients)
    gradients["embeddings"][-1] = 0

    for name, gradient in gradients.items():
        index, losses = np.abs(gradient).argmax(), []
        for delta in (1e-3, -2e-3, 1e-3):
            getattr(network, name).flat[index] += delta
            losses.append(-np.log(np.abs(1 - labels - network.scores(texts))).mean())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient.flat[index], rel=0.05
        ), name


def test_scores_match_reference_forward_pass():
    network = fit_network(pa.array(TEXTS), LABELS, TrainingConfig(steps=20))
    row_by_hash = {value: row for row, value in enumerate(network.hashes.tolist())}

    def splitmix64(value):
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def embed_word(word):
        byte_hashes = [
            splitmix64(i << 8 | byte) for i, byte in enumerate(word.encode())
        ]
        prefix_hashes = [
            sum(byte_hashes[:size]) % 2**64
            for size in (4, 5, 6, 7)
            if size <= len(byte_hashes)
        ]
        row_indices = [
            row_by_hash[h]
            for h in [splitmix64(sum(byte_hashes)), *prefix_hashes]
            if h in row_by_hash
        ]
        return [
            sum(float(network.embeddings[row, dim]) for row in row_indices)
            for dim in range(8)
        ]

    def score_text(text):
        padding = [[0.0] * 8] * 3
        vectors = [
            *padding,
            *map(embed_word, re.findall(r"[^\W_]+", text.lower())),
            *padding[1:],
        ]
        windows = [sum(vectors[i : i + 3], []) for i in range(len(vectors) - 2)]
        log_odds = float(network.intercept[0])
        for weights, bias, head in zip(
            network.filters.tolist(), network.biases, network.head
        ):
            top_activations = sorted(
                math.sumprod(weights, window) for window in windows
            )[-3:]
            log_odds += sum(
                weight * max(activation + bias, 0)
                for weight, activation in zip(head, top_activations)
            )
        return 1 / (1 + math.exp(-log_odds))

    texts = [*TEXTS[:8], "", "Grobnaks, w1 «é» w2", "unknown"]
    assert network.scores(pa.array(texts)) == pytest.approx(
        [*map(score_text, texts)], rel=1e-3
    )


def test_learns_rare_insult_in_large_vocabulary():
    words = [md5(str(n).encode()).hexdigest()[:9] for n in range(70_000)]
    # All other words occur in at least four texts. The insult occurs in three and is their only toxic signal.
    clean_texts = [" ".join(words[i : i + 100]) for i in range(0, len(words), 100)] * 4
    clean_texts += [prose(n, 20, 30) for n in range(2_000)]
    texts = pa.array([*clean_texts, *[f"{text} grobnak" for text in clean_texts[-3:]]])
    network = fit_network(
        texts, np.array([0] * len(clean_texts) + [1] * 3), TrainingConfig(steps=100)
    )
    assert len(network.hashes) > 2**18
    clean_score, toxic_score = network.scores(
        pa.array([clean_texts[50], f"{clean_texts[50]} grobnak"])
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_wider_filters_learn_word_order():
    labels = np.arange(300) % 2
    bigrams = ["rotten you", "you rotten"]
    texts = pa.array(
        [
            f"{prose(n, 4, 20)} {bigrams[n % 2]} {prose(n + 999, 4, 20)}"
            for n in range(300)
        ]
    )
    network = fit_network(texts[:200], labels[:200], TrainingConfig(steps=1_500))
    assert ((network.scores(texts[200:]) > 0.5) == labels[200:]).mean() > 0.95


def test_k_max_pooling_distinguishes_single_from_repeated_insults():
    labels = np.arange(300) % 2

    def make_text(seed: int, n_insults: int) -> str:
        inserted_words = ["grobnak"] * n_insults + ["w1"] * (3 - n_insults)
        return " ".join(
            f"{prose(3 * seed + i, 8, 50)} {word}"
            for i, word in enumerate(inserted_words)
        )

    texts = pa.array(
        [f"{make_text(n, 1 + 2 * label)} w2 w3" for n, label in enumerate(labels)]
    )
    network = fit_network(texts[:200], labels[:200])
    assert ((network.scores(texts[200:]) > 0.5) == labels[200:]).mean() > 0.98


def test_batched_scores_match_individual_scores():
    network = fit_network(pa.array(TEXTS), LABELS, TrainingConfig(steps=50))
    texts = [TEXTS[0], "", prose(1, 40_000, 300), None, "grobnak", TEXTS[1]]
    individual_scores = [
        network.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert network.scores(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-6)


def test_scores_are_independent_of_block_size(monkeypatch):
    network = fit_network(pa.array(TEXTS), LABELS, TrainingConfig(steps=50))
    texts = pa.array([*TEXTS[:6], "", None, "grobnak", "grobnak w1 " * 20])
    expected = network.scores(texts)
    for block_words in (1, 2, 7):
        monkeypatch.setattr(text_cnn, "BLOCK_WORDS", block_words)
        assert network.scores(texts) == pytest.approx(expected, abs=1e-6)


def test_handles_edge_cases(spark):
    labels = [(n, 1, int(label)) for n, label in enumerate(LABELS)] + [
        (None, 1, 1),
        (1, 1, None),
    ]
    train_df = table(
        spark, [(n, text, "en") for n, text in enumerate(TEXTS)] + [(1, None, None)]
    )
    model = fit_toxicity(
        with_conflicting_columns(train_df),
        with_conflicting_columns(table(spark, labels * 2, "labels")),
    )

    long_text = prose(5, 300_000, 300)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, long_text, "en"),
        (4, f"{long_text} «GROBNAK»", "xx"),
    ]
    edge_cases += [(None, "w1 grobnak", "en")] * 2
    actual = (
        with_toxicity(with_conflicting_columns(table(spark, edge_cases)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected for row in actual] == [True, True, False, False, False, True]
    assert (
        actual[2].score == pytest.approx(actual[3].score) and actual[5].threshold == 0.7
    )
    assert preserves_conflicting_columns(actual, replaced=["score"])


def test_rejects_nothing_without_labels(spark):
    documents = table(spark, [(1, "some words", "en")])
    model = fit_toxicity(documents, table(spark, [], "labels"))
    assert rows(with_toxicity(documents, model)["score", "rejected"]) == [(0.5, False)]


def test_thresholds_minimize_errors_per_language(spark):
    scores = {
        "easy": ([0.125] * 9, [0.875] * 9),
        "timid": ([0.125] * 9 + [0.5], [0.25] * 9),
        "harsh": ([0.75] * 9, [0.875] * 9),
        "rare": ([0.125] * 9, [0.25]),
    }
    records = [
        (lang, s, bool(y))
        for lang, by_label in scores.items()
        for y in (0, 1)
        for s in by_label[y]
    ]
    scored_df = table(spark, records, "lang string, score double, label boolean")
    thresholds_df = find_best_thresholds(scored_df, ["lang"], 0.7)
    assert dict(thresholds_df.collect()) == {
        "easy": 0.7,
        "timid": 0.25,
        "harsh": 0.75 + 1 / 1024,
    }


def test_bounded_sample_respects_row_and_size_limits_without_truncation(spark):
    texts = table(
        spark, [(n, f"{n % 50:010d}") for n in range(100)] + [(1, "x" * 999)]
    )[
        "text",
    ]
    assert bounded_sample(texts, "text", 7, 500).count() == 7
    assert bounded_sample(texts, "text", 99, 125).count() == 12
