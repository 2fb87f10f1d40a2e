"""Test URL rules on hand-written cases, and character n-gram models against a reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.queries import URL_RULES
from forecourt.llm.url_filter import (
    Rule,
    _extract_ngrams,
    fit_url_model,
    judge_urls,
    apply_url_rules,
)
from tests.llm.support import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tests.support import rows

# Synthetic URLs for these tests.
RNG = random.Random(0)
BENIGN_URL_TEMPLATES = [
    f"{RNG.choice(['news', 'docs'])}.{{}}/article/{RNG.randrange(999)}"
    for _ in range(150)
]
SPAM_URL_TEMPLATES = [
    f"{RNG.choice(['casino', 'bets'])}-{RNG.randrange(99)}.{{}}/win?é=1"
    for _ in range(150)
]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://M.Example.ORG/es/1?x=/y",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://com/de/a://b\n", "com", "/de/a://b\n", "com/de/", "block"),
        ("http://É.org?q=/", "É.org", "", None, None),
        ("http://a.com:80/fr/", "a.com:80", "/fr/", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = table(spark, [(n, case[0]) for n, case in enumerate(cases)], "pages").drop(
        "html"
    )
    assert [row[1:] for row in rows(apply_url_rules(pages, URL_RULES))] == cases


def log_likelihood(training_urls: list[str], url: str) -> float:
    def get_ngrams(text):
        symbols = (None,) * 5 + tuple(text.encode()) + (None,)
        return [
            [symbols[end - n : end + 1] for n in range(6)]
            for end in range(5, len(symbols))
        ]

    counts = Counter(
        ngram
        for text in training_urls
        for ngrams in get_ngrams(text)
        for ngram in ngrams
    )
    total = 0
    for ngrams in get_ngrams(url):
        probability = 1 / 257
        for ngram in ngrams:
            if successor_counts := {
                g: n for g, n in counts.items() if g[:-1] == ngram[:-1]
            }:
                denominator = sum(successor_counts.values()) + len(successor_counts)
                discounted_probs = {
                    g: n / denominator for g, n in successor_counts.items() if n >= 2
                }
                probability = (
                    discounted_probs.get(ngram, 0)
                    + (1 - sum(discounted_probs.values())) * probability
                )
        total += math.log(probability)
    return total / len(get_ngrams(url))


def test_scores_match_reference_and_probabilities_sum_to_one(spark):
    records = (
        [(url, "allow") for url in BENIGN_URL_TEMPLATES]
        + [(url, "block") for url in SPAM_URL_TEMPLATES]
        + [("x", None)]
    )
    train_df = table(spark, records, "url string, verdict string")
    model = fit_url_model(train_df)
    pruned = fit_url_model(train_df, max_grams=150).accepted
    assert 0 < len(pruned.grams) <= 150 < len(model.accepted.grams)
    urls = ["news.x/win", "", "bets-1.{}/win?é"]
    expected = [
        log_likelihood(SPAM_URL_TEMPLATES, url)
        - log_likelihood(BENIGN_URL_TEMPLATES, url)
        for url in urls
    ]
    assert model.scores(pa.array(urls)).to_pylist() == pytest.approx(expected)
    for ngram in _extract_ngrams(pa.array(urls))[0]:
        successors = ngram & ~511 | np.arange(1, 258)
        for ngram_model in (model.accepted, pruned):
            assert np.exp(
                ngram_model.log_probabilities(successors)
            ).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [0, 150, 800])
def test_memory_limit_does_not_change_scores_or_verdicts(spark, setting, max_grams):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    records = [(url, "allow") for url in BENIGN_URL_TEMPLATES] + [
        (url, "block") for url in SPAM_URL_TEMPLATES
    ]
    train_df = table(spark, records, "url string, verdict string")
    full_model = fit_url_model(train_df)
    bounded_model = fit_url_model(train_df, max_grams)
    urls = [
        "news.x/win",
        "",
        "bets-1.{}/win?é",
        None,
        None,
        "win?é=1" * 200_000,
        *BENIGN_URL_TEMPLATES,
        *SPAM_URL_TEMPLATES,
    ]
    pages = with_conflicting_columns(table(spark, list(enumerate(urls)), "pages"))
    expected, actual = (
        judge_urls(pages, [], model).orderBy("page_id").collect()
        for model in (full_model, bounded_model)
    )
    scores = [row.score for row in actual]
    assert scores == pytest.approx([row.score for row in expected], abs=1e-9)
    reference_scores = [
        log_likelihood(SPAM_URL_TEMPLATES, url)
        - log_likelihood(BENIGN_URL_TEMPLATES, url)
        for url in urls[:3]
    ]
    assert scores[:3] == pytest.approx(reference_scores)
    assert [row.verdict for row in actual] == [row.verdict for row in expected]
    assert (
        bounded_model.threshold == full_model.threshold
        and preserves_conflicting_columns(actual, replaced=["score", "path"])
    )
    assert (
        max(len(bounded_model.accepted.grams), len(bounded_model.rejected.grams))
        <= max_grams
    )
    with pytest.raises(ValueError, match="judge_urls"):
        bounded_model.scores(pa.array(urls[:3]))


def test_model_classifies_unmatched_hosts_and_edge_cases(spark):
    urls = [url.format("good") for url in BENIGN_URL_TEMPLATES[:120]] + [
        url.format("bad") for url in SPAM_URL_TEMPLATES[:120]
    ]
    urls += [
        url.format("new")
        for url in BENIGN_URL_TEMPLATES[120:] + SPAM_URL_TEMPLATES[120:]
    ]
    records = [(n, f"https://{url}") for n, url in enumerate(urls)]
    records += [
        (300, None),
        (300, None),
        (301, ""),
        (302, "http://a.new/" + "win?é=1" * 200_000),
    ]
    pages = with_conflicting_columns(table(spark, records, "pages"))
    rules = [Rule("allow", "good"), Rule("block", "bad")]
    actual = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [row.verdict for row in actual[240:300]] == ["allow"] * 30 + ["block"] * 30
    assert len({(row.score, row.verdict) for row in actual[300:303]}) == 1
    assert actual[303].verdict == "block" and preserves_conflicting_columns(
        actual, replaced=["score", "path"]
    )


def test_blocks_nothing_without_blocked_examples(spark):
    pages = table(
        spark, [(1, "http://a.org/"), (2, "http://a.org/"), (3, "http://zzz/")], "pages"
    )
    assert rows(judge_urls(pages, URL_RULES)["verdict",]) == [("allow",)] * 3
