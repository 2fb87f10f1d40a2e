"""Test top-k words, pruned using bounds on partial counts, against a full word count."""

import random
from collections import Counter

import pytest

from forecourt.functions.words import ascii_words
from forecourt.operators.band_words import rank_words, word_counts
from forecourt.operators.top_words import contenders, top_words
from forecourt.sources.workspace import stage
from tests.support import make_df, measured_stages, rows

SCHEMA = "city string, description string"


def generate_skewed_text(rng: random.Random, num_words: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.3))}" for _ in range(num_words))


def compute_expected_top_words(records: list[tuple], k: int) -> list[tuple]:
    expected = []
    for city in sorted(
        {city for city, _ in records}, key=lambda city: (city is not None, city)
    ):
        counts = Counter(
            w
            for row_city, text in records
            if row_city == city
            for w in (text or "").split()
        )
        top_k = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
        expected += sorted(
            (city, word, count, rank) for rank, (word, count) in enumerate(top_k, 1)
        )
    return expected


@pytest.mark.parametrize(
    ("leaders", "held_counts"), [(1, 10), (6, 300), (1_000, 10**6)]
)
def test_top_words_match_full_count(spark, setting, leaders, held_counts):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(1)
    records = [
        (rng.choice(["Reno", "", None]), generate_skewed_text(rng, 20))
        for _ in range(400)
    ]
    # "steady" ranks first overall but not in any single batch. In Ely, hundreds of words tie.
    records += [("Elko", f"steady {f'burst{n // 10} ' * 9}") for n in range(200)]
    records += [("Ely", f"tie{n}") for n in range(300)] + [
        ("Mute", None),
        ("Few", "one"),
    ]
    actual_df = top_words(
        make_df(spark, records, SCHEMA), ["city"], ascii_words, 3, leaders, held_counts
    )
    assert rows(actual_df) == compute_expected_top_words(records, 3)


def test_word_remains_candidate_when_upper_bound_ties(spark):
    first_partial = [
        ("g", None, 9, 2),
        ("g", "a", 9, 2),
        ("g", "b", 7, 2),
        ("g", "c", 6, 2),
    ]
    second_partial = [
        ("g", None, 3, 2),
        ("g", "d", 3, 2),
        ("tied", None, 4, 4),
        ("tied", "a", 4, 4),
    ]
    partials_df = make_df(
        spark,
        first_partial + second_partial,
        "group string, word string, count bigint, floor bigint",
    )
    candidates = dict(contenders(partials_df, k=1).collect())
    assert sorted(candidates["g"]) == ["a", "b"] and candidates["tied"] is None


def test_large_groups_shuffle_far_fewer_bytes_than_full_count(spark):
    rng = random.Random(2)
    records = [(f"c{n % 3}", generate_skewed_text(rng, 60)) for n in range(6_000)]
    texts_df = stage(make_df(spark, records, SCHEMA))
    with measured_stages(spark) as top_k_stages:
        actual = rows(top_words(texts_df, ["city"], ascii_words))
    with measured_stages(spark) as full_count_stages:
        assert actual == rows(
            rank_words(word_counts(texts_df, ["city"], ascii_words), ["city"])
        )
    shuffle_bytes = [
        sum(s.shuffleWriteBytes() for s in stages)
        for stages in (top_k_stages, full_count_stages)
    ]
    assert 0 < 20 * shuffle_bytes[0] < shuffle_bytes[1]
