"""Tests for the ML models, evaluated on held-out listings."""

import random
from itertools import product

import numpy as np
import pytest

from forecourt.learning.band_guess import band_from_description
from forecourt.learning.fair_price import price_estimate
from forecourt.learning.horsepower import horsepower_imputation
from forecourt.learning.segments import engine_segments
from forecourt.learning.slow_sales import slow_sale_risk
from forecourt.learning.topics import description_topics, compute_topic_weights
from tests import awkward
from tests.support import make_df, listing, run_cases_concurrently, write_tables

PREDICTORS = [
    price_estimate,
    band_from_description,
    slow_sale_risk,
    horsepower_imputation,
]
KEYWORDS_BY_PRICE = {
    "5000": "rust dents worn cheap project tow spares noisy",
    "30000": "family roomy school safe seats boot practical sensible",
    "90000": "leather walnut champagne chauffeur bespoke massage crystal silk",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, data_root):
    rng = random.Random(1)
    outlier = listing(model_name="Rocket", horsepower="1e300", mileage="1e308")
    inputs = {
        "market": [
            *awkward.load_tables_with_edge_cases(data_root / "sf0.01")["listings"],
            outlier,
        ],
        "nothing to learn": [listing(listed_date="2025-08-01", description=None)],
        "nothing": [],
        "themes": [
            listing(price=price, description=" ".join(rng.choices(words.split(), k=12)))
            for price, words in [*KEYWORDS_BY_PRICE.items()] * 300
        ],
    }
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp("tables"), listings=listings)
        for name, listings in inputs.items()
    }
    data_dirs["plain market"] = str(data_root / "sf0.01")
    cases = [
        (query, name) for query in PREDICTORS for name in ("market", "nothing to learn")
    ]
    cases += [(engine_segments, name) for name in data_dirs]
    cases += [(description_topics, name) for name in ("themes", "nothing to learn")]
    return run_cases_concurrently(
        lambda case: case[0](spark, data_dirs[case[1]]).toPandas(), cases
    )


def split(results, query):
    pdf = results[query, "market"].result()
    return pdf, pdf[~pdf.held_out], pdf[pdf.held_out]


def median_relative_error(estimate, actual) -> float:
    return (abs(estimate - actual) / actual).median()


def test_price_estimates_beat_median_baseline(results):
    pdf, training, held_out = split(results, price_estimate)
    assert pdf.estimated_price.between(0.5, 2e6).all()
    baseline = median_relative_error(training.price.median(), held_out.price)
    assert (
        median_relative_error(held_out.estimated_price, held_out.price) < baseline / 3
    )


def test_band_predictions_beat_majority_class_baseline(results):
    pdf, training, held_out = split(results, band_from_description)
    assert set(pdf.predicted_band) == {"low", "medium", "high"}
    baseline = (held_out.price_band == training.price_band.mode()[0]).mean()
    assert (held_out.price_band == held_out.predicted_band).mean() > baseline + 0.25


def test_slow_listings_get_higher_risk_scores(results):
    pdf, _, held_out = split(results, slow_sale_risk)
    assert pdf.risk.between(0, 1).all()
    slow, quick = (
        held_out.risk[held_out.is_slow == label].to_numpy() for label in (True, False)
    )
    assert (slow[:, None] > quick).mean() > 0.72


def test_horsepower_estimates_beat_median_baseline(results):
    pdf, training, held_out = split(results, horsepower_imputation)
    assert (pdf.estimated_hp > 0).all() and np.isfinite(pdf.estimated_hp).all()
    assert pdf.filled_hp.equals(pdf.horsepower.fillna(pdf.estimated_hp))
    assert pdf.estimated_hp[pdf.model_name == "Rocket"].item() < 1_000
    baseline = median_relative_error(training.horsepower.median(), held_out.horsepower)
    assert (
        median_relative_error(held_out.estimated_hp, held_out.horsepower) < baseline / 3
    )


@pytest.mark.parametrize("query", PREDICTORS)
def test_every_listing_is_scored_when_training_set_is_empty(results, query):
    pdf = results[query, "nothing to learn"].result()
    assert len(pdf) == 1 and pdf.notna().all(axis=None)


def test_held_out_rows_do_not_leak_into_training(results):
    assert (
        results[horsepower_imputation, "nothing to learn"].result().estimated_hp.item()
        != 120
    )
    estimate = (
        results[price_estimate, "nothing to learn"].result().estimated_price.item()
    )
    assert estimate != pytest.approx(10_000, rel=0.1)
    assert results[
        slow_sale_risk, "nothing to learn"
    ].result().risk.item() == pytest.approx(0.5)


@pytest.mark.parametrize("name", ["plain market", "market", "themes"])
def test_engine_segments_are_compact(results, name):
    pdf = results[engine_segments, name].result()
    points = np.log(pdf[["horsepower", "engine_displacement"]].to_numpy())
    assigned_centroids = np.log(pdf[["centre_hp", "centre_ed"]].to_numpy())
    centroids = np.unique(assigned_centroids, axis=0)
    weights = pdf.listing_count.to_numpy()
    assert len(centroids) == pdf.segment.nunique() and pdf.segment.between(0, 7).all()
    sq_dist = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert np.allclose(
        sq_dist, ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    sq_dist_to_mean = ((points - np.average(points, axis=0, weights=weights)) ** 2).sum(
        axis=1
    )
    assert weights @ sq_dist <= 0.12 * (weights @ sq_dist_to_mean) + 1e-12


def test_segments_and_topics_are_empty_without_usable_input(results):
    assert results[engine_segments, "nothing"].result().empty
    empty_topics = results[description_topics, "nothing to learn"].result()
    assert empty_topics.empty
    assert list(empty_topics) == list(results[description_topics, "themes"].result())


def test_topics_recover_keywords_of_each_band(results):
    pdf = results[description_topics, "themes"].result()
    for band, words in zip(("low", "medium", "high"), KEYWORDS_BY_PRICE.values()):
        topics = pdf[pdf.price_band == band]
        is_match = topics.top_words.map(
            lambda top, vocab=words: set(top[:3]) <= set(vocab.split())
        )
        assert topics.weight.sum() == pytest.approx(1) and set(
            topics.listing_count
        ) == {300}
        assert topics.weight[is_match].sum() > 0.8


def test_topic_vocabulary_is_not_truncated(spark):
    words = ["".join(letters) for letters in product("bcdfghjklmnpqrs", repeat=3)]
    texts = [("low", text) for text in [*words, "a", None]]
    actual = compute_topic_weights(
        make_df(spark, texts, "band string, description string"), "band"
    ).collect()
    assert {row.listing_count for row in actual} == {len(words)} and len(words) > 3_000
    assert sum(row.weight for row in actual) == pytest.approx(1)
