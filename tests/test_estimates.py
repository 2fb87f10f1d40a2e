"""Compare sketch-based and sample-based estimates with exact results."""

import math
import statistics
from collections import Counter
from datetime import date

import pytest

from forecourt.plans.bands.sql import ASCII_WORDS, word_counts_sql
from forecourt.plans.bands.vocabulary import approx_frequent_words
from forecourt.plans.prices import estimates
from forecourt.plans.prices.model_stats import model_stats_any_rows
from forecourt.plans.prices.sql import MODEL_STATS
from forecourt.plans.sql import select_valid_listings
from forecourt.plans.upkeep.scaling import DATASET_SIZES, write_scaled_datasets
from tests import awkward
from tests.support import listing, rows, run_sql, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory, data_root):
    """Write real rows plus a hot-key model whose VINs, prices and words exceed sketch capacity."""
    hot_key_listings = [
        listing(
            vin=f"{n:017}",
            price=str(1 + n * 7 % 19_001),
            description=f"r{n} w{n % 700} car",
        )
        for n in range(30_000)
    ]
    listings = (
        awkward.load_tables_with_edge_cases(data_root / "sf0.01")["listings"]
        + hot_key_listings
    )
    return write_tables(tmp_path_factory.mktemp("tables"), listings=listings)


@pytest.fixture(scope="module")
def prices(folder):
    statement = f"SELECT make_name, model_name, list(price) FROM {select_valid_listings()} GROUP BY ALL"
    return {
        (make, model): sorted(model_prices)
        for make, model, model_prices in run_sql(statement, folder)[1]
    }


def test_model_stats_any_rows_returns_subset_of_full_report(spark, folder):
    actual = rows(model_stats_any_rows(spark, folder))
    full_report = run_sql(MODEL_STATS, folder)[1]
    assert len({row[:2] for row in actual}) == 10 and all(
        row in full_report for row in actual
    )


def test_quantile_rank_error_is_within_one_percent(spark, folder, prices):
    actual = estimates.approx_price_quantiles(spark, folder).collect()
    assert len(actual) == len(prices)
    for make, model, group_size, *quantiles in actual:
        assert group_size == len(prices[make, model])
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = [
                rank
                for rank, price in enumerate(prices[make, model], 1)
                if price == value
            ]
            assert (
                min(abs(rank - probability * group_size) for rank in ranks)
                <= 0.01 * group_size + 1
            )


def test_distinct_vehicle_counts_are_within_five_percent(spark, folder, tmp_path):
    statement = f"""
        SELECT make_name, date_trunc('month', try_cast(listed_date AS DATE))::DATE AS listed,
               list(vin)
        FROM {select_valid_listings()}
        WHERE length(vin) = 17 AND listed_date LIKE '____-__-__' AND listed IS NOT NULL
        GROUP BY ALL"""
    vins = {
        (make, month): group_vins
        for make, month, group_vins in run_sql(statement, folder)[1]
    }

    def get_expected_count(make, start, end):
        monthly_vins = [
            vins[key] for key in vins if key[0] == make and start <= key[1] <= end
        ]
        return pytest.approx(len(set().union(*monthly_vins)), rel=0.05, abs=2)

    assert rows(estimates.approx_distinct_vehicles(spark, folder)) == [
        (
            make,
            month,
            len(group_vins),
            get_expected_count(make, month, month),
            get_expected_count(make, date.min, month),
        )
        for (make, month), group_vins in sorted(vins.items())
    ]
    sketches_df = estimates.write_vehicle_sketches(
        spark, f"{folder}/listings.parquet", str(tmp_path)
    )
    month_range = date(2024, 12, 1), date(2025, 2, 1)
    for make, vehicle_count in estimates.estimate_distinct_vehicles(
        sketches_df, *month_range
    ).collect():
        assert vehicle_count == get_expected_count(make, *month_range)


def test_frequent_word_counts_are_within_error_bound(spark, folder):
    exact_counts = run_sql(
        f"FROM {word_counts_sql(select_valid_listings(), ASCII_WORDS, 'price_band')}",
        folder,
    )[1]
    totals = Counter()
    for band, _, count, _ in exact_counts:
        totals[band] += count
    actual = {
        tuple(row[:2]): row for row in approx_frequent_words(spark, folder).collect()
    }
    for band, word, count, _ in exact_counts:
        if row := actual.pop((band, word), None):
            assert row.total_words == totals[band] and count >= 0.001 * totals[band]
            assert abs(row.approx_count - count) <= 0.001 * totals[band]
        else:
            assert count < 0.002 * totals[band]
    assert not actual


def test_sample_means_approximate_population_means(spark, folder, prices):
    actual = estimates.sampled_model_stats(spark, folder).collect()
    assert len(actual) == len(prices)
    for make, model, group_size, sample_size, sample_mean in actual:
        model_prices = prices[make, model]
        tolerance = (
            4 * statistics.pstdev(model_prices) / math.sqrt(50)
            if group_size > 50
            else 1e-6
        )
        assert (group_size, sample_size) == (len(model_prices), min(group_size, 50))
        assert abs(sample_mean - statistics.fmean(model_prices)) <= tolerance


def test_scaled_datasets_match_target_sizes_and_are_nested_subsets(
    spark, data_root, tmp_path
):
    source = str(data_root / "sf0.001" / "listings.parquet")
    sizes = rows(
        write_scaled_datasets(spark, source, str(tmp_path), [30, 125, 200], seed=3)
    )
    original = Counter(spark.read.parquet(source).collect())
    sum_squared_counts = sum(count**2 for count in original.values())
    assert [size[:2] for size in sizes] == [
        (percent, original.total()) for percent in DATASET_SIZES
    ]
    for percent, input_rows, row_count in sizes:
        sample_fraction = percent % 100 / 100
        tolerance = 6 * math.sqrt(
            sum_squared_counts * sample_fraction * (1 - sample_fraction)
        )
        assert abs(row_count - input_rows * percent / 100) <= tolerance

    scaled = {
        percent: Counter(
            spark.read.parquet(f"{tmp_path}/size_percent={percent}").collect()
        )
        for percent in (30, 125, 200)
    }
    assert scaled[30] < original < scaled[125] < scaled[200] == original + original
    assert all(
        scaled[size[0]].total() == size[2] for size in sizes if size[0] in scaled
    )
