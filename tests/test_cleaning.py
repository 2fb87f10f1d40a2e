"""Tests for which rows each cleaning profile accepts and rejects."""

import csv
import io

import pytest
from pyspark.sql.functions import col, collect_set, when

from forecourt.operators.cleaning import clean, parse, passes, get_rejected_rows
from forecourt.operators.cleaning_profiles import PROFILES
from forecourt.plans.exports.inspection import cleaning_profile_comparison
from forecourt.plans.quality.duplicates import write_deduplicated
from forecourt.plans.quality.validation import write_clean_listings, write_quarantine
from forecourt.plans.reports import MODEL_STATS
from tests.support import DEFAULT_LISTING, make_df, listing, rows, write_tables

FIELD_OVERRIDES_BY_CASE = {
    "none": {},
    "dollars": {"price": "$10,000"},
    "gap": {"price": "10 000"},
    "million": {"price": "1000000"},
    "minus": {"price": "-5000"},
    "free": {"price": "0"},
    "point": {"year": "2018.0"},
    "plus": {"year": "+2018"},
    "old": {"year": "1899"},
    "no_power": {"horsepower": None},
    "zero_power": {"horsepower": "0"},
    "units": {"engine_displacement": "2000 cc"},
    "length": {"make_name": "35.1 in"},
    "token": {"make_name": "NULL"},
    "padded_token": {"make_name": " null "},
    "blank": {"model_name": " "},
    "dot": {"city": "St. Louis"},
    "padded_city": {"city": "\tReno"},
    "silent": {"description": None},
}
EXPECTED_DROPPED_CASES = {
    "stats_validated": "million minus old no_power zero_power units length",
    "stats_any_engine": "million minus old no_power length",
    "stats_uncapped": "gap minus point plus old blank",
    "stats_uncapped_untrimmed": "gap minus point plus old",
    "stats_null_tokens": "gap million minus old no_power token padded_token",
    "stats_bare_null_tokens": "gap million minus old no_power token",
    "bands_validated": (
        "million minus point plus old no_power zero_power units length dot padded_city"
    ),
    "bands_any_engine": "million minus point plus old no_power length dot padded_city",
    "bands_lenient": "old",
    "bands_lenient_exact_fields": "old",
    "bands_null_tokens": "gap million minus plus old no_power token padded_token dot silent",
    "bands_any_car": "gap million minus plus old dot",
    "engines_validated": "million minus point plus old no_power zero_power units length",
    "engines_any_value": "million minus old no_power length",
    "engines_priced": "gap minus no_power zero_power units blank",
    "engines_no_surplus_fields": "gap minus no_power zero_power units blank",
    "engines_plain_price": "dollars gap minus no_power zero_power units blank",
    "engines_with_units": "million minus old no_power zero_power length blank",
}


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(
        spark,
        [
            listing(vin=name, **overrides)
            for name, overrides in FIELD_OVERRIDES_BY_CASE.items()
        ],
    )


def test_each_profile_drops_expected_cases(raw):
    agg_exprs = [
        collect_set(when(passes(profile), col("vin"))) for profile in PROFILES.values()
    ]
    accepted = dict(
        zip(PROFILES, parse(raw, *PROFILES.values()).agg(*agg_exprs).first())
    )
    dropped = {
        name: set(FIELD_OVERRIDES_BY_CASE).difference(cases)
        for name, cases in accepted.items()
    }
    assert dropped == {
        name: {"free", *cases.split()} for name, cases in EXPECTED_DROPPED_CASES.items()
    }


def test_union_of_valid_and_rejected_rows_equals_input(raw):
    profile = PROFILES["bands_null_tokens"]
    union_df = clean(raw, ["vin"], profile).union(
        get_rejected_rows(raw, profile).select("vin")
    )
    assert rows(union_df) == rows(raw.select("vin"))


def test_quarantine_stores_raw_rows_with_first_reject_reason(spark, tmp_path):
    invalid = listing(model_name="", price="free", year="19")
    quarantined = write_quarantine(
        spark, make_df(spark, [listing(), invalid]), str(tmp_path)
    ).collect()
    assert [row.reject_reason for row in quarantined] == ["missing_model_name"]
    assert invalid.items() <= quarantined[0].asDict().items()


def test_report_on_typed_table_matches_raw_input(spark, raw, tmp_path):
    typed_df = write_clean_listings(spark, raw, str(tmp_path))
    assert rows(MODEL_STATS(typed_df)) == rows(MODEL_STATS(raw))


def test_deduplication_keeps_entire_latest_row(spark, tmp_path):
    latest = listing(daysonmarket="30", description="newer")
    older_versions = [listing(vin="x"), listing(photo_key="x")]
    raw_df = make_df(spark, [*older_versions, latest, latest, listing(listing_id=None)])
    (actual,) = write_deduplicated(spark, raw_df, str(tmp_path)).collect()
    assert {
        **latest,
        "row_count": 4,
        "version_count": 3,
    }.items() <= actual.asDict().items()


def test_profile_comparison_counts_kept_rows_per_profile(spark, tmp_path):
    buffer = io.StringIO()
    records = [
        {**DEFAULT_LISTING, **overrides}.values()
        for overrides in FIELD_OVERRIDES_BY_CASE.values()
    ]
    csv.writer(buffer).writerows(
        [DEFAULT_LISTING, *records, [*DEFAULT_LISTING.values(), "surplus"]]
    )
    lines = [
        ("f", 1, line_no, line)
        for line_no, line in enumerate(buffer.getvalue().splitlines())
    ]
    result_df = cleaning_profile_comparison(
        spark, write_tables(tmp_path, export_lines=lines)
    )
    rows_by_profile = {row.profile: row for row in result_df.collect()}

    assert set(rows_by_profile) == set(PROFILES)
    for name, row in rows_by_profile.items():
        contested = len(EXPECTED_DROPPED_CASES[name].split()) + (
            PROFILES[name].arity in ("exact", "at_most")
        )
        assert row.record_count == len(FIELD_OVERRIDES_BY_CASE) + 1
        assert (row.kept_count, row.contested_dropped) == (
            len(FIELD_OVERRIDES_BY_CASE) - contested,
            contested,
        )
        assert row.contested_kept == row.kept_count - 1
    assert (
        rows_by_profile["bands_lenient_exact_fields"].contested_reasons
        == "bad_year=1, field_count=1"
    )
