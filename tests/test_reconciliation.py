"""Tests for reconciling versions of tables and reports."""

import math

import pytest

from forecourt.operators.reconciliation import reconcile
from forecourt.plans.quality.versions import reconcile_reports
from tests.support import make_df, listing, rows

SCHEMA = "key string, mean double, words array<string>, names array<string>"


def test_reconcile_statuses_with_tolerance_array_order_and_nulls(spark):
    left = [
        ("a", 1.0, ["x", "y"], ["x", "y"]),
        ("b", 1.0, [], []),
        ("c", None, None, []),
    ]
    right = [
        ("a", 1.01, ["y", "x"], ["y", "x"]),
        ("b", 1.02, ["x"], []),
        ("c", 0.0, None, []),
    ]
    left += [("d", 1.0, [], []), (None, math.nan, [], None)]
    right += [("D ", None, None, None), (None, math.nan, [], None)]
    dfs = make_df(spark, left, SCHEMA), make_df(spark, right, SCHEMA)
    assert rows(reconcile(*dfs, ["key"], 0.015, ["words"]).drop("left", "right")) == [
        (None, "equal", []),
        ("D ", "right_only", []),
        ("a", "different", ["names"]),
        ("b", "different", ["mean", "words"]),
        ("c", "different", ["mean"]),
        ("d", "left_only", []),
    ]


def test_mismatched_rows_are_stored_with_both_sides(spark, tmp_path):
    # Only the left version validates engines, and only the right treats "NULL" as a missing name.
    listings = [
        listing(),
        listing(horsepower="0", price="20000"),
        listing(model_name="NULL"),
    ]
    source_df = make_df(spark, [*listings, listing(model_name="Ka")])
    versions = {"model_stats": "model_stats_null_tokens"}
    assert rows(
        reconcile_reports(spark, source_df, str(tmp_path), versions).drop("report")
    ) == [
        (["Ford", "Focus"], "different", ["avg_price", "listing_count", "max_price"]),
        (["Ford", "Ka"], "equal", []),
        (["Ford", "NULL"], "left_only", []),
    ]
    stored_df = spark.read.parquet(str(tmp_path / "model_stats"))
    assert rows(
        stored_df.select("model_name", "left.avg_price", "right.avg_price")
    ) == [
        ("Focus", 10_000, 15_000),
        ("NULL", 10_000, None),
    ]
    with pytest.raises(ValueError, match="cannot be matched"):
        reconcile_reports(
            spark, source_df, str(tmp_path), {"model_stats": "price_band_report"}
        )
