"""Tests for ordered group scans, with row limits low enough to split the skewed group."""

import math
import random
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from forecourt.operators import changes as feed
from forecourt.operators.ordered import OrderedGroups, total_before
from forecourt.operators.quantiles import median, quantile, rank_values
from forecourt.plans.bands.band_reports import write_numbered_band_stats
from forecourt.plans.upkeep.sql import PRICE_HISTORY
from forecourt.sources.tables import read_table
from forecourt.streaming.sql import STREAM_PRICE_DROPS, STREAM_TIME_TO_REMOVAL
from tests.support import assert_same_rows, change, make_df, run_sql, write_tables

SLICED_SCANS = {
    "periods": (lambda changes: changes, feed.price_periods, PRICE_HISTORY),
    "drops": (feed.asking_prices, feed.price_drops, STREAM_PRICE_DROPS),
    "removals": (
        feed.adds_and_removals,
        feed.pair_with_removals,
        STREAM_TIME_TO_REMOVAL,
    ),
}


def test_skewed_group_is_scanned_by_multiple_tasks(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(20_000).withColumn("key", lit("hot"))
    groups = OrderedGroups.of(df, ["key"], ["id"], task_rows=1_000)
    scanned_df = groups.scan(earlier=total_before(lit(1))).rows
    actual = scanned_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.earlier == row.id for row in actual) and len(actual) == 20_000
    assert len({row.task for row in actual}) > 4


def test_exact_quantiles_with_skewed_null_key(spark):
    rng = random.Random(1)
    sizes = {None: 3_000, "even": 10, "odd": 7, "single": 1}
    groups = {
        key: [float(rng.randrange(900)) for _ in range(n)] for key, n in sizes.items()
    }
    records = [(key, value) for key, values in groups.items() for value in values]
    counts_df = (
        make_df(spark, records, "key string, value double")
        .groupBy("key", "value")
        .count()
    )
    ranked_df = rank_values(counts_df, ["key"], "value", task_rows=200)
    result_df = ranked_df.groupBy("key").agg(median("value"), quantile("value", 0.25))
    expected = [
        (key, statistics.median(values), sorted(values)[math.ceil(len(values) / 4) - 1])
        for key, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("name", SLICED_SCANS)
def test_change_feed_scans_match_sql_with_skewed_listing(spark, tmp_path, name):
    rng = random.Random(2)

    def random_change(change_id):
        hours = rng.randrange(1_500)
        # A long period with no price changes or removals forces values to be forward-filled
        # across slices that have none of their own.
        is_stable = 300 < hours < 1_000
        change_type = rng.choice(["add", "update", "add" if is_stable else "remove"])
        price = "7" if is_stable else rng.choice(["5", "5.0", "6", "0", None])
        return change(
            change_id, rng.choice([1, change_id % 20]), change_type, hours, price=price
        )

    data_dir = write_tables(
        tmp_path, listing_changes=[random_change(n) for n in range(1_200)]
    )
    prepare, scan, reference_sql = SLICED_SCANS[name]
    result_df = scan(
        prepare(read_table(spark, data_dir, "listing_changes")), task_rows=100
    )
    assert_same_rows(result_df.collect(), run_sql(reference_sql, data_dir)[1])


def test_numbered_output_is_globally_sorted_across_part_files(
    spark, data_root, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_numbered_band_stats(
        spark, str(data_root / "sf0.001" / "listings.parquet"), str(tmp_path)
    )
    files = sorted(tmp_path.glob("part-*"))
    stored = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 4
    assert [row[0] for row in stored] == list(range(1, len(stored) + 1))
    assert [row[1:4] for row in stored] == sorted(row[1:4] for row in stored)
