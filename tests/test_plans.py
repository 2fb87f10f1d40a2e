"""Tests for physical plan properties that affect performance on a large cluster."""

import re

from pyspark.sql.functions import col, count, lit, md5, rand, when

from forecourt.functions.words import ascii_words
from forecourt.operators.band_words import word_counts
from forecourt.operators.joins import skew_safe_join, aggregate_for_skew_join
from forecourt.plans import reports
from forecourt.sources.tables import CAR_FIELDS, read_table


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def listings(spark, data_root):
    return read_table(spark, str(data_root / "sf0.001"), "listings")


def test_model_stats_prunes_columns_and_parses_each_once(spark, data_root, capsys):
    plan = get_query_plan(reports.MODEL_STATS(listings(spark, data_root)), capsys)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == set(CAR_FIELDS)
    assert re.search(r"PushedFilters: .*IsNotNull\(make_name\)", plan)
    assert len(re.findall(r"RLIKE\(price#", plan)) == 1


def test_top_words_limit_is_applied_before_shuffle(spark, data_root, capsys):
    plan = get_query_plan(reports.ALL_WORD_BANDS(listings(spark, data_root)), capsys)
    # The limit is 4: the top three words plus the group's listing count row.
    assert "row_number(), 4, Partial" in plan
    assert "Python" not in plan and "SinglePartition" not in plan


def test_word_counts_splits_skewed_group_across_tasks(spark, setting, capsys):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    df = spark.range(20_000, numPartitions=8).select(
        lit("Reno").alias("city"), md5(col("id").cast("string")).alias("description")
    )
    counts_df = word_counts(df, ["city"], ascii_words)
    assert len(counts_df.collect()) == 20_000
    assert re.search(r"Arguments: .*skewed", get_query_plan(counts_df, capsys))


def test_engine_similarity_uses_equi_join(spark, data_root, capsys):
    plan = get_query_plan(reports.CLOSED_GROUPS(listings(spark, data_root)), capsys)
    assert "Join" in plan and not re.search("Cartesian|NestedLoop|Python", plan)


def test_skewed_join_key_is_split_when_aggregates_cannot_be_broadcast(
    spark, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1_000)
    df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), rand(0).alias("value")
    )
    staged_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
    for joined_df in (
        staged_df,
        df.join(aggregate_for_skew_join(df, ["key"], count("*")), "key"),
    ):
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined_df, capsys)
