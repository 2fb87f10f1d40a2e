"""Shortlists: groups of models that shoppers saved to compare."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from forecourt.functions.reuse import evaluate_once
from forecourt.functions.text import trimmed
from forecourt.operators import model_groups
from forecourt.operators.cleaning import clean
from forecourt.operators.joins import skew_safe_join
from forecourt.operators.tolerance import ToleranceSpec
from forecourt.plans.engines.groups import model_profiles
from forecourt.sources.tables import read_table, repartition_small_input

# Long shortlists are split into blocks of this many members to parallelise pair generation.
BLOCK_MEMBERS = 64


def normalise_shortlists(shortlists: DataFrame) -> DataFrame:
    """Trim, deduplicate and sort each shortlist's members, and drop empty shortlists."""
    names = F.filter(
        transform("members", lambda name: trimmed(name)), lambda name: name != ""
    )
    normalised = repartition_small_input(shortlists).withColumn(
        "members", evaluate_once(sort_array(array_distinct(names)))
    )
    return normalised.where(array_size("members") > 0)


def explode_members(shortlists: DataFrame) -> DataFrame:
    """Explode shortlists into one row per ``shortlist_id`` and ``model_name``."""
    return normalise_shortlists(shortlists).select(
        "shortlist_id", explode("members").alias("model_name")
    )


def count_member_pairs(
    shortlists: DataFrame, block_size: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return the ``shortlist_count`` of each co-occurring pair, with ``model_a`` < ``model_b``.

    Identical shortlists are aggregated first. Each is then split into blocks, and the block pairs
    are repartitioned across the cluster so that no single task explodes a whole long shortlist.
    """

    def slice_block(start_col: str) -> Column:
        return F.slice("members", col(start_col), block_size)

    def explode_block_starts(start: Column) -> Column:
        return explode(sequence(start, size("members"), lit(block_size)))

    member_sets = (
        normalise_shortlists(shortlists)
        .where(size("members") > 1)
        .groupBy("members")
        .count()
    )
    return (
        member_sets.withColumn("start_a", explode_block_starts(lit(1)))
        .withColumn("start_b", explode_block_starts(col("start_a")))
        .select(
            "count",
            slice_block("start_a").alias("block_a"),
            slice_block("start_b").alias("block_b"),
        )
        .repartition(
            shortlists.sparkSession.sparkContext.defaultParallelism,
            "block_a",
            "block_b",
        )
        .withColumn("model_a", explode("block_a"))
        .withColumn("model_b", explode("block_b"))
        .where(col("model_a") < col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(F.sum("count").alias("shortlist_count"))
    )


def shortlist_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shortlist member to its engine and price profile, zero-filled if it has none."""
    measures = ["listing_count", "avg_hp", "avg_ed", "avg_price"]
    is_known = col("listing_count").isNotNull().alias("is_known")
    return (
        explode_members(read_table(spark, data_dir, "shortlists"))
        .join(model_profiles(spark, data_dir), "model_name", "left")
        .select("shortlist_id", "model_name", is_known, *measures)
        .fillna(0, measures)
    )


def shortlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shortlist's mean price and most powerful member, both by model and by listing.

    Members without a valid listing are skipped.
    """
    listings = clean(
        read_table(spark, data_dir, "listings"), model_groups.PROFILE_COLUMNS
    )
    normalised = listings.withColumn("model_name", trimmed("model_name"))
    models = model_groups.profile_models(normalised, rounded=False)
    return (
        skew_safe_join(
            explode_members(read_table(spark, data_dir, "shortlists")),
            models,
            ["model_name"],
        )
        .groupBy("shortlist_id")
        .agg(
            model_groups.member_names().alias("members"),
            F.sum("listing_count").alias("listing_count"),
            model_groups.price_by_model(rounded=False).alias("avg_price_by_model"),
            model_groups.price_by_listing(rounded=False).alias("avg_price_by_listing"),
            model_groups.most_powerful_model("avg_hp").alias("top_by_mean"),
            model_groups.most_powerful_model("max_hp").alias("top_by_peak"),
        )
    )


def shortlist_distinct_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct member set with its shortlist count and lowest shortlist ID."""
    return (
        normalise_shortlists(read_table(spark, data_dir, "shortlists"))
        .groupBy("members")
        .agg(
            get("members", 0).alias("group_model"),
            count("*").alias("shortlist_count"),
            F.min("shortlist_id").alias("first_shortlist_id"),
        )
    )


def shortlist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shortlist co-occurrences per model pair and flag the pairs with similar engines."""
    spec = ToleranceSpec(either_way=True)
    engines = model_profiles(spark, data_dir).select(
        "model_name", struct(*spec.features)
    )
    engine_a = col("engine_a")
    engine_b = col("engine_b")
    is_similar = spec.holds(engine_a, engine_b).eqNullSafe(True)
    return (
        count_member_pairs(read_table(spark, data_dir, "shortlists"))
        .join(engines.toDF("model_a", "engine_a"), "model_a", "left")
        .join(engines.toDF("model_b", "engine_b"), "model_b", "left")
        .withColumn(
            "similar_engine",
            when(engine_a.isNotNull() & engine_b.isNotNull(), is_similar),
        )
        .select("model_a", "model_b", "shortlist_count", "similar_engine")
    )
