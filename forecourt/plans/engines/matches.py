"""Matching of individual listings by engine similarity within a city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, try_divide

from forecourt.operators.cleaning import clean
from forecourt.operators.cleaning_profiles import VALID_WITH_CITY
from forecourt.operators.joins import skew_safe_join
from forecourt.operators.neighbourhoods import (
    cheapest_items,
    find_cheapest_neighbours,
    sum_over_neighbours,
)
from forecourt.operators.tolerance import ToleranceSpec
from forecourt.sources.tables import ENGINE_FIELDS, read_table
from forecourt.sources.workspace import stage

MAX_MATCHES = 3


def with_comparable_stats(listings: DataFrame) -> DataFrame:
    """Add the count and mean price of other listings with a similar engine, per city and year.

    Listings are pre-aggregated by engine, so common engines cost no more to match than rare ones.
    """
    spec = ToleranceSpec(ENGINE_FIELDS, scope=("city", "year"))
    join_keys = spec.position
    engines = stage(
        listings.groupBy(join_keys).agg(
            count("*").alias("offer_count"), F.sum("price").alias("price_sum")
        )
    )
    neighbour_totals = sum_over_neighbours(
        engines.select(join_keys), engines, spec, ["offer_count", "price_sum"]
    )
    comparable_count = col("offer_count") - 1
    return skew_safe_join(listings, neighbour_totals, join_keys).select(
        *listings.columns,
        comparable_count.alias("comparable_count"),
        try_divide(col("price_sum") - col("price"), comparable_count).alias(
            "comparable_price"
        ),
    )


def listing_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid listing with statistics on comparable cars of its city and model year."""
    columns = ["listing_id", "city", "year", "price", *ENGINE_FIELDS]
    listings = clean(read_table(spark, data_dir, "listings"), columns, VALID_WITH_CITY)
    return with_comparable_stats(listings).drop(*ENGINE_FIELDS)


def match_searches(
    searches: DataFrame, listings: DataFrame, k: int = MAX_MATCHES
) -> DataFrame:
    """Return the k cheapest listings that match each search's city, engine and budget.

    The budget filter only removes the most expensive matches, so it is applied last. This lets all
    searches for the same engine and city share one top-k result.
    """
    spec = ToleranceSpec(ENGINE_FIELDS, scope=("city",))
    join_keys = spec.position
    listings_with_id = listings.where(col("listing_id").isNotNull())
    candidates = stage(
        cheapest_items(listings_with_id, join_keys, "price", "listing_id", k)
    )
    query_engines = searches.select(join_keys).distinct()
    ranked = find_cheapest_neighbours(
        query_engines, candidates, spec, "price", "listing_id", k
    )
    budget = col("max_price")
    return (
        skew_safe_join(searches, ranked, join_keys)
        .where(budget.isNull() | isnan(budget) | (col("price") <= budget))
        .select("search_id", col("rank").alias("match_rank"), "listing_id", "price")
    )


def search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest valid listings matching each saved search."""
    columns = ["listing_id", "city", "price", *ENGINE_FIELDS]
    listings = clean(read_table(spark, data_dir, "listings"), columns, VALID_WITH_CITY)
    return match_searches(read_table(spark, data_dir, "engine_searches"), listings)
