"""Listing count, price range, mean price and model years per group, from partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    sort_array,
)

from forecourt.functions.means import merge_totals, rounded_mean_of, total
from forecourt.sources.tables import MODEL_KEYS

# Cleaned columns required to compute statistics per make and model.
STATS_COLUMNS = (*MODEL_KEYS, "price", "year")


def price_stats(listings: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute price statistics per group.

    Returns ``listing_count``, ``min_price``, ``max_price``, ``avg_price`` and ``years``.
    """
    return stats_from_totals(price_totals(listings, keys))


def price_totals(listings: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute mergeable partial aggregates, with ``price_total`` in place of the mean."""
    price_aggs = [
        count("*").alias("listing_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        total("price").alias("price_total"),
    ]
    if listings.isStreaming:
        years = sort_array(collect_set("year"))
        return listings.groupBy(*keys).agg(*price_aggs, years.alias("years"))
    # Using collect_set on the listings would make Spark sort them all. Grouping by year first
    # keeps the main pass a hash aggregation and leaves only one row per year to collect.
    yearly_totals = listings.groupBy(*keys, "year").agg(*price_aggs)
    return merge_price_totals(yearly_totals.withColumn("years", array("year")), keys)


def merge_price_totals(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates into one row per group, also computing any ``extra_aggs``."""
    return totals.groupBy(*keys).agg(
        F.sum("listing_count").alias("listing_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        merge_totals(col("price_total")).alias("price_total"),
        sort_array(array_distinct(flatten(collect_list("years")))).alias("years"),
        *extra_aggs,
    )


def stats_from_totals(totals: DataFrame) -> DataFrame:
    """Replace ``price_total`` with ``avg_price``, rounded to whole cents."""
    avg_price = rounded_mean_of(col("price_total"), col("listing_count"))
    return totals.withColumn("price_total", avg_price).withColumnRenamed(
        "price_total", "avg_price"
    )
