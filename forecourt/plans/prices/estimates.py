"""Approximate aggregations using sketches and samples, with fixed memory per group."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from forecourt.functions.market import is_vin
from forecourt.operators.cleaning import clean
from forecourt.operators.sampling import sample_per_group, with_sample_key
from forecourt.sources.listings import Source, read_listings
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.tables import CAR_FIELDS, MODEL_KEYS, read_table
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

SAMPLE_SIZE = 50


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 10th, 50th and 90th price percentiles per make and model."""
    listings = clean(read_table(spark, data_dir, "listings"), [*MODEL_KEYS, "price"])
    quantiles = percentile_approx(
        "price", list(PERCENTILES.values()), QUANTILE_ACCURACY
    )
    return listings.groupBy(*MODEL_KEYS).agg(
        count("*").alias("listing_count"),
        *[quantiles[i].alias(name) for i, name in enumerate(PERCENTILES)],
    )


@prevent_input_overwrite()
@short_lived_scratch()
def write_vehicle_sketches(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Write a mergeable HyperLogLog ``sketch`` of VINs per make and listing month."""
    raw = read_listings(spark, source, [*CAR_FIELDS, "listed_date", "vin"])
    listings = clean(raw.where(is_vin("vin")), ["make_name", "listed_date", "vin"])
    monthly_sketches = (
        listings.where(col("listed_date").isNotNull())
        .groupBy("make_name", trunc("listed_date", "month").alias("listed_month"))
        .agg(
            count("*").alias("listing_count"),
            hll_sketch_agg("vin", SKETCH_BITS).alias("sketch"),
        )
    )
    return write_table(monthly_sketches, output)


def estimate_distinct_vehicles(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Merge stored sketches to estimate distinct ``vehicles`` per make over a range of months."""
    return (
        sketches.where(col("listed_month").between(first_month, last_month))
        .groupBy("make_name")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles"))
    )


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct vehicle counts per make."""
    raw = read_table(spark, data_dir, "listings")
    sketches = write_vehicle_sketches(spark, raw, new_scratch_folder(spark))
    cumulative_window = Window.partitionBy("make_name").orderBy("listed_month")
    return sketches.select(
        "make_name",
        "listed_month",
        "listing_count",
        hll_sketch_estimate("sketch").alias("vehicles"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "vehicles_to_date"
        ),
    )


@prevent_input_overwrite()
@short_lived_scratch()
def write_model_sample(
    spark: SparkSession,
    source: Source,
    output: str,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Write a uniform sample of valid listings for each make and model."""
    columns = ["listing_id", *CAR_FIELDS]
    raw = read_listings(spark, source, columns).select(columns)
    listings = clean(with_sample_key(raw, seed), [*columns, "lot"])
    return write_table(sample_per_group(listings, MODEL_KEYS, size), output)


def sampled_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean price of each make and model from a stored sample of 50 listings."""
    raw = read_table(spark, data_dir, "listings")
    estimates = (
        write_model_sample(spark, raw, new_scratch_folder(spark))
        .groupBy(*MODEL_KEYS)
        .agg(count("*").alias("sample_count"), avg("price").alias("sample_avg_price"))
    )
    listing_counts = (
        clean(raw, MODEL_KEYS)
        .groupBy(*MODEL_KEYS)
        .agg(count("*").alias("listing_count"))
    )
    return listing_counts.join(estimates, list(MODEL_KEYS))
