"""Listing deduplication and vehicle entity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from forecourt.functions.market import is_vin
from forecourt.functions.numbers import to_integer, to_number
from forecourt.operators.graph import connected_components, with_group_and_size
from forecourt.operators.joins import skew_safe_join
from forecourt.operators.ranking import top_row
from forecourt.sources.listings import Source, read_listings
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.tables import MODEL_KEYS, read_table
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch


@prevent_input_overwrite()
@short_lived_scratch()
def write_deduplicated(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write one raw row per listing ID, preferring the most days on market, then the lowest price.

    ``row_count`` and ``version_count`` are the total and distinct row counts for each ID.
    Versions are compared by hash so that full rows are shuffled only once.
    """
    raw = read_listings(
        spark, source, ["listing_id", "daysonmarket", "price", *MODEL_KEYS]
    )
    listings = raw.where(col("listing_id").isNotNull())
    row_hash = unhex(sha2(to_json(struct(*raw.columns)), 256))
    counts = (
        listings.groupBy("listing_id", row_hash)
        .count()
        .groupBy("listing_id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
    )
    sort_order = [
        to_integer("daysonmarket").desc_nulls_last(),
        to_number("price", "money").asc_nulls_last(),
        *map(asc_nulls_last, MODEL_KEYS),
        xxhash64(*raw.columns),
    ]
    deduplicated = top_row(listings, ["listing_id"], sort_order)
    return write_table(deduplicated.join(counts, "listing_id"), output)


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by ID so that repeated dumps and re-crawls do not inflate reports."""
    raw = read_table(spark, data_dir, "listings")
    return write_deduplicated(spark, raw, new_scratch_folder(spark)).select(
        "listing_id",
        "row_count",
        "version_count",
        to_integer("daysonmarket").alias("daysonmarket"),
        to_number("price", "money").alias("price"),
        *MODEL_KEYS,
    )


def assign_vehicle_ids(raw: DataFrame) -> DataFrame:
    """Assign each listing ID a ``vehicle_id``, the smallest listing ID for the same vehicle.

    Vehicles are the connected components of listings that share a VIN or photo. Each listing is
    linked only to the smallest ID with the same VIN or photo, so a stock photo on a million
    listings produces a million edges rather than one per pair.
    """
    listings = raw.where(col("listing_id").isNotNull())
    match_keys = array(
        when(is_vin("vin"), col("vin")), when(col("photo_key") != "", col("photo_key"))
    )
    listing_keys = listings.select(
        col("listing_id").alias("src"), posexplode(match_keys).alias("kind", "mark")
    ).where(col("mark").isNotNull())
    shared_keys = (
        listing_keys.groupBy("kind", "mark")
        .agg(F.min("src").alias("dst"), F.max("src").alias("last"))
        .where(col("dst") < col("last"))
        .drop("last")
    )
    components = connected_components(
        skew_safe_join(listing_keys, shared_keys, ["kind", "mark"])
    )
    linked_listings = components.withColumnRenamed("node", "listing_id")
    return (
        listings.select("listing_id")
        .distinct()
        .join(
            with_group_and_size(linked_listings, "listing_id", "vehicle_id"),
            "listing_id",
            "left",
        )
        .withColumn("vehicle_id", coalesce("vehicle_id", "listing_id"))
        .fillna({"group_size": 1})
    )


def same_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's vehicle ID and the number of listings for that vehicle."""
    return assign_vehicle_ids(read_table(spark, data_dir, "listings"))
