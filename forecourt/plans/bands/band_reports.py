"""Price band reports: listing counts, days on market and top description words per local market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit

from forecourt.operators.band_words import BAND_KEYS
from forecourt.operators.cleaning import clean, get_source_columns
from forecourt.operators.cleaning_profiles import VALID_WITH_CITY
from forecourt.operators.ranking import number_rows
from forecourt.plans.reports import (
    ALL_WORD_BANDS,
    ALPHA_WORD_BANDS,
    CONTENT_WORD_BANDS,
    run_listings_report,
)
from forecourt.sources.listings import Source, read_listings
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch


def price_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing count, mean days on market and top three words per city, year and price band.

    Listings are fully validated, every ASCII token is a word, and missing days default to -1.
    """
    return run_listings_report(spark, data_dir, ALL_WORD_BANDS)


def price_band_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report without stopwords, on listings with a price, a year and a plausible city."""
    return run_listings_report(spark, data_dir, CONTENT_WORD_BANDS)


def price_band_alpha_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report on alphabetic words, including groups with no words.

    Also writes the report as text and keeps the rejected rows.
    """
    return run_listings_report(
        spark, data_dir, ALPHA_WORD_BANDS, as_text=True, keep_rejected=True
    )


@prevent_input_overwrite()
@short_lived_scratch()
def write_numbered_band_stats(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Write band statistics with row numbers, globally sorted across the output files.

    The three means respectively fill missing days on market with -1, fill them with 0 or skip them.
    """
    columns = [*BAND_KEYS, "daysonmarket"]
    raw = read_listings(spark, source, get_source_columns(VALID_WITH_CITY, columns))
    days = col("daysonmarket")
    stats = (
        clean(raw, columns, VALID_WITH_CITY)
        .groupBy(*BAND_KEYS)
        .agg(
            count("*").alias("listing_count"),
            avg(coalesce(days, lit(-1))).alias("avg_days_sentinel"),
            avg(coalesce(days, lit(0))).alias("avg_days_zero"),
            avg(days).alias("avg_days_known"),
        )
    )
    return write_table(number_rows(stats, BAND_KEYS), output)


def sorted_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered band statistics showing how null handling affects mean days on market."""
    raw = read_table(spark, data_dir, "listings")
    return write_numbered_band_stats(spark, raw, new_scratch_folder(spark))
