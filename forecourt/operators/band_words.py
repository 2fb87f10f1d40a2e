"""Aggregate days on market and the most frequent description words per listing group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.means import mean_of, rounded_mean_of, total
from forecourt.functions.words import Tokenizer
from forecourt.operators.ranking import top_rows

BAND_KEYS = ("city", "year", "price_band")

# Cleaned columns required by a price band report.
BAND_COLUMNS = (*BAND_KEYS, "daysonmarket", "description")

# Tokenizers never emit an empty string, so it can mark the listing totals in a word count table.
TOTALS_SENTINEL = ""


def band_totals(listings: DataFrame, keys: Sequence[str] = BAND_KEYS) -> DataFrame:
    """Compute ``listing_count`` and ``days_sum`` per group. Both can be added and subtracted."""
    return listings.groupBy(*keys).agg(
        count("*").alias("listing_count"), F.sum("daysonmarket").alias("days_sum")
    )


def word_counts(
    listings: DataFrame, keys: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Count all occurrences of each description ``word`` per group, as ``word_count``."""
    return (
        _repartition_with_salt(listings.select(*keys, "description"), keys)
        .withColumn("word", explode(tokenizer(col("description"))))
        .groupBy(*keys, "word")
        .agg(count("*").alias("word_count"))
    )


def rank_words(counts: DataFrame, keys: Sequence[str], k: int = 3) -> DataFrame:
    """Return each group's k most frequent words with ``word_rank``, breaking ties alphabetically."""
    return top_rows(counts, keys, [desc("word_count"), "word"], k, "word_rank")


def count_words_and_listings(
    listings: DataFrame, keys: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Count words per group, adding a ``TOTALS_SENTINEL`` row with the listing count and ``days_sum``.

    This lets a single pass over the listings feed a full report. Counts are additive across batches.
    """
    words = array_append(
        coalesce(tokenizer(col("description")), array()), TOTALS_SENTINEL
    )
    days = when(col("word") == TOTALS_SENTINEL, zeroifnull("daysonmarket"))
    return (
        _repartition_with_salt(
            listings.select(*keys, "daysonmarket", "description"), keys
        )
        .withColumn("word", explode(words))
        .groupBy(*keys, "word")
        .agg(count("*").alias("word_count"), F.sum(days).alias("days_sum"))
    )


def summarise_counts(
    counts: DataFrame,
    keys: Sequence[str],
    k: int = 3,
    alphabetical: bool = False,
    rounded: bool = True,
) -> DataFrame:
    """Return ``listing_count``, ``avg_days`` and up to k ``top_words`` per group.

    Words are sorted by descending frequency unless ``alphabetical`` is set.
    """
    is_word = col("word") != TOTALS_SENTINEL
    listing_count = F.sum(when(~is_word, col("word_count")))
    avg_days = (rounded_mean_of if rounded else mean_of)(
        total("days_sum"), listing_count
    )
    ranked_words = sort_array(collect_list(when(is_word, struct("rank", "word"))))[
        "word"
    ]
    return (
        top_rows(counts, keys, [is_word, desc("word_count"), "word"], k + 1)
        .groupBy(*keys)
        .agg(
            listing_count.alias("listing_count"),
            avg_days.alias("avg_days"),
            (sort_array(ranked_words) if alphabetical else ranked_words).alias(
                "top_words"
            ),
        )
    )


def _repartition_with_salt(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate each group's listings, splitting skewed groups across several tasks.

    With many groups, map-side aggregation in file order sees few repeated (group, word) pairs and
    would shuffle a row for almost every word. The descriptions are far smaller than those rows.
    """
    # Rebalance on a hash: given the keys themselves, Spark would leave skewed groups unsplit to
    # avoid another shuffle for the count.
    return (
        listings.withColumn("_hash", xxhash64(*keys))
        .hint("rebalance", "_hash")
        .drop("_hash")
    )
