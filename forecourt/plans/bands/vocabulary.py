"""Word frequency analysis of listing descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    split,
    when,
)

from forecourt.functions.market import BANDS
from forecourt.functions.words import (
    TOKENIZERS,
    alpha_words,
    ascii_words,
    content_words,
)
from forecourt.operators.band_words import (
    BAND_KEYS,
    TOTALS_SENTINEL,
    rank_words,
    word_counts,
)
from forecourt.operators.cleaning import clean, get_source_columns
from forecourt.operators.cleaning_profiles import VALID_WITH_CITY
from forecourt.operators.ranking import top_rows
from forecourt.operators.top_words import top_words
from forecourt.sources.listings import Source, read_listings
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.tables import (
    CAR_FIELDS,
    MODEL_KEYS,
    read_table,
    repartition_small_input,
)
from forecourt.sources.workspace import (
    checkpoint,
    new_scratch_folder,
    short_lived_scratch,
)

WORDS_PER_MAKE = 10
DISTINCTIVE_WORDS = 20

# Minimum document frequency. Rarer words can appear associated with a band by chance.
MIN_WORD_LISTINGS = 20

# A sketch tracking this many words has a per-word error below 0.04% of all occurrences. A 0.15%
# threshold therefore includes every word above 0.2% and none below 0.1%.
TRACKED_WORDS = 10_000
FREQUENT_SHARE = 0.0015


@prevent_input_overwrite()
@short_lived_scratch()
def write_band_word_counts(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Write the count of every content word per city, year and price band."""
    columns = [*BAND_KEYS, "description"]
    raw = read_listings(spark, source, get_source_columns(VALID_WITH_CITY, columns))
    listings = clean(raw, columns, VALID_WITH_CITY)
    return write_table(word_counts(listings, BAND_KEYS, content_words), output)


def band_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price band report's full word counts, from which any top-k can be derived."""
    raw = read_table(spark, data_dir, "listings")
    return write_band_word_counts(spark, raw, new_scratch_folder(spark))


def top_words_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most frequent content words for each make and model."""
    listings = clean(
        read_table(spark, data_dir, "listings"), [*MODEL_KEYS, "description"]
    )
    ranked = rank_words(word_counts(listings, MODEL_KEYS, content_words), MODEL_KEYS)
    return ranked.select(*MODEL_KEYS, "word_rank", "word", "word_count")


def top_words_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent content words per make, pruning with per-task count bounds."""
    listings = clean(
        read_table(spark, data_dir, "listings"), ["make_name", "description"]
    )
    ranked = top_words(listings, ["make_name"], content_words, WORDS_PER_MAKE)
    return ranked.select("make_name", "word_rank", "word", "word_count")


def tokenizer_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every description word under each of the three tokenizers.

    No word contains a space, so descriptions are split on spaces once and the tokenizers run only
    on the distinct raw tokens.
    """
    texts = repartition_small_input(
        read_table(spark, data_dir, "listings").select("description")
    )
    raw_tokens = texts.select(explode(split("description", " ")).alias("piece"))
    word_arrays = [tokenizer(col("piece")) for tokenizer in TOKENIZERS.values()]
    count_exprs = [
        F.sum(when(col("rule") == index, col("count")).otherwise(0)).alias(
            f"{name}_count"
        )
        for index, name in enumerate(TOKENIZERS)
    ]
    return (
        raw_tokens.groupBy("piece")
        .count()
        .select("count", posexplode(array(*word_arrays)).alias("rule", "words"))
        .withColumn("word", explode("words"))
        .groupBy("word")
        .agg(*count_exprs)
    )


def distinctive_band_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price band's top twenty words by the share of their listings in that band.

    ``lift`` is the band's share of listings containing the word, over its share of all listings.
    """
    # Appending TOTALS_SENTINEL to every listing counts the size of each band in the same pass.
    distinct_words = coalesce(array_distinct(alpha_words(col("description"))), array())
    counts = checkpoint(
        _descriptions_by_band(spark, data_dir)
        .select(
            "price_band",
            explode(array_append(distinct_words, TOTALS_SENTINEL)).alias("word"),
        )
        .groupBy("word")
        .agg(
            count("*").alias("word_listings"),
            *[count_if(col("price_band") == band).alias(band) for band in BANDS],
        )
        .where(col("word_listings") >= MIN_WORD_LISTINGS)
        .unpivot(["word", "word_listings"], BANDS, "price_band", "band_listings")
        .where(col("band_listings") > 0)
    )
    share = col("band_listings") / col("word_listings")
    is_word = col("word") != TOTALS_SENTINEL
    band_shares = counts.where(~is_word).select("price_band", share.alias("band_share"))
    order_by = [share.desc(), desc("band_listings"), "word"]
    words = counts.where(is_word)
    return (
        top_rows(words, ["price_band"], order_by, DISTINCTIVE_WORDS, "word_rank")
        .join(band_shares, "price_band")
        .withColumn("lift", share / col("band_share"))
        .select(
            "price_band", "word_rank", "word", "band_listings", "word_listings", "lift"
        )
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each price band's frequent words, using one fixed-size sketch per band and task."""
    max_words = round(1 / FREQUENT_SHARE) * 2
    sketch = call_function(
        "approx_top_k", col("word"), lit(max_words), lit(TRACKED_WORDS)
    )
    return (
        _descriptions_by_band(spark, data_dir)
        .select("price_band", explode(ascii_words(col("description"))).alias("word"))
        .groupBy("price_band")
        .agg(sketch.alias("top"), count("*").alias("total_words"))
        .select(
            "price_band", inline("top").alias("word", "approx_count"), "total_words"
        )
        .where(col("approx_count") >= col("total_words") * FREQUENT_SHARE)
    )


def _descriptions_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "listings").select(*CAR_FIELDS, "description")
    return clean(repartition_small_input(raw), ["price_band", "description"])
