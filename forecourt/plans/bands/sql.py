"""DuckDB reference SQL for the price band and word queries."""

from forecourt.plans.sql import (
    PRICE_BAND_EXPR,
    INTEGER_PATTERN,
    LENIENT_CITY_PATTERN,
    WHITESPACE_CHARS,
    STRICT_CITY_PATTERN,
    UNSIGNED_NUMBER_PATTERN,
    has_value,
    cast_to_int,
    number,
    rounded_mean,
    trim,
    select_valid_listings,
)

KEYS = "city, year, price_band"

ASCII_WORDS = (
    r"list_transform(regexp_extract_all(description, '\w+'), lambda w: lower(w))"
)
ALPHA_WORDS = r"""list_filter(regexp_extract_all(lower(description), '[\p{L}\p{N}_]+'),
                              lambda w: regexp_full_match(w, '[a-z]{2,}'))"""
CONTENT_WORDS = rf"""list_filter(
    list_transform(regexp_split_to_array(lower(description), '[{WHITESPACE_CHARS}]+'),
                   lambda w: regexp_replace(w, '^[^\pL\pN_]+|[^\pL\pN_]+$', '', 'g')),
    lambda w: regexp_full_match(w, '\pL\pL\pL+')
              AND w NOT IN ('and', 'for', 'our', 'the', 'with', 'your'))"""


def word_counts_sql(relation: str, words_expr: str, keys: str = KEYS) -> str:
    """Build a subquery for the count and rank of every word per group."""
    return f"""(
        SELECT {keys}, word, count(*) AS word_count,
               row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, word) AS word_rank
        FROM (SELECT {keys}, unnest({words_expr}) AS word FROM {relation}) GROUP BY {keys}, word)"""


def band_report_sql(
    source_sql: str,
    words_expr: str,
    keys: str = KEYS,
    word_order: str = "word_rank",
    join: str = "INNER",
    avg_days: str = rounded_mean("days"),
) -> str:
    """Build the price band report SQL over rows with the keys, ``days`` and ``description``."""
    return f"""
        WITH kept AS ({source_sql}), stats AS (
            SELECT {keys}, count(*) AS listing_count, {avg_days} AS avg_days
            FROM kept GROUP BY {keys}
        ), top AS (
            SELECT {keys}, list(word ORDER BY {word_order}) AS top_words
            FROM {word_counts_sql("kept", words_expr, keys)} WHERE word_rank <= 3 GROUP BY {keys})
        SELECT stats.*, coalesce(top_words, []) AS top_words
        FROM stats {join} JOIN top USING ({keys})"""


def validated_band_report_sql(relation: str, keys: str = KEYS) -> str:
    """Build the main price band report SQL over raw listings."""
    valid_rows_sql = f"""
        SELECT *, coalesce({cast_to_int("daysonmarket", INTEGER_PATTERN)}, -1) AS days FROM {select_valid_listings(relation)}
        WHERE {cast_to_int("year_text", INTEGER_PATTERN)} > 0 AND regexp_full_match(city, '{STRICT_CITY_PATTERN}')"""
    return band_report_sql(valid_rows_sql, ASCII_WORDS, keys, word_order="word")


def alpha_band_report_sql(relation: str, keys: str = KEYS) -> str:
    """Build the price band report SQL for alphabetic words over raw listings."""
    valid_rows_sql = f"""
        SELECT *, {PRICE_BAND_EXPR} AS price_band
        FROM (SELECT * REPLACE ({trim("city")} AS city, {cast_to_int("year", UNSIGNED_NUMBER_PATTERN)} AS year,
                                {number("price", "[$,]")} AS price),
                     coalesce({cast_to_int("daysonmarket", UNSIGNED_NUMBER_PATTERN)}, 0) AS days
              FROM {relation}
              WHERE {has_value("make_name")} AND {has_value("model_name")}
                AND {has_value("horsepower")} AND {has_value("engine_displacement")}
                AND {has_value("city")} AND {has_value("description")})
        WHERE price > 0 AND price < 1000000 AND year BETWEEN 1900 AND 2025
          AND regexp_full_match(city, '{STRICT_CITY_PATTERN}')"""
    return band_report_sql(valid_rows_sql, ALPHA_WORDS, keys, join="LEFT")


PRICE_BAND_REPORT = validated_band_report_sql("listings")

PRICE_BAND_CONTENT_WORDS = band_report_sql(
    f"""SELECT *, {PRICE_BAND_EXPR} AS price_band
        FROM (SELECT {trim("city")} AS city, {cast_to_int("year")} AS year, description,
                     {number("price", "[^0-9.]")} AS price,
                     coalesce({cast_to_int("daysonmarket")}, 0) AS days
              FROM listings)
        WHERE price > 0 AND year BETWEEN 1900 AND 2025
          AND regexp_full_match(city, '{LENIENT_CITY_PATTERN}')""",
    CONTENT_WORDS,
)

PRICE_BAND_ALPHA_WORDS = alpha_band_report_sql("listings")

SORTED_BAND_STATS = f"""
    SELECT row_number() OVER (ORDER BY {KEYS}) AS row_no, {KEYS}, count(*) AS listing_count,
           avg(coalesce(days, -1)) AS avg_days_sentinel, avg(coalesce(days, 0)) AS avg_days_zero,
           avg(days) AS avg_days_known
    FROM (SELECT *, {cast_to_int("daysonmarket")} AS days FROM {select_valid_listings()} WHERE city <> '')
    GROUP BY {KEYS}"""

BAND_WORD_COUNTS = f"""
    SELECT {KEYS}, word, word_count FROM {word_counts_sql(select_valid_listings(), CONTENT_WORDS)} WHERE city <> ''"""

TOP_WORDS_BY_MODEL = f"""
    SELECT make_name, model_name, word_rank::INTEGER AS word_rank, word, word_count
    FROM {word_counts_sql(select_valid_listings(), CONTENT_WORDS, "make_name, model_name")} WHERE word_rank <= 3"""

TOP_WORDS_BY_MAKE = f"""
    SELECT make_name, word_rank::INTEGER AS word_rank, word, word_count
    FROM {word_counts_sql(select_valid_listings(), CONTENT_WORDS, "make_name")} WHERE word_rank <= 10"""

TOKENIZER_VOCABULARY = f"""
    SELECT word, count(*) FILTER (rule = 'ascii') AS ascii_count,
           count(*) FILTER (rule = 'alpha') AS alpha_count,
           count(*) FILTER (rule = 'content') AS content_count
    FROM (SELECT 'ascii' AS rule, unnest({ASCII_WORDS}) AS word FROM listings
          UNION ALL SELECT 'alpha', unnest({ALPHA_WORDS}) FROM listings
          UNION ALL SELECT 'content', unnest({CONTENT_WORDS}) FROM listings)
    GROUP BY word"""

DISTINCTIVE_BAND_WORDS = f"""
    WITH cars AS {select_valid_listings()}, bands AS (
        SELECT price_band, count(*) / sum(count(*)) OVER () AS band_share
        FROM cars GROUP BY price_band
    ), words AS (
        SELECT price_band, word, count(*) AS band_listings,
               (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS word_listings
        FROM (SELECT price_band, unnest(list_distinct({ALPHA_WORDS})) AS word FROM cars)
        GROUP BY price_band, word)
    SELECT price_band,
           (row_number() OVER (
               PARTITION BY price_band
               ORDER BY band_listings / word_listings DESC, band_listings DESC, word
           ))::INTEGER AS word_rank,
           word, band_listings, word_listings, band_listings / word_listings / band_share AS lift
    FROM words JOIN bands USING (price_band) WHERE word_listings >= 20 QUALIFY word_rank <= 20"""
