"""Data quality audits of the cleaning rules. Each audit scans the raw listings once."""

import operator
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from forecourt.functions.market import CITY_RULES, is_city
from forecourt.functions.numbers import (
    INTEGER_STYLES,
    NUMBER_STYLES,
    to_integer,
    to_number,
)
from forecourt.functions.text import SPACE, is_present, trimmed
from forecourt.operators.cleaning import parse, build_validation_rules
from forecourt.operators.cleaning_profiles import VALID
from forecourt.plans.quality.validation import OPTIONAL_INTEGERS, UNKNOWN
from forecourt.sources.tables import TEXT_FIELDS, read_table

# Maps each audited rule to its reject reasons, in evaluation order.
AUDITED_RULES = {
    "names": ("missing_make_name", "missing_model_name"),
    "engine": ("bad_engine",),
    "price": ("bad_price",),
    "year": ("bad_year",),
    "make": ("bad_make",),
    "city": ("bad_city",),
}


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's raw price and its parsed value under each number style."""
    return read_table(spark, data_dir, "listings").select(
        "listing_id",
        col("price").alias("price_text"),
        *[to_number("price", style).alias(f"as_{style}") for style in NUMBER_STYLES],
    )


def coerce_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw value in each integer column and parse the value under each style."""
    parsed_columns = {
        f"as_{style}": to_integer("raw_text", style, UNKNOWN)
        for style in INTEGER_STYLES
    }
    return (
        read_table(spark, data_dir, "listings")
        .unpivot([], ["year", *OPTIONAL_INTEGERS], "column_name", "raw_text")
        .groupBy("column_name", "raw_text")
        .agg(count("*").alias("row_count"))
        .withColumns(parsed_columns)
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, blank, literal "NULL" and whitespace-padded values per text column."""
    text = col("text")
    is_padded = text.substr(1, 1).rlike(SPACE) | text.substr(-1, 1).rlike(SPACE)
    is_blank = is_padded & ~is_present(text, "blank")
    could_be_null_token = is_padded | (octet_length(text) == len("null"))
    counts = (
        read_table(spark, data_dir, "listings")
        .select(posexplode(array(*TEXT_FIELDS)).alias("position", "text"))
        .groupBy("position")
        .agg(
            count("*").alias("row_count"),
            count_if(text.isNull()).alias("null_count"),
            count_if(text == "").alias("empty_count"),
            count_if(is_blank).alias("blank_count"),
            count_if(could_be_null_token & ~is_present(text, "token")).alias(
                "token_count"
            ),
            count_if(is_padded & ~is_blank).alias("padded_count"),
        )
    )
    columns = spark.tvf.posexplode(lit(list(TEXT_FIELDS))).toDF(
        "position", "column_name"
    )
    return columns.join(counts, "position", "left").drop("position").fillna(0)


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that fail each rule, fail only that rule, and remain after it."""
    profile = replace(VALID, city_rule="strict")
    listings = parse(read_table(spark, data_dir, "listings"), profile)
    rules = build_validation_rules(profile)
    failure_bitmask = sum(
        when(reduce(operator.and_, [rules[reason] for reason in reasons]), 0).otherwise(
            1 << bit
        )
        for bit, reasons in enumerate(AUDITED_RULES.values())
    )
    failed = col("failed")

    def build_rule_metrics(bit: int, rule_name: str) -> Column:
        return struct(
            lit(bit + 1).alias("rule_no"),
            lit(rule_name).alias("rule_name"),
            count_if(failed.bitwiseAND(1 << bit) != 0).alias("failed_count"),
            count_if(failed == 1 << bit).alias("sole_count"),
            count_if(failed.bitwiseAND((2 << bit) - 1) == 0).alias("remaining_count"),
        )

    rule_metrics = array(
        *[build_rule_metrics(bit, name) for bit, name in enumerate(AUDITED_RULES)]
    )
    rule_results = listings.select(failure_bitmask.alias("failed"))
    return rule_results.agg(rule_metrics.alias("audits")).select(inline("audits"))


def city_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and raw spellings per trimmed city, and flag which city rules it passes."""
    return (
        read_table(spark, data_dir, "listings")
        .where(col("city").isNotNull())
        .groupBy("city")
        .count()
        .groupBy(trimmed("city").alias("city"))
        .agg(F.sum("count").alias("listing_count"), count("*").alias("spelling_count"))
        .withColumns({f"passes_{rule}": is_city("city", rule) for rule in CITY_RULES})
    )
