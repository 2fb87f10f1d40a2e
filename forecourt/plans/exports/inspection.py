"""Inspect raw exports: find malformed lines, infer column types and compare cleaning profiles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_size,
    bit_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    when,
)

from forecourt.functions.csv_text import unquoted
from forecourt.functions.numbers import INTEGER, NUMBER, to_number
from forecourt.functions.text import SPACE, matches, trimmed
from forecourt.operators.cleaning import parse, reject_reason
from forecourt.operators.cleaning_profiles import PROFILES, CleaningProfile
from forecourt.operators.model_groups import PROFILE_COLUMNS
from forecourt.sources.csv_lines import CsvLines, has_arity, classify_malformed_line
from forecourt.sources.tables import read_table
from forecourt.sources.text_files import FILE_KEYS

# Bit flag for each candidate type, narrowest first.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}


def malformed_lines(csv: CsvLines) -> DataFrame:
    """Return lines with invalid quoting or field counts, and which looser arity rules they pass."""
    return (
        csv.parse(PROFILE_COLUMNS)
        .where(classify_malformed_line().isNotNull())
        .select(
            *FILE_KEYS,
            "line_no",
            classify_malformed_line().alias("problem"),
            "field_count",
            has_arity("at_most").alias("passes_at_most"),
            has_arity("enough", PROFILE_COLUMNS).alias("passes_enough"),
        )
    )


def infer_column_types(csv: CsvLines) -> DataFrame:
    """Infer the narrowest type that fits all values of each named column, per folder.

    Only records whose field count matches their header are considered.
    """
    return column_types(csv.records((), arity="exact"), csv.headers).drop("position")


def column_types(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the inferred type and lowest ``position`` for each ``folder`` and ``column_name``.

    Values are aggregated by file and position before being joined to the column names.
    """
    # Grouping by the line-to-header join keys directly would keep a huge file in a single task.
    file_key = struct(*FILE_KEYS).alias("file")
    file_stats_df = (
        records_df.select(file_key, posexplode("fields").alias("position", "field"))
        .withColumn("value", unquoted(col("field")))
        .groupBy("file", "position")
        .agg(
            count("value").alias("values"),
            bit_and(_type_bits(col("value"))).alias("bits"),
        )
    )
    column_name = col("column_name")
    is_first_occurrence = array_position("header", column_name) == col("position") + 1
    columns_df = headers_df.select(
        "*", file_key, posexplode("header").alias("position", "column_name")
    )
    candidate_types = [
        when(bit_and("bits").bitwiseAND(bit) != 0, type_name)
        for type_name, bit in TYPE_BITS.items()
    ]
    return (
        columns_df.where((column_name != "") & is_first_occurrence)
        .join(file_stats_df, ["file", "position"], "left")
        .groupBy("folder", column_name)
        .agg(
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
            coalesce(F.sum("values"), lit(0)).alias("value_count"),
            F.min("position").alias("position"),
        )
    )


def compare_profiles(
    csv: CsvLines, profiles: Mapping[str, CleaningProfile]
) -> DataFrame:
    """Validate every record against all profiles in one pass and return one row per profile.

    ``contested_kept`` counts records that the profile keeps but another profile drops, and
    ``contested_dropped`` counts the reverse. ``contested_reasons`` lists the reasons for those
    drops as ``reason=count``, most frequent first.
    """
    columns = sorted(
        {name for profile in profiles.values() for name in profile.checked_columns}
    )
    records_df = parse(csv.records(columns), *profiles.values())
    reasons_by_profile = {
        name: when(
            has_arity(profile.arity, profile.checked_columns), reject_reason(profile)
        ).otherwise("field_count")
        for name, profile in profiles.items()
    }
    # Outcome combinations have low cardinality, so the data is small after this aggregation.
    outcome_counts_df = records_df.groupBy(
        array(*reasons_by_profile.values()).alias("verdicts")
    ).count()
    profile_names = lit(list(profiles))
    is_contested = array_size(array_compact("verdicts")).between(1, len(profiles) - 1)
    reason_counts_df = (
        outcome_counts_df.select(
            "count",
            when(is_contested, col("count")).alias("contested"),
            explode(map_from_arrays(profile_names, "verdicts")).alias(
                "profile", "reason"
            ),
        )
        .groupBy("profile", "reason")
        .agg(F.sum("count").alias("count"), F.sum("contested").alias("contested"))
    )
    is_valid = col("reason").isNull()
    contested_count = col("contested")
    reason_entry = struct(
        -contested_count,
        format_string("%s=%d", "reason", contested_count).alias("text"),
    )
    sorted_reasons = sort_array(
        collect_list(when(~is_valid & (contested_count > 0), reason_entry))
    )
    profile_stats_df = reason_counts_df.groupBy("profile").agg(
        F.sum("count").alias("record_count"),
        F.sum(when(is_valid, col("count"))).alias("kept_count"),
        F.sum(when(is_valid, contested_count)).alias("contested_kept"),
        F.sum(when(~is_valid, contested_count)).alias("contested_dropped"),
        array_join(sorted_reasons["text"], ", ").alias("contested_reasons"),
    )
    all_profiles_df = csv.lines.sparkSession.tvf.explode(profile_names).toDF("profile")
    return (
        all_profiles_df.join(profile_stats_df, "profile", "left").fillna(0).fillna("")
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export lines with invalid quoting, or too few or too many fields."""
    return malformed_lines(_read_exports(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each export column per folder, without sampling."""
    return infer_column_types(_read_exports(spark, data_dir))


def cleaning_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export records each of the eighteen profiles keeps and show where they disagree."""
    return compare_profiles(_read_exports(spark, data_dir), PROFILES)


def _read_exports(spark: SparkSession, data_dir: str) -> CsvLines:
    return CsvLines.from_table(read_table(spark, data_dir, "export_lines"))


def _type_bits(value: Column) -> Column:
    """Return a bitmask of the types compatible with a value, or null if the value is null."""
    int_bit, bigint_bit, double_bit, boolean_bit = TYPE_BITS.values()
    integer_text = when(matches(value, f"{SPACE}*+{INTEGER}{SPACE}*+"), trimmed(value))
    # The first three checks classify nearly every value without a cast.
    return (
        when(~matches(value, f"{SPACE}*+(?:{NUMBER}|(?i:true|false)){SPACE}*+"), 0)
        .when(matches(value, r"-?[0-9]{1,9}\.[0-9]*+"), double_bit)
        .when(matches(value, "-?[0-9]{1,9}"), int_bit | bigint_bit | double_bit)
        .when(~value.rlike("[0-9]"), boolean_bit)
        .when(
            integer_text.try_cast("int").isNotNull(), int_bit | bigint_bit | double_bit
        )
        .when(integer_text.try_cast("bigint").isNotNull(), bigint_bit | double_bit)
        .when(to_number(value).isNotNull(), double_bit)
        .when(value.isNotNull(), 0)
    )
