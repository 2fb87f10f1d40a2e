"""Impute missing horsepower with the median of the most similar listings that have a value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    struct,
    when,
)

from forecourt.functions.numbers import to_day, to_number
from forecourt.functions.text import is_present, trimmed
from forecourt.learning.examples import mark_held_out, get_training_rows
from forecourt.operators.quantiles import quantile, rank_values
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import stage

# Cohort grouping keys, from most to least specific. The first level with enough listings is used.
COHORT_LEVELS = (
    ("model", "displacement"),
    ("model",),
    ("displacement",),
    ("body_type",),
)
MIN_COHORT_SIZE = 2

# Fallback estimate when no training row has a horsepower value.
DEFAULT_HORSEPOWER = 200.0


def estimate_horsepower(listings: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``estimated_hp`` to listings, based on the ``horsepower`` of the training rows.

    Both DataFrames need the columns in ``COHORT_LEVELS``. Exact lower medians for all levels are
    computed in a single pass.
    """
    columns = list(dict.fromkeys(name for level in COHORT_LEVELS for name in level))
    cohort_keys = [_cohort_key(level, columns) for level in (*COHORT_LEVELS, ())]
    counts = (
        training.where(col("horsepower").isNotNull())
        .select(explode(array(cohort_keys)).alias("cohort"), "horsepower")
        .groupBy("cohort", "horsepower")
        .count()
    )
    medians = stage(
        rank_values(counts, ["cohort"], "horsepower")
        .groupBy("cohort")
        .agg(
            F.sum("count").alias("listing_count"),
            quantile("horsepower", 0.5).alias("median"),
        )
        .select("cohort.*", "listing_count", "median")
    )
    eligible = medians.where(col("listing_count") >= MIN_COHORT_SIZE)
    median_columns = [f"_median_{i}" for i in range(len(COHORT_LEVELS))]
    joined = listings
    for level, median_column in zip(COHORT_LEVELS, median_columns):
        level_medians = eligible.where(col("level") == ",".join(level)).select(
            *level, "median"
        )
        joined = joined.join(
            level_medians.toDF(*level, median_column), list(level), "left"
        )
    overall = medians.where(col("level") == "").first()
    estimate = coalesce(
        *median_columns, lit(overall["median"] if overall else DEFAULT_HORSEPOWER)
    )
    return joined.select(*listings.columns, estimate.alias("estimated_hp"))


def horsepower_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported, estimated and imputed horsepower of each listing with a model name."""
    with_model = read_table(spark, data_dir, "listings").where(is_present("model_name"))
    typed = with_model.select(
        "listing_id",
        "model_name",
        to_number("horsepower").alias("horsepower"),
        to_day("listed_date").alias("listed_date"),
        lower(trimmed("model_name")).alias("model"),
        to_number("engine_displacement").alias("displacement"),
        "body_type",
    )
    horsepower = col("horsepower")
    listings = mark_held_out(
        typed.withColumn("horsepower", when(horsepower > 0, horsepower))
    )
    return estimate_horsepower(listings, get_training_rows(listings)).select(
        "listing_id",
        "model_name",
        "horsepower",
        "held_out",
        "estimated_hp",
        coalesce("horsepower", "estimated_hp").alias("filled_hp"),
    )


def _cohort_key(level: tuple[str, ...], columns: list[str]) -> Column:
    """Build a struct of the level name and its key values, with null in the other columns."""
    values = [when(lit(name in level), col(name)).alias(name) for name in columns]
    return struct(lit(",".join(level)).alias("level"), *values)
