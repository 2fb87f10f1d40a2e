"""Model statistics report: prices and available model years per make and model."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.ranking import first_rows
from forecourt.plans.reports import (
    MODEL_STATS,
    MODEL_STATS_NULL_TOKENS,
    run_listings_report,
)
from forecourt.sources.sinks import write_lines
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import new_scratch_folder

PREVIEW_ROWS = 10


def model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, price range, mean price and years of valid listings per make and model."""
    return run_listings_report(spark, data_dir, MODEL_STATS)


def model_stats_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model statistics treating the string NULL as missing, and also write them as text.

    Engine fields must be present but need not be numeric.
    """
    return run_listings_report(spark, data_dir, MODEL_STATS_NULL_TOKENS, as_text=True)


def model_stats_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the statistics to text files and read back one ``line`` per make and model."""
    stats = MODEL_STATS(read_table(spark, data_dir, "listings"))
    return write_lines(
        stats, new_scratch_folder(spark), MODEL_STATS.line(), MODEL_STATS.order
    )


def model_stats_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the statistics, ordered by make and model, with row numbers."""
    stats = MODEL_STATS(read_table(spark, data_dir, "listings"))
    return first_rows(stats, MODEL_STATS.order, PREVIEW_ROWS)


def model_stats_any_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the statistics, each aggregated over its full group."""
    return MODEL_STATS(read_table(spark, data_dir, "listings")).limit(PREVIEW_ROWS)
