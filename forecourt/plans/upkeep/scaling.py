"""Downsampled and upsampled listings datasets for measuring how the reports scale with input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.sampling import scale
from forecourt.sources.listings import Source, materialize_source, read_listings
from forecourt.sources.replacement import OutputTransaction
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.storage import join_path
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch

# Standard dataset sizes, as percentages of the full listings table.
DATASET_SIZES = (10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 125, 150, 200, 400)


@prevent_input_overwrite()
@short_lived_scratch()
def write_scaled_datasets(
    spark: SparkSession,
    source: Source,
    output: str,
    percents: Sequence[int],
    seed: int = 0,
) -> DataFrame:
    """Write each requested size to ``output/size_percent=<n>``, replacing that size only.

    They are replaced together, and CSV is parsed once for all of them. Those and all standard sizes
    are then produced in a single pass, and their rows counted.
    """
    raw_df = read_listings(spark, materialize_source(spark, source), required=())
    with OutputTransaction(spark) as transaction:
        for percent in set(percents):
            rows = scale(raw_df, [percent], seed).drop("size_percent")
            write_table(
                rows, transaction.draft(join_path(output, f"size_percent={percent}"))
            )

    sizes = sorted({*DATASET_SIZES, *percents})
    counts = dict(scale(raw_df, sizes, seed).groupBy("size_percent").count().collect())
    rows = [(percent, counts.get(100, 0), counts.get(percent, 0)) for percent in sizes]
    return spark.createDataFrame(
        rows, "size_percent int, input_rows bigint, row_count bigint"
    )


def scaled_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the smallest standard dataset and return the row count of every standard size."""
    raw_df = read_table(spark, data_dir, "listings")
    return write_scaled_datasets(
        spark, raw_df, new_scratch_folder(spark), percents=[min(DATASET_SIZES)]
    )
