"""Writers that replace existing output only after the new output is complete."""

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from forecourt.sources import storage
from forecourt.sources.replacement import OutputTransaction
from forecourt.sources.storage import join_path
from forecourt.sources.workspace import stage


def write_files(
    df: DataFrame,
    location: str,
    file_format: str,
    folders_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write a DataFrame in the given format, optionally partitioned by ``folders_by``."""
    with OutputTransaction(df.sparkSession) as transaction:
        # A new table needs no staging: Spark commits its files only after all are written.
        write_path = (
            location
            if storage.is_missing_or_empty(df.sparkSession, location)
            else transaction.draft(location)
        )
        # The folder may exist but be empty, and only append mode writes to it as is.
        df.write.save(write_path, file_format, "append", list(folders_by), **options)


def write_table(
    df: DataFrame, location: str, folders_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, optionally partitioned by ``folders_by``, and return the written table."""
    write_files(df, location, "parquet", folders_by)
    return read_back_parquet(df, location)


def read_back_parquet(df: DataFrame, location: str) -> DataFrame:
    """Read back a Parquet table using the schema and column order of ``df``."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(location)
    return (
        stored_df if stored_df.columns == df.columns else stored_df.select(df.columns)
    )


def write_sorted(
    df: DataFrame, location: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Write Parquet files whose rows are globally sorted when read in file name order."""
    return write_table(df.orderBy(*sort_columns), location)


def write_lines(
    df: DataFrame, location: str, line: Column, sort_columns: Sequence[str]
) -> DataFrame:
    """Write one line of UTF-8 text per row, sorted within each file."""
    write_files(df.sortWithinPartitions(*sort_columns).select(line), location, "text")
    return df.sparkSession.read.text(location, lineSep="\n").toDF("line")


def write_sorted_lines(
    df: DataFrame,
    location: str,
    line: Column,
    partition_column: str,
    sort_columns: Sequence[str],
) -> None:
    """Write text partitioned by a column. Each partition is sorted when read in file name order."""
    sorted_df = df.repartitionByRange(
        partition_column, *sort_columns
    ).sortWithinPartitions(partition_column, *sort_columns)
    write_files(
        sorted_df.select(partition_column, line), location, "text", [partition_column]
    )


def read_sorted_lines(
    spark: SparkSession, location: str, partition_column: str
) -> DataFrame:
    """Read ``write_sorted_lines`` output, adding a 1-based ``line_no`` per partition folder.

    Each file split is numbered by the task that reads it, then offset by the row count of the
    preceding splits.
    """
    if not storage.list_names(spark, location):
        return spark.createDataFrame(
            [], f"{partition_column} string, line_no bigint, line string"
        )
    text_df = spark.read.schema(f"line string, {partition_column} string").text(
        location, lineSep="\n"
    )
    file_split = struct("_metadata.file_name", "_metadata.file_block_start").alias(
        "piece"
    )
    row_id = monotonically_increasing_id().alias("row_id")
    lines = stage(
        text_df.select(partition_column, file_split, row_id, "line").fillna(
            {partition_column: ""}
        )
    )
    split_stats = lines.groupBy(partition_column, "piece").agg(
        count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    offset = F.sum("size").over(
        Window.partitionBy(partition_column).orderBy("piece")
    ) - col("last_id")
    lines_with_offsets = lines.join(
        stage(split_stats.withColumn("shift", offset)), [partition_column, "piece"]
    )
    return lines_with_offsets.select(
        partition_column, (col("row_id") + col("shift")).alias("line_no"), "line"
    )


def validate_no_path_overlap(
    spark: SparkSession, inputs: Iterable[str], output: str
) -> None:
    """Raise ``ValueError`` if the output path equals, contains or is inside an input path."""
    output_prefix = join_path(storage.qualify_path(spark, output), "")
    for location in inputs:
        for input_path in storage.expand_glob(spark, location):
            if join_path(input_path, "").startswith(
                output_prefix
            ) or output_prefix.startswith(join_path(input_path, "")):
                raise ValueError(f"the output {output} overlaps the input {location}")


def prevent_input_overwrite(source: str = "source", output: str = "output") -> Callable:
    """Decorate a job to run ``validate_no_path_overlap`` on the named arguments before it starts.

    The job's source may be a path, a mapping to paths, a file-backed DataFrame, or CSV lines.
    """

    def decorator(job: Callable) -> Callable:
        @wraps(job)
        def wrapper(spark: SparkSession, *args, **kwargs):
            bound_args = inspect.signature(job).bind(spark, *args, **kwargs).arguments
            validate_no_path_overlap(
                spark,
                _get_source_locations(spark, bound_args[source], bound_args[output]),
                bound_args[output],
            )
            return job(spark, *args, **kwargs)

        return wrapper

    return decorator


def _get_source_locations(spark: SparkSession, source, output: str) -> list[str]:
    if isinstance(source, str):
        return [source]
    if isinstance(source, Mapping):
        return list(source.values())
    # There may be many input files, but only paths containing the output's name can be inside it.
    output_name = storage.qualify_path(spark, output).rpartition("/")[2]
    files = [file for file in map(unquote, source.inputFiles()) if output_name in file]
    return files if isinstance(source, DataFrame) else [*files, *source.locations]
