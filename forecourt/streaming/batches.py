"""Read tables as streams and process each micro-batch with batch code."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from forecourt.sources import storage
from forecourt.sources.sinks import write_table
from forecourt.sources.storage import join_path
from forecourt.sources.tables import SCHEMAS, get_table_location
from forecourt.sources.text_files import scan_splits
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20

# By default Spark ignores a file that is a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files using the schema of the given raw table.

    The location is either a folder that receives new files or a single file.
    """
    reader = _build_stream_reader(spark, files_per_batch).schema(SCHEMAS[table])
    if storage.is_file(spark, location):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.parquet(location)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of text files arriving in a folder. A file never spans micro-batches."""
    return scan_splits(_build_stream_reader(spark, files_per_batch), folder)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in ``data_dir`` as a stream."""
    return read_stream(spark, get_table_location(data_dir, table), table)


def deduplicate_change_stream(changes: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``change_id``, however often or late a change is redelivered.

    The state store holds one entry per id. Streaming deduplication does no partial aggregation
    before the shuffle, so a heavily duplicated change would overload a single task. To limit this
    skew, each task first deduplicates within every Arrow batch it reads, which requires no state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["change_id"], return_index=True)[1])

    return changes.mapInArrow(deduplicate_batches, changes.schema).dropDuplicates(
        ["change_id"]
    )


def run_batches(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call ``process_batch`` with the rows and id of each micro-batch.

    Returns once all available files are processed. If ``every`` is a trigger interval such as
    ``5 minutes``, runs until stopped instead. After a restart the last batch may be replayed with
    the same id, so ``process_batch`` must be idempotent. ``prepare`` transforms the rows first,
    while they are still in stream order.
    """
    spark = stream.sparkSession

    def stage_and_process(rows: DataFrame, batch: int) -> None:
        rows = prepare(rows) if prepare else rows
        # Stage the batch so stateful operators run once, however often process_batch reads it.
        # Reading it in the caller's session restores AQE, which stateful streams disable.
        with short_lived_scratch():
            write_table(rows, staging_path := new_scratch_folder(spark))
            process_batch(spark.read.schema(rows.schema).parquet(staging_path), batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", join_path(output, "_progress"))
        .foreachBatch(stage_and_process)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(rows: DataFrame, location: str, batch: int) -> None:
    """Append a batch to a Parquet table. A replayed batch overwrites its own partition."""
    write_table(rows, join_path(location, f"batch={batch}"))


def read_appended_batches(spark: SparkSession, location: str) -> DataFrame:
    """Read all rows written to a table by ``append_batch``."""
    return spark.read.parquet(location).drop("batch")


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
