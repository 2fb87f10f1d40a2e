"""Ingest dealer CSV files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, when

from forecourt.operators.cleaning import parse, reject_reason, values
from forecourt.operators.cleaning_profiles import VALID
from forecourt.session import run_concurrently
from forecourt.sources.csv_documents import (
    explode_records,
    extract_file_records,
    inspect_documents,
    inspect_files,
)
from forecourt.sources.csv_lines import CsvLines
from forecourt.sources.storage import join_path
from forecourt.sources.tables import CAR_FIELDS, LISTING_FIELDS
from forecourt.sources.text_files import with_line_numbers, with_places
from forecourt.sources.workspace import new_scratch_folder, stage
from forecourt.streaming.batches import (
    append_batch,
    read_appended_batches,
    run_batches,
    stream_table,
)


def keep_uploads_loaded(
    uploads: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Ingest uploads and return the status and record counts of each.

    Valid records are cast and written to ``output/listings``. Unusable files and rejected records
    are written to ``output/quarantine`` with a reason, and the returned rows to ``output/uploads``.
    """
    inspected = inspect_documents(uploads.select("upload_id", "content"), CAR_FIELDS)
    validated = _validate_records(
        explode_records(inspected, LISTING_FIELDS), "record_no"
    )
    run_batches(
        validated,
        output,
        partial(_append_validated_batch, output=output, number="record_no"),
        every=every,
    )
    return read_appended_batches(uploads.sparkSession, join_path(output, "uploads"))


def keep_files_loaded(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Like ``keep_uploads_loaded``, but ingests files of any size from ``stream_lines``.

    A file's URI is its ``upload_id``, and each record is identified by its ``line_no``.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        csv_lines = CsvLines.from_numbered(with_line_numbers(batch_df))
        records = extract_file_records(
            csv_lines, inspect_files(csv_lines, CAR_FIELDS), LISTING_FIELDS
        )
        _append_validated_batch(
            stage(_validate_records(records, "line_no")), batch, output, "line_no"
        )

    run_batches(lines, output, process_batch, every=every, prepare=with_places)
    return read_appended_batches(lines.sparkSession, join_path(output, "uploads"))


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all dealer uploads and return the status and record counts of each."""
    uploads = stream_table(spark, data_dir, "dealer_uploads")
    return keep_uploads_loaded(uploads, new_scratch_folder(spark))


def _validate_records(records: DataFrame, number: str) -> DataFrame:
    """Return one row per record or unusable file, with a typed ``listing`` or a reject ``reason``.

    ``number`` is the name of the column that holds a record's position in its file.
    """
    reason = (
        when(col("status") != "loaded", col("status"))
        .when(col("is_too_long"), "long")
        .otherwise(reject_reason(VALID))
    )
    is_valid = col("reason").isNull()
    parsed = parse(records, VALID).withColumn("reason", reason)
    return parsed.select(
        "upload_id",
        "status",
        number,
        "reason",
        "missing_columns",
        when(~is_valid, col("record")).alias("record"),
        when(is_valid, struct(*values(LISTING_FIELDS, VALID))).alias("listing"),
    )


def _append_validated_batch(
    screened: DataFrame, batch: int, output: str, number: str
) -> None:
    is_valid = col("reason").isNull()
    tables = {
        "listings": screened.where(is_valid).select("upload_id", number, "listing.*"),
        "quarantine": screened.where(~is_valid).drop("status", "listing"),
        "uploads": screened.groupBy("upload_id", "status").agg(
            count_if(is_valid).alias("loaded_count"),
            count(when(~is_valid, col(number))).alias("rejected_count"),
        ),
    }
    write_steps = [
        partial(append_batch, df, join_path(output, name), batch)
        for name, df in tables.items()
    ]
    run_concurrently(screened.sparkSession, *write_steps)
