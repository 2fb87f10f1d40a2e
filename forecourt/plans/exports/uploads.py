"""Read dealer CSV uploads, resolving columns by name rather than position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from forecourt.plans.reports import ALPHA_WORD_BANDS, write_report
from forecourt.sources.csv_documents import (
    explode_records,
    extract_file_records,
    inspect_documents,
    inspect_files,
)
from forecourt.sources.csv_lines import CsvLines
from forecourt.sources.listings import LINEAGE_COLUMNS
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.storage import join_path
from forecourt.sources.tables import REPORT_FIELDS, read_table, repartition_small_input
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch, stage

# Sentinel folder for uploads unioned with exports. No real folder name contains a NUL.
UPLOADS_FOLDER = "\0uploads"


@prevent_input_overwrite(output="skipped_output")
def scan_dealer_files(
    spark: SparkSession,
    source: str | DataFrame,
    skipped_output: str,
    columns: Sequence[str] = REPORT_FIELDS,
) -> DataFrame:
    """Read the given columns as strings from a folder of CSV files or a table of uploads.

    Files that are malformed, empty or missing a column are skipped and recorded in
    ``skipped_output`` with the reason and their missing columns. Records with more fields than
    their header are dropped. Files in a folder can be any size, as each is split across tasks.
    """
    if isinstance(source, str):
        files = CsvLines.from_folders(spark, [source], multiline=True)
        inspected = inspect_files(files, columns)
        records = extract_file_records(files, inspected, columns)
    else:
        inspected = stage(
            inspect_documents(
                repartition_small_input(source.select("upload_id", "content")), columns
            )
        )
        records = explode_records(inspected, columns)
    skipped = inspected.where(col("status") != "loaded")
    write_table(
        skipped.select("upload_id", col("status").alias("reason"), "missing_columns"),
        skipped_output,
    )
    return records.where(~col("is_too_long")).select("upload_id", *columns)


def csv_scan_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw report fields of every record in the valid dealer uploads."""
    uploads = read_table(spark, data_dir, "dealer_uploads")
    return scan_dealer_files(spark, uploads, new_scratch_folder(spark))


@short_lived_scratch()
def report_on_all_files(
    spark: SparkSession,
    exports: str | DataFrame,
    uploads: str | DataFrame,
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Write one price band report over bulk exports and dealer files; return the rejected rows.

    The inputs must both be CSV folders or both be tables. Rejected records, malformed lines and
    malformed uploads are written to ``output/rejected`` with their file, line, text and reason.
    Quoted line breaks are always allowed in dealer files; ``multiline`` also allows them in a
    folder of exports.
    """
    if isinstance(exports, str):
        export_lines = CsvLines.from_folders(spark, [exports], multiline)
        lines = export_lines.union(
            CsvLines.from_upload_folder(spark, uploads, UPLOADS_FOLDER)
        )
    else:
        lines = CsvLines.from_table(exports).union(
            CsvLines.from_uploads(uploads, UPLOADS_FOLDER)
        )
    write_report(
        spark, ALPHA_WORD_BANDS, lines, output, as_text=True, keep_rejected=True
    )
    rejected = spark.read.parquet(join_path(output, "rejected")).select(
        *LINEAGE_COLUMNS, "reject_reason"
    )
    return rejected.withColumn("folder", nullif("folder", lit(UPLOADS_FOLDER)))


def report_skipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export and upload lines rejected by the price band report, with reasons."""
    tables = (
        read_table(spark, data_dir, name) for name in ("export_lines", "dealer_uploads")
    )
    return report_on_all_files(spark, *tables, new_scratch_folder(spark))
