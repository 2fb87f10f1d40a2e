"""CSV files that are accepted or rejected as a whole, such as dealer uploads.

Quoted fields may span lines. A *document* is a file stored as a single value in a table. Files in
folders are validated with the same rules, but line by line, so they can be any size.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_remove,
    array_size,
    col,
    count_if,
    lit,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from forecourt.functions import csv_text
from forecourt.functions.reuse import evaluate_once
from forecourt.sources.csv_lines import CsvLines
from forecourt.sources.text_files import FILE_KEYS
from forecourt.sources.workspace import stage


def inspect_documents(documents: DataFrame, required: Sequence[str]) -> DataFrame:
    """Replace ``content`` with ``header``, ``records``, ``missing_columns`` and ``status``.

    The status is the first match among ``ill_formed``, ``empty``, ``missing_columns`` and
    ``loaded``. Empty lines and repeated headers do not count as records.
    """
    content = col("content")
    lines = when(csv_text.is_well_formed_file(content), csv_text.split_lines(content))
    header_line = csv_text.first_line(content)
    return (
        documents.withColumn(
            "header", evaluate_once(csv_text.header_names(header_line))
        )
        .withColumn("records", evaluate_once(array_remove(lines, header_line)))
        .transform(_with_load_status, array_size("records"), required)
        .drop("content")
    )


def explode_records(inspected_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode loaded files into one row per record; other files get one row with a null ``record``.

    Adds the zero-based ``record_no``, the raw ``record``, an ``is_too_long`` flag for records with
    more fields than their header, and the requested columns as strings.
    """
    layout = {
        "header_count": size("header"),
        "position": csv_text.positions_in("header", tuple(columns)),
    }
    loaded_records = when(col("status") == "loaded", col("records"))
    return (
        inspected_df.withColumns(layout)
        .select("*", posexplode_outer(loaded_records).alias("record_no", "record"))
        .withColumn("fields", evaluate_once(csv_text.split_fields(col("record"))))
        .select(
            *inspected_df.drop("header", "records").columns,
            "record_no",
            "record",
            (array_size("fields") > col("header_count")).alias("is_too_long"),
            *[csv_text.field_text("fields", "position", name) for name in columns],
        )
    )


def inspect_files(csv: CsvLines, required: Sequence[str]) -> DataFrame:
    """Validate files like documents, returning ``upload_id`` (URI), ``missing_columns`` and ``status``.

    Counts are partially aggregated per task, so no file is shuffled to a single task. The result
    is materialized.
    """
    line = col("line")
    is_record = (line != "") & (line != col("header_line"))
    counts = (
        csv.lines.join(csv.headers, FILE_KEYS)
        .groupBy(FILE_KEYS)
        .agg(
            count_if(~csv_text.is_well_formed(line)).alias("broken"),
            count_if(is_record).alias("records"),
        )
    )
    record_count = when(zeroifnull("broken") == 0, zeroifnull("records"))
    files = _with_load_status(
        csv.headers.join(counts, FILE_KEYS, "left"), record_count, required
    )
    return stage(
        files.select(col("file_id").alias("upload_id"), "missing_columns", "status")
    )


def extract_file_records(
    csv: CsvLines, inspected_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Extract records from files like ``explode_records``, with ``line_no`` instead of ``record_no``."""
    is_loaded = col("status") == "loaded"
    loaded_files = inspected_df.where(is_loaded).withColumn("file_id", col("upload_id"))
    loaded_csv = replace(csv, lines=csv.lines.join(loaded_files, "file_id"))
    records = loaded_csv.records(columns).select(
        *inspected_df.columns,
        "line_no",
        col("line").alias("record"),
        (col("field_count") > col("header_count")).alias("is_too_long"),
        *columns,
    )
    return records.unionByName(inspected_df.where(~is_loaded), allowMissingColumns=True)


def _with_load_status(
    files: DataFrame, record_count: Column, required: Sequence[str]
) -> DataFrame:
    """Add ``missing_columns`` and ``status`` from the header and record count (null if malformed)."""
    status = (
        when(record_count.isNull(), "ill_formed")
        .when(record_count == 0, "empty")
        .when(size("missing_columns") > 0, "missing_columns")
        .otherwise("loaded")
    )
    missing_columns = array_except(lit(sorted(required)), "header")
    return files.withColumn("missing_columns", missing_columns).withColumn(
        "status", status
    )
