"""Read multiple labelled CSV datasets with per-dataset failure isolation.

Each folder is scanned and staged in its own concurrent Spark job. An unreadable file fails only
its folder's job, and files in other folders are not reread.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from forecourt.session import run_concurrently
from forecourt.sources import storage
from forecourt.sources.csv_lines import SKIPPED, CsvLines, peek_headers
from forecourt.sources.sinks import write_table
from forecourt.sources.text_files import (
    FILE_KEYS,
    scan_lines,
    get_position_columns,
    with_line_numbers,
)
from forecourt.sources.workspace import stage

log = logging.getLogger(__name__)

# Errors caused by a dataset's files. Any other error, such as a lost cluster, fails the whole job.
READ_ERROR_PATTERN = re.compile(r"\[FAILED_READ_FILE.*")
FILE_LISTING_ERROR_PATTERN = re.compile(
    r"\[PATH_NOT_FOUND.*|.*Access(Denied|Control)Exception.*"
)

# Transforms each line into one row. Must preserve the columns from ``get_position_columns``.
Prepare = Callable[[CsvLines], DataFrame]


@dataclass(frozen=True)
class LabelledDatasets:
    """Labelled CSV datasets. A folder shared by several labels is read only once.

    Attributes:
        labels: one row per ``dataset``, with its ``folder`` and any ``read_error``.
        headers: file headers, as in ``CsvLines``.
        lines: the prepared lines. The methods expect the output of ``tag_rejected_lines``.
    """

    labels: DataFrame
    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_archive(
        cls, labels: DataFrame, csv: CsvLines, prepare: Prepare
    ) -> LabelledDatasets:
        """Load each ``dataset`` in ``labels`` from the lines of its ``folder`` in an archive."""
        labels = labels.select(
            "dataset", "folder", lit(None).cast("string").alias("read_error")
        )
        return cls(labels, csv.headers, prepare(csv))

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        locations: Mapping[str, str],
        prepare: Prepare,
        multiline: bool,
    ) -> LabelledDatasets:
        """Load each dataset from the files under its location and stage the prepared lines."""
        errors: dict[str, str] = {}

        def map_folders[T](
            folders: Iterable[str], func: Callable[[str], T], error_pattern
        ) -> dict[str, T]:
            def try_process_folder(folder: str) -> tuple[str, T | None]:
                try:
                    return folder, func(folder)
                except (PySparkException, Py4JJavaError) as error:
                    if not (error_match := error_pattern.search(str(error))):
                        raise
                    errors[folder] = error_match[0]
                    return folder, None

            results = run_concurrently(
                spark, *[partial(try_process_folder, folder) for folder in folders]
            )
            return {folder: result for folder, result in results if result is not None}

        def scan_folder(folder: str) -> DataFrame | None:
            return scan_lines(spark, folder) if storage.exists(spark, folder) else None

        def read_folder(folder: str) -> tuple[DataFrame, DataFrame]:
            folder_headers = peeked_headers.where(col("folder") == folder)
            csv = CsvLines.from_scan(
                scans[folder], folder_headers, folder in unpeeked_folders, multiline
            )
            return csv.headers, stage(prepare(csv))

        scans = map_folders(
            sorted(set(locations.values())), scan_folder, FILE_LISTING_ERROR_PATTERN
        )
        peeked_headers, unpeeked_folders = peek_headers(spark, scans)
        folder_results = list(
            map_folders(scans, read_folder, READ_ERROR_PATTERN).values()
        )
        if not folder_results:
            empty_csv = CsvLines.from_folders(spark, [])
            folder_results = [(empty_csv.headers, prepare(empty_csv))]

        labels = [
            {"dataset": label, "folder": folder, "read_error": errors.get(folder)}
            for label, folder in locations.items()
        ]
        schema = pa.schema(
            dict.fromkeys(["dataset", "folder", "read_error"], pa.string())
        )
        labels = spark.createDataFrame(pa.Table.from_pylist(labels, schema))
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return cls(labels, *[reduce(union, dfs) for dfs in zip(*folder_results)])

    def status(self, required: Sequence[str] = ()) -> DataFrame:
        """Return each dataset's ``status``, counts, and required columns missing from any file.

        The status is ``unreadable`` if there is a ``read_error``, ``missing`` if there are no
        files, ``empty`` if there are no records, and ``ok`` if any record is valid. Otherwise it is
        ``missing_columns`` if a header lacks a required column, or else ``no_valid_rows``.
        """
        missing_column_exprs = [
            when(~bool_and(array_contains("header", name)), name)
            for name in sorted(required)
        ]
        file_stats = self.headers.groupBy("folder").agg(
            count("*").alias("file_count"),
            array_compact(array(*missing_column_exprs).cast("array<string>")).alias(
                "missing_columns"
            ),
        )
        record_stats = self.lines.groupBy("folder").agg(
            count_if("is_record").alias("record_count"),
            count_if(col("reject_reason").isNull()).alias("valid_count"),
        )
        count_columns = ["file_count", "record_count", "valid_count"]
        status = (
            when(col("read_error").isNotNull(), "unreadable")
            .when(col("file_count") == 0, "missing")
            .when(col("record_count") == 0, "empty")
            .when(col("valid_count") > 0, "ok")
            .when(size("missing_columns") > 0, "missing_columns")
            .otherwise("no_valid_rows")
        )
        missing_columns = coalesce("missing_columns", array()).alias("missing_columns")
        return (
            self.labels.join(file_stats, "folder", "left")
            .join(record_stats, "folder", "left")
            .fillna(0, count_columns)
            .select(
                "dataset",
                status.alias("status"),
                *count_columns,
                missing_columns,
                "read_error",
            )
        )

    def write_status(self, location: str, required: Sequence[str] = ()) -> list[str]:
        """Write the ``status`` table, log skipped datasets, and return the usable labels."""
        rows = write_table(self.status(required), location).collect()
        for row in rows:
            if row.status != "ok":
                missing_detail = (
                    f" (lacks {', '.join(row.missing_columns)})"
                    if row.missing_columns
                    else ""
                )
                detail = f" ({row.read_error})" if row.read_error else missing_detail
                log.warning(
                    "Skipping dataset %s: %s%s", row.dataset, row.status, detail
                )
        return [row.dataset for row in rows if row.status == "ok"]

    def write_rejected(self, location: str) -> None:
        """Write rejected lines with their file, line number and reject reason."""
        rejected_df = with_line_numbers(self.lines).where(
            col("reject_reason") != SKIPPED
        )
        write_table(
            rejected_df.select(*FILE_KEYS, "line_no", "line", "reject_reason"), location
        )


def tag_rejected_lines(
    parsed_df: DataFrame, reason: Column, *extra_columns: Column | str
) -> DataFrame:
    """Tag lines with ``reject_reason`` and select ``extra_columns``. Only rejects keep raw text."""
    return parsed_df.withColumn("reject_reason", reason).select(
        *get_position_columns(parsed_df),
        (col("line_kind") == "record").alias("is_record"),
        "reject_reason",
        when(col("reject_reason") != SKIPPED, col("line")).alias("line"),
        *extra_columns,
    )
