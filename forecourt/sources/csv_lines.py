"""Read bulk CSV exports, parsing each file with its own header.

Files of any size are split across tasks and scanned once. Headers are obtained by reading only the
first line of each file.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.csv_text import (
    field_text,
    first_line,
    header_names,
    is_well_formed,
    is_well_formed_file,
    positions_in,
    split_fields,
    split_with_line_ends,
)
from forecourt.functions.reuse import evaluate_once, reusable
from forecourt.functions.text import get_option
from forecourt.sources.first_lines import read_first_lines
from forecourt.sources.quoted_lines import join_quoted_lines
from forecourt.sources.sinks import write_files
from forecourt.sources.storage import join_path
from forecourt.sources.tables import repartition_small_input
from forecourt.sources.text_files import (
    FILE_KEYS,
    SCAN_SCHEMA,
    concat_file_lines,
    read_part_files,
    scan_lines,
    list_scanned_files,
    with_line_numbers,
)
from forecourt.sources.workspace import stage

SKIPPED = "skipped"
LINE_PROBLEMS = ("ill_formed", "surplus_fields", "missing_fields")

LINES_PER_FILE = 100_000

# Maximum text size of a rejected file that can be quarantined as a single value.
WHOLE_FILE_BYTES = 32 << 20


@dataclass(frozen=True)
class CsvLines:
    """The lines and headers of a set of CSV files.

    Attributes:
        lines: ``folder``, ``file_id``, ``line_no`` and ``line``, including header lines. Raw scan
            output has ``place`` instead of a line number; see ``with_line_numbers``.
        headers: one row per file, with its ``header_line`` and parsed column names as ``header``.
        locations: the source folders, which cannot be recovered from a materialized copy.
    """

    lines: DataFrame
    headers: DataFrame
    locations: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, lines: DataFrame) -> CsvLines:
        """Build from a table of archived lines, using each file's lowest ``line_no`` as its header."""
        return cls(repartition_small_input(lines), _aggregate_headers(lines))

    @classmethod
    def from_folders(
        cls, spark: SparkSession, locations: Iterable[str], multiline: bool = False
    ) -> CsvLines:
        """Read all files under the given locations.

        ``folder`` is the location as given and ``file_id`` is the file's URI. ``multiline`` allows
        line breaks in quoted fields; each record then takes the number of its first line.
        """
        scans = {
            location: scan_lines(spark, location) for location in sorted(set(locations))
        }
        lines = reduce(
            DataFrame.union, scans.values() or [spark.createDataFrame([], SCAN_SCHEMA)]
        )
        headers, fallback_folders = peek_headers(spark, scans)
        csv = cls.from_scan(
            repartition_small_input(lines), headers, bool(fallback_folders), multiline
        )
        return cls(csv.lines, csv.headers, tuple(scans))

    @classmethod
    def from_scan(
        cls,
        lines: DataFrame,
        headers: DataFrame,
        has_missing_headers: bool,
        multiline: bool,
    ) -> CsvLines:
        """Build from the output of ``scan_lines`` and ``peek_headers``.

        For multiline records, or if some headers could not be read directly, the lines are
        materialized and the headers extracted from them. Either way, the files are scanned once.
        """
        if not (multiline or has_missing_headers):
            return cls(_strip_carriage_returns(lines), headers)
        lines = with_line_numbers(stage(lines))
        lines, header_candidates = (
            join_quoted_lines(lines) if multiline else (lines, lines)
        )
        files = headers.select(FILE_KEYS).join(
            _select_header_lines(header_candidates), FILE_KEYS, "left"
        )
        return cls(
            _strip_carriage_returns(lines),
            _with_column_names(files.fillna({"header_line": ""})),
        )

    @classmethod
    def from_pieces(cls, spark: SparkSession, location: str) -> CsvLines:
        """Read one multiline CSV file, either whole or split into parts (see ``read_part_files``)."""
        return replace(
            cls.from_numbered(read_part_files(spark, location)), locations=(location,)
        )

    @classmethod
    def from_numbered(cls, numbered_lines: DataFrame) -> CsvLines:
        """Build from the raw lines of complete files, numbered from 1. Quoted fields may span lines."""
        lines, header_candidates = join_quoted_lines(numbered_lines)
        return cls(
            _strip_carriage_returns(lines),
            _with_column_names(_select_header_lines(header_candidates)),
        )

    @classmethod
    def from_uploads(cls, uploads: DataFrame, folder: str) -> CsvLines:
        """Build from whole files keyed by ``upload_id``. Quoted fields may span lines.

        A file with any malformed content becomes a single malformed line with no header.
        """
        content = col("content")
        files = (
            repartition_small_input(uploads)
            .select(lit(folder), "upload_id", content)
            .toDF(*FILE_KEYS, "content")
        )
        is_valid = is_well_formed_file(content)
        lines = _split_into_numbered_lines(
            files.where(is_valid), split_with_line_ends(content)
        )
        rejected_files = files.where(~is_valid).select(*FILE_KEYS, lit(1), content)
        header_line = (
            when(is_valid, first_line(content)).otherwise("").alias("header_line")
        )
        return cls(
            lines.union(rejected_files),
            _with_column_names(files.select(*FILE_KEYS, header_line)),
        )

    @classmethod
    def from_upload_folder(
        cls,
        spark: SparkSession,
        location: str,
        folder: str,
        whole_bytes: int = WHOLE_FILE_BYTES,
    ) -> CsvLines:
        """Read files of any size under a location, with the same rules as ``from_uploads``.

        A rejected file with more than ``whole_bytes`` of text stays split into lines. Since it has
        no header, every line is treated as malformed.
        """
        scan = scan_lines(spark, location, "file_size").withColumn(
            "folder", lit(folder)
        )
        raw_lines = with_line_numbers(stage(scan))
        csv = cls.from_numbered(raw_lines)
        malformed_files = stage(
            csv.lines.where(~is_well_formed(col("line"))).select(FILE_KEYS).distinct()
        )
        rejected_lines = raw_lines.join(malformed_files, FILE_KEYS, "left_semi")
        file_sizes = rejected_lines.groupBy(FILE_KEYS).agg(
            F.sum(octet_length("line") + 1).alias("bytes")
        )
        oversized_files = stage(file_sizes.where(col("bytes") > whole_bytes))
        lines = (
            csv.lines.join(malformed_files, FILE_KEYS, "left_anti")
            .union(
                concat_file_lines(
                    rejected_lines.join(oversized_files, FILE_KEYS, "left_anti")
                )
            )
            .union(
                rejected_lines.join(oversized_files, FILE_KEYS, "left_semi").select(
                    csv.lines.columns
                )
            )
        )
        return cls(
            lines,
            csv.headers.join(malformed_files, FILE_KEYS, "left_anti"),
            (location,),
        )

    def union(self, other: CsvLines) -> CsvLines:
        """Union two sets of files. Their folders must be disjoint and their file ID types must match."""
        lines = self.lines.unionByName(other.lines, allowMissingColumns=True)
        return CsvLines(
            lines, self.headers.union(other.headers), self.locations + other.locations
        )

    def inputFiles(self) -> list[str]:
        """Return the files backing the lines. The name mirrors ``DataFrame.inputFiles``."""
        return self.lines.inputFiles()

    def parse(
        self, columns: Sequence[str] = (), positions: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Classify every line and extract the requested columns as strings.

        Columns are resolved by header name, or by zero-based ``positions`` if given. Empty fields,
        missing fields and columns not in the header are null. Also adds:

        * ``line_kind``: ``skipped`` for headers, repeated headers and empty lines, ``ill_formed``
          for invalid quoting, otherwise ``record``.
        * ``fields`` and ``field_count``: all fields of a record, still quoted, and their count.
        * ``header_count`` and ``position``: the header's field count, and a struct with the index
          of each column.
        """
        if positions:
            position = struct(*[lit(positions[name]).alias(name) for name in columns])
        else:
            position = positions_in("header", tuple(columns))
        layouts = self.headers.select(
            *FILE_KEYS,
            "header_line",
            size("header").alias("header_count"),
            position.alias("position"),
        )
        line, fields = col("line"), col("fields")
        is_skipped = (line == "") | (line == col("header_line"))
        line_kind = (
            when(is_skipped, SKIPPED)
            .when(fields.isNull(), "ill_formed")
            .otherwise("record")
        )
        return (
            self.lines.join(layouts, FILE_KEYS, "left")
            .withColumn("fields", evaluate_once(when(~is_skipped, split_fields(line))))
            .select(
                *self.lines.columns,
                line_kind.alias("line_kind"),
                fields,
                array_size(fields).alias("field_count"),
                "header_count",
                "position",
                *[field_text("fields", "position", name) for name in columns],
            )
        )

    def records(
        self, columns: Sequence[str], arity: str = "any", needed: Sequence[str] = ()
    ) -> DataFrame:
        """Return the parsed records whose field count satisfies ``has_arity``."""
        return self.parse(columns).where(has_arity(arity, needed))


def peek_headers(
    spark: SparkSession, scans: Mapping[str, DataFrame]
) -> tuple[DataFrame, set[str]]:
    """Return the header of each scanned file, reading only its first line.

    Also returns the folders containing files that only Spark can open. Their headers are left null.
    """
    files = {folder: list_scanned_files(scan) for folder, scan in scans.items()}
    headers = _with_column_names(
        read_first_lines(spark, files).withColumnRenamed("line", "header_line")
    )
    fallback_folders = headers.where(col("header_line").isNull()).agg(
        collect_set("folder")
    )
    return headers, set(fallback_folders.first()[0])


def restore_archived_folders(
    archive: DataFrame,
    folders: Sequence[str],
    root: str,
    lines_per_file: int = LINES_PER_FILE,
) -> dict[str, str]:
    """Restore folders from a table of archived lines to CSV files and return their locations.

    Large files are split into parts, each with the header, to spread the write across tasks.
    Overwrites any previous restore. A folder with no lines maps to a nonexistent location.
    """
    lines = archive.where(col("folder").isin(list(folders)))
    files = _aggregate_headers(lines, ceil(count("*") / lines_per_file).alias("parts"))
    header_lines = files.select(
        *FILE_KEYS,
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        lit(None).cast("long").alias("line_no"),
        col("header_line").alias("line"),
    )
    data_lines = (
        lines.join(files, FILE_KEYS)
        .where(col("line") != col("header_line"))
        .select(
            *FILE_KEYS,
            pmod(xxhash64("line_no"), "parts").alias("part"),
            "line_no",
            "line",
        )
    )
    folder_no = array_position(lit(list(folders)).cast("array<string>"), col("folder"))
    partition_cols = ["folder_no", "file_id", "part"]
    sorted_lines = (
        header_lines.union(data_lines)
        .withColumn("folder_no", folder_no)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .select(*partition_cols, "line")
    )
    write_files(sorted_lines, root, "text", partition_cols, lineSep="\r\n")
    return {
        name: join_path(root, f"folder_no={index}")
        for index, name in enumerate(folders, 1)
    }


def has_arity(rule: str, needed: Sequence[str] = ()) -> Column:
    """Return whether a parsed line's field count satisfies ``rule``; false for non-record lines.

    ``exact`` requires the same count as the header, ``at_most`` allows up to that count, ``enough``
    requires a field for every ``needed`` column, and ``any`` accepts every record.
    """
    field_count = col("field_count")
    header_count = col("header_count")
    presence_checks = [col(f"position.{name}") < field_count for name in needed]
    rules = {
        "any": field_count.isNotNull(),
        "exact": field_count == header_count,
        "at_most": field_count <= header_count,
        "enough": reduce(
            lambda left, right: left & right, presence_checks, field_count.isNotNull()
        ),
    }
    return coalesce(get_option(rules, rule), lit(False))


def classify_malformed_line() -> Column:
    """Classify a parsed line as ``ill_formed``, ``short`` or ``long``, or null if none applies."""
    field_count = col("field_count")
    header_count = col("header_count")
    return (
        when(col("line_kind") == "ill_formed", "ill_formed")
        .when(field_count < header_count, "short")
        .when(field_count > header_count, "long")
    )


@reusable
def line_problem(rule: str, needed: tuple[str, ...] = ()) -> Column:
    """Return why ``has_arity`` rejects a line (``skipped`` or one of ``LINE_PROBLEMS``), else null."""
    return (
        when(has_arity(rule, needed), None)
        .when(col("line_kind") != "record", col("line_kind"))
        .when(col("field_count") > col("header_count"), "surplus_fields")
        .otherwise("missing_fields")
    )


def _strip_carriage_returns(lines: DataFrame) -> DataFrame:
    line = col("line")
    stripped = when(line.endswith("\r"), F.left(line, length(line) - 1))
    return lines.withColumn("line", stripped.otherwise(line))


def _split_into_numbered_lines(files: DataFrame, raw_lines: Column) -> DataFrame:
    """Explode ``raw_lines``, strip line endings and number each line by counting preceding newlines."""
    newline_count = regexp_count("piece", lit("\n"))
    line_no = (
        F.sum(newline_count).over(Window.partitionBy(FILE_KEYS).orderBy("place"))
        - newline_count
        + 1
    )
    return files.select(
        *FILE_KEYS, posexplode(raw_lines).alias("place", "piece")
    ).select(
        *FILE_KEYS,
        line_no.alias("line_no"),
        regexp_replace("piece", r"\r?\n\z", "").alias("line"),
    )


def _select_header_lines(numbered_lines: DataFrame) -> DataFrame:
    header_lines = _strip_carriage_returns(numbered_lines.where(col("line_no") == 1))
    return header_lines.select(*FILE_KEYS, col("line").alias("header_line"))


def _aggregate_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    header_line = min_by("line", "line_no").alias("header_line")
    return _with_column_names(lines.groupBy(*FILE_KEYS).agg(header_line, *extra_aggs))


def _with_column_names(files: DataFrame) -> DataFrame:
    """Add each file's parsed ``header``. Materialized so Spark can broadcast it if it is small enough."""
    return stage(files.withColumn("header", header_names(col("header_line"))))
