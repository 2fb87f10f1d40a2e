"""Read raw listings from Parquet or CSV and validate required columns."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit

from forecourt.functions.numbers import to_id
from forecourt.sources.csv_lines import CsvLines, line_problem
from forecourt.sources.tables import LISTING_FIELDS
from forecourt.sources.text_files import POSITION_COLUMN, get_position_columns
from forecourt.sources.workspace import stage

# Columns recording a CSV row's origin and, if it is not a usable record, the reason.
LINEAGE_COLUMNS = ("folder", "file_id", "line_no", "raw_text")
LINE_PROBLEM_COLUMN = "line_problem"


@dataclass(frozen=True)
class ParsedCsv:
    """The ``rows`` returned by ``CsvLines.parse`` for the listing ``columns`` in any header."""

    csv: CsvLines
    columns: list[str]
    rows: DataFrame

    @property
    def locations(self) -> tuple[str, ...]:
        """The source folders of the CSV lines."""
        return self.csv.locations

    def inputFiles(self) -> list[str]:
        """Return the source files, mirroring ``DataFrame.inputFiles``."""
        return self.csv.inputFiles()


# A path to Parquet or CSV files, or listings or CSV lines that the caller has already opened.
Source = str | DataFrame | CsvLines | ParsedCsv


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns, which are listed in ``columns``."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"the input lacks these columns: {', '.join(columns)}")
        self.columns = list(columns)


def open_source(spark: SparkSession, source: Source, multiline: bool = False) -> Source:
    """Open a path as a DataFrame or ``CsvLines``. Return any other source unchanged.

    ``multiline`` allows line breaks in quoted fields and is ignored for Parquet.
    """
    if not isinstance(source, str):
        return source
    if is_parquet(spark, source):
        return spark.read.parquet(source)
    return CsvLines.from_folders(spark, [source], multiline)


def materialize_source(
    spark: SparkSession, source: Source, keep_text: bool = False
) -> Source:
    """Materialize a source for reuse by readers with different columns and ``arity`` rules.

    CSV is parsed eagerly and its listing fields are staged as columns. The ``raw_text`` used in
    quarantine output is kept only if ``keep_text`` is set. A DataFrame is not copied.
    """
    source = open_source(spark, source)
    if not isinstance(source, CsvLines):
        return source
    parsed = _parsed(source)
    rows = (
        parsed.rows
        if keep_text
        else parsed.rows.withColumn("line", lit(None).cast("string"))
    )
    return replace(parsed, rows=stage(rows))


def read_listings(
    spark: SparkSession, source: Source, required: Sequence[str], arity: str = "any"
) -> DataFrame:
    """Read raw listings and validate that the required columns are present.

    Each CSV file is parsed using its own header. Malformed lines and records that fail the
    ``arity`` rule are dropped; use ``read_listings_with_malformed`` to keep them.
    """
    return drop_malformed_rows(
        read_listings_with_malformed(spark, source, required, arity)
    )


def read_listings_with_malformed(
    spark: SparkSession, source: Source, required: Sequence[str], arity: str = "any"
) -> DataFrame:
    """Read listings like ``read_listings``, but return a row for every CSV line.

    CSV rows also include their position columns, ``raw_text`` and ``line_problem``, which is null
    for a usable record.
    """
    source = open_source(spark, source)
    if isinstance(source, DataFrame):
        require_columns(source.columns, required)
        return source
    parsed = source if isinstance(source, ParsedCsv) else _parsed(source)
    require_columns(parsed.columns, required)
    return parsed.rows.select(
        *[
            to_id(name).alias(name) if name == "listing_id" else name
            for name in parsed.columns
        ],
        *get_position_columns(parsed.rows),
        col("line").alias("raw_text"),
        line_problem(arity, tuple(required)).alias(LINE_PROBLEM_COLUMN),
    )


def drop_malformed_rows(df: DataFrame) -> DataFrame:
    """Drop malformed rows and lineage columns from ``read_listings_with_malformed`` output."""
    if LINE_PROBLEM_COLUMN not in df.columns:
        return df
    return df.where(col(LINE_PROBLEM_COLUMN).isNull()).drop(
        *LINEAGE_COLUMNS, POSITION_COLUMN, LINE_PROBLEM_COLUMN
    )


def require_columns(present: Sequence[str], required: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` unless all required columns are present."""
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(missing)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path``, ``modificationTime`` and ``length`` of data files under a location."""
    return spark.read.load(location, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether the location, or the first file found in it, has a ``.parquet`` extension."""
    if location.rstrip("/").endswith(".parquet"):
        return True
    first_file = list_files(spark, location).first()
    return first_file is not None and first_file.path.endswith(".parquet")


def _parsed(csv: CsvLines) -> ParsedCsv:
    """Parse listing columns. With no files, assume all exist so an empty folder yields no rows."""
    header_names = csv.headers.select(explode("header").alias("name"))
    (present_fields,) = (
        header_names.where(col("name").isin(*LISTING_FIELDS))
        .agg(collect_set("name"))
        .first()
    )
    if not present_fields and csv.headers.isEmpty():
        present_fields = LISTING_FIELDS
    columns = [name for name in LISTING_FIELDS if name in present_fields]
    return ParsedCsv(csv, columns, csv.parse(columns or LISTING_FIELDS).drop("fields"))
