"""Read text files of any size with exact line numbers in a single scan.

A task that reads the middle of a file does not know how many lines precede it, so the scan only
records each line's position in the ``place`` column: its file split and a monotonically increasing
row id. Once the lines, or rows derived from them, are materialized, per-split row counts convert
the positions to line numbers.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from forecourt.sources.workspace import stage

FILE_KEYS = ["folder", "file_id"]
POSITION_COLUMN = "place"
SCAN_SCHEMA = (
    "folder string, file_id string, line_no bigint, line string, "
    f"{POSITION_COLUMN} struct<split: bigint, row_id: bigint>"
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
BOM_LENGTH_BYTES = len(BYTE_ORDER_MARK.encode())


def scan_lines(spark: SparkSession, location: str, *metadata_fields: str) -> DataFrame:
    """Read each ``line`` of the files under a location, with its ``place`` and a null ``line_no``.

    ``folder`` is the location as given, and ``file_id`` is the file's URI. Lines are split on line
    feeds only. ``metadata_fields`` names additional fields to select from Spark's file metadata.
    """
    return with_places(scan_splits(spark.read, location, *metadata_fields))


def scan_splits(
    reader: DataFrameReader | DataStreamReader, location: str, *metadata_fields: str
) -> DataFrame:
    """Read lines with only their ``split`` offset: the streaming-safe part of ``scan_lines``."""
    return reader.text(location, lineSep="\n", recursiveFileLookup=True).select(
        lit(location).alias("folder"),
        replace("_metadata.file_path", lit("file:///"), lit("file:/")).alias("file_id"),
        lit(None).cast("long").alias("line_no"),
        col("value").alias("line"),
        col("_metadata.file_block_start").alias("split"),
        *[f"_metadata.{name}" for name in metadata_fields],
    )


def with_places(scanned: DataFrame) -> DataFrame:
    """Replace ``split`` with the ``place`` struct. The lines must still be in scan order."""
    position = struct("split", monotonically_increasing_id().alias("row_id"))
    return scanned.withColumn("split", position).withColumnRenamed(
        "split", POSITION_COLUMN
    )


def concat_file_lines(numbered_lines: DataFrame) -> DataFrame:
    """Concatenate each file's lines into a single ``line`` holding its full text.

    The input must contain every line of each file, with ``line_no`` and ``file_size``. Each file
    becomes one value, so the caller must filter out large files.
    """
    text = array_join(sort_array(collect_list(struct("line_no", "line")))["line"], "\n")
    size_diff = col("file_size") - F.sum(octet_length("line") + 1)
    trailing_lf = when(size_diff.isin(0, BOM_LENGTH_BYTES), "\n").otherwise("")
    files = numbered_lines.groupBy(*FILE_KEYS, "file_size").agg(
        concat(text, trailing_lf).alias("line")
    )
    return files.select(*FILE_KEYS, lit(1).cast("long").alias("line_no"), "line")


def list_scanned_files(scan: DataFrame) -> list[str]:
    """Return the ``file_id`` of every input file of a scan, including empty files."""
    return [uri.replace("file:///", "file:/", 1) for uri in scan.inputFiles()]


def get_position_columns(lines: DataFrame) -> list[str]:
    """Return the columns that locate a line, which must be kept until line numbers are assigned."""
    return [
        name
        for name in (*FILE_KEYS, "line_no", POSITION_COLUMN)
        if name in lines.columns
    ]


def with_line_numbers(staged_df: DataFrame) -> DataFrame:
    """Convert ``place`` to a 1-based ``line_no``. Rows without a position keep their line number.

    The input must be materialized and have exactly one row per scanned line. Filters on the result
    are pushed down below the join with the per-split offsets.
    """
    if POSITION_COLUMN not in staged_df.columns:
        return staged_df
    split = col(f"{POSITION_COLUMN}.split")
    row_id = col(f"{POSITION_COLUMN}.row_id")
    cumulative_lines = F.sum("size").over(
        Window.partitionBy(FILE_KEYS).orderBy("_split")
    )
    offsets = (
        staged_df.where(split.isNotNull())
        .groupBy(*FILE_KEYS, split.alias("_split"))
        .agg(count("*").alias("size"), F.max(row_id).alias("last_id"))
        .select(
            *FILE_KEYS, "_split", (cumulative_lines - col("last_id")).alias("_shift")
        )
    )
    return (
        staged_df.withColumn("_split", split)
        .join(stage(offsets), [*FILE_KEYS, "_split"], "left")
        .withColumn("line_no", coalesce("line_no", row_id + col("_shift")))
        .select(staged_df.drop(POSITION_COLUMN).columns)
    )


def read_part_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a single file or a folder of part files as one sequence of numbered lines.

    Parts are concatenated in natural sort order of their names. A part boundary may fall inside a
    line or a character. ``folder`` and ``file_id`` are both set to the location.

    Raises ``ValueError`` for multiple compressed parts, because a trailing line feed can only be
    detected from a part's file size.
    """
    lines = stage(scan_lines(spark, location, "file_size"))
    lines = lines.select(
        "folder", "file_id", "file_size", f"{POSITION_COLUMN}.*", "line"
    )
    splits = stage(_compute_split_offsets(lines))
    if not splits.where("is_unmeasurable").isEmpty():
        raise ValueError(f"the pieces in {location} must not be compressed")

    row_id = col("row_id")
    starts_part, ends_part = (
        row_id.eqNullSafe(col(name)) for name in ("head_id", "tail_id")
    )
    bom = when(starts_part & col("lost_mark"), BYTE_ORDER_MARK).otherwise("")
    numbered_lines = lines.join(splits, ["file_id", "split"]).withColumn(
        "line_no", row_id + splits.shift
    )
    fragment = struct("piece", concat(bom, "line").alias("line"))
    boundary_lines = (
        numbered_lines.where(starts_part | ends_part)
        .groupBy("folder", "line_no")
        .agg(array_join(sort_array(collect_list(fragment))["line"], "").alias("line"))
    )
    all_lines = (
        numbered_lines.where(~starts_part & ~ends_part)
        .select(boundary_lines.columns)
        .union(boundary_lines)
    )
    return all_lines.select("folder", col("folder").alias("file_id"), "line_no", "line")


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's row id to line number offset and the row ids at its part boundaries."""
    splits = lines.groupBy(*FILE_KEYS, "file_size", "split").agg(
        count("*").alias("size"),
        F.sum(octet_length("line") + 1).alias("bytes"),
        F.min("row_id").alias("first_id"),
        F.max("row_id").alias("last_id"),
    )
    folder_window = Window.partitionBy("folder")
    part_window = Window.partitionBy(FILE_KEYS)
    preceding_window = folder_window.orderBy("piece", "split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_first_split, is_last_split = (
        col("split") == agg_fn("split").over(part_window) for agg_fn in (F.min, F.max)
    )
    # A missing trailing line feed lowers the difference by one byte. A leading BOM, which Spark
    # strips, raises it by the BOM's length.
    size_diff = col("file_size") - F.sum("bytes").over(part_window)
    ends_mid_line = size_diff.isin(-1, BOM_LENGTH_BYTES - 1)
    has_bom = size_diff.isin(BOM_LENGTH_BYTES, BOM_LENGTH_BYTES - 1)
    is_later_part = col("piece") > F.min("piece").over(folder_window)
    is_multipart = F.max("piece").over(folder_window) > F.min("piece").over(
        folder_window
    )
    return (
        splits.withColumn("piece", struct(_zero_pad_numbers(col("file_id")), "file_id"))
        .withColumn("feeds", col("size") - (is_last_split & ends_mid_line).cast("int"))
        .select(
            "file_id",
            "split",
            "piece",
            (
                zeroifnull(F.sum("feeds").over(preceding_window)) + 1 - col("first_id")
            ).alias("shift"),
            when(is_first_split, col("first_id")).alias("head_id"),
            when(is_last_split, col("last_id")).alias("tail_id"),
            (has_bom & is_later_part).alias("lost_mark"),
            (is_multipart & (size_diff != 0) & ~ends_mid_line & ~has_bom).alias(
                "is_unmeasurable"
            ),
        )
    )


def _zero_pad_numbers(name: Column) -> Column:
    """Zero-pad each number in a name to 20 digits, so that part 9 sorts before part 10."""
    padded = regexp_replace(name, "([0-9]+)", "0" * 20 + "$1")
    return regexp_replace(padded, "0*([0-9]{20,})", "$1")
