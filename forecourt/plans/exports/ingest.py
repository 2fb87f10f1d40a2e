"""Ingest bulk CSV exports into a typed table that records the outcome of every line.

Loaded listings and quarantined lines share one *ledger* table, partitioned by source file. A single
partition swap replaces all of a file's rows, even if its new version has no invalid lines or no
valid ones, so the listings and the quarantine always stay consistent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from forecourt.functions.means import exact_sum
from forecourt.operators.cleaning import parse, reject_reason, values
from forecourt.operators.cleaning_profiles import BANDS_NULL_TOKENS, VALID
from forecourt.operators.screening import read_counts
from forecourt.plans.quality.validation import write_quarantine
from forecourt.sources.csv_lines import CsvLines, classify_malformed_line
from forecourt.sources.listings import is_parquet
from forecourt.sources.replacement import OutputTransaction
from forecourt.sources.sinks import prevent_input_overwrite, write_files
from forecourt.sources.tables import (
    LISTING_FIELDS,
    SCHEMAS,
    read_table,
    get_table_location,
)
from forecourt.sources.text_files import (
    FILE_KEYS,
    POSITION_COLUMN,
    get_position_columns,
    with_line_numbers,
)
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch, stage

OUTCOMES = ("skipped", "malformed", "rejected", "loaded")


@prevent_input_overwrite()
@short_lived_scratch()
def ingest_exports(
    spark: SparkSession, source: str, output: str, multiline: bool = False
) -> DataFrame:
    """Load a table of export lines or a folder of CSV files and return a per-file ledger summary.

    Re-ingested files overwrite their partitions; other partitions are unchanged. To recover from an
    interruption, rerun the same load. For CSV files, ``multiline`` allows line breaks in quoted
    fields; each record then counts as one line, identified by its starting line number.
    """
    if is_parquet(spark, source):
        csv = CsvLines.from_table(
            spark.read.schema(SCHEMAS["export_lines"]).parquet(source)
        )
        entries_df = _build_ledger_entries(csv, identity=FILE_KEYS)
    else:
        csv = CsvLines.from_folders(spark, [source], multiline)
        # Identify files by URI, regardless of which source folder they were found through.
        entries_df = _build_ledger_entries(csv, identity=["file_id"])
        if POSITION_COLUMN in entries_df.columns:
            entries_df = with_line_numbers(stage(entries_df))
    partitioned_df = entries_df.hint("rebalance", "source").sortWithinPartitions(
        "source", "outcome"
    )
    with OutputTransaction(spark) as txn:
        write_files(partitioned_df, txn.draft_partitions(output), "parquet", ["source"])
    return summarise_ledger_by_file(
        spark.read.schema(entries_df.schema).parquet(output)
    )


def get_loaded_listings(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return the typed listings in a ledger with their source file and line number."""
    loaded_df = spark.read.parquet(ledger_path).where(col("outcome") == "loaded")
    return loaded_df.select(*FILE_KEYS, "line_no", "listing.*")


def get_quarantined_lines(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return a ledger's malformed and rejected lines with their raw text, source and reason."""
    quarantined_df = spark.read.parquet(ledger_path).where(
        col("outcome").isin("malformed", "rejected")
    )
    return quarantined_df.select(*FILE_KEYS, "line_no", "outcome", "reason", "line")


def summarise_ledger_by_file(ledger_df: DataFrame) -> DataFrame:
    """Count lines by outcome and sum the loaded prices for each file in a ledger."""
    return ledger_df.groupBy(*FILE_KEYS).agg(
        F.count("*").alias("line_count"),
        *[count_if(col("outcome") == name).alias(f"{name}_count") for name in OUTCOMES],
        coalesce(exact_sum("listing.price"), lit(0.0)).alias("price_sum"),
    )


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all exports and summarise line outcomes per file."""
    return ingest_exports(
        spark, get_table_location(data_dir, "export_lines"), new_scratch_folder(spark)
    )


def export_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export lines the alphabetic price band report keeps or rejects, by reason."""
    exports = CsvLines.from_table(read_table(spark, data_dir, "export_lines"))
    write_quarantine(
        spark, exports, quarantine_path := new_scratch_folder(spark), BANDS_NULL_TOKENS
    )
    counts = read_counts(spark, quarantine_path)
    rows = [
        (outcome, count, count / sum(counts.values()))
        for outcome, count in counts.items()
    ]
    return spark.createDataFrame(
        rows, "outcome string, line_count bigint, share double"
    )


def _build_ledger_entries(csv: CsvLines, identity: list[str]) -> DataFrame:
    lines_df = parse(csv.parse(LISTING_FIELDS), VALID)
    is_skipped = col("line_kind") == "skipped"
    reason = when(
        ~is_skipped, coalesce(classify_malformed_line(), reject_reason(VALID))
    )
    is_quarantined = col("reason").isNotNull()
    outcome = (
        when(is_skipped, "skipped")
        .when(classify_malformed_line().isNotNull(), "malformed")
        .when(is_quarantined, "rejected")
        .otherwise("loaded")
    )
    listing = struct(*values(LISTING_FIELDS, VALID))
    return lines_df.withColumn("reason", reason).select(
        # Hash the file identity so any file name yields a safe partition directory name.
        md5(to_json(struct(*identity))).alias("source"),
        *get_position_columns(lines_df),
        outcome.alias("outcome"),
        "reason",
        when(is_quarantined, col("line")).alias("line"),
        when(~is_skipped & ~is_quarantined, listing).alias("listing"),
    )
