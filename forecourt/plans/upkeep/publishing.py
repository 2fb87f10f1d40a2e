"""Publish the three main reports together, with a manifest that marks them as complete."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, expr, lit, xxhash64

from forecourt.plans.reports import (
    ALL_WORD_BANDS,
    MODEL_STATS,
    STAGED_COMPONENTS,
    write_report,
)
from forecourt.session import run_concurrently
from forecourt.sources import storage
from forecourt.sources.listings import (
    list_files,
    open_source,
    materialize_source,
    read_listings,
)
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.storage import join_path
from forecourt.sources.tables import REPORT_FIELDS, get_table_location
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch

log = logging.getLogger(__name__)

# Report name -> (report, SQL expression for the number of listings or models each row covers).
PUBLISHED = {
    "model_stats": (MODEL_STATS, "listing_count"),
    "price_band_report": (ALL_WORD_BANDS, "listing_count"),
    "similar_components": (STAGED_COMPONENTS, "size(members)"),
}
MANIFEST_SCHEMA = "report string, row_count bigint, covered_count bigint"


@prevent_input_overwrite()
@short_lived_scratch()
def publish_reports(
    spark: SparkSession, source: str, output: str, multiline: bool = False
) -> DataFrame:
    """Write the three main reports, then write and return their manifest.

    Each report includes its text output, rejected rows and materialized stages. Each completed
    folder gets a marker file with the input fingerprint. A run that resumes after an interruption
    skips reports with the current marker; any other run overwrites them all. The manifest is
    missing or empty while any report is being written.

    CSV input is parsed once for all reports. ``multiline`` allows line breaks in quoted fields.
    """
    opened_source = open_source(spark, source, multiline)
    # Fail fast on missing columns, before anything is written.
    read_listings(spark, opened_source, REPORT_FIELDS)
    marker = f"_input-{_compute_input_fingerprint(spark, source)}{'-multiline' if multiline else ''}"

    def has_marker(folder: str) -> bool:
        return storage.exists(spark, join_path(folder, marker))

    manifest_path = join_path(output, "manifest")
    folders = {name: join_path(output, name, "report") for name in PUBLISHED}
    pending = [
        name
        for name in folders
        if not has_marker(folders[name]) or has_marker(manifest_path)
    ]
    listings = (
        materialize_source(spark, opened_source, keep_text=True)
        if len(pending) > 1
        else opened_source
    )

    def publish(name: str) -> None:
        log.info("Publishing %s", name)
        report = PUBLISHED[name][0]
        folder = join_path(output, name)
        write_report(spark, report, listings, folder, as_text=True, keep_rejected=True)
        storage.write_note(spark, join_path(folders[name], marker))

    if pending and storage.exists(spark, manifest_path):
        write_table(spark.createDataFrame([], MANIFEST_SCHEMA), manifest_path)
    run_concurrently(spark, *[partial(publish, name) for name in pending])

    entries = [
        _build_manifest_entry(name, spark.read.parquet(folders[name]))
        for name in folders
    ]
    manifest_df = write_table(reduce(DataFrame.union, entries), manifest_path)
    storage.write_note(spark, join_path(manifest_path, marker))
    return manifest_df


def publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three main reports and return the row count and covered count of each."""
    return publish_reports(
        spark, get_table_location(data_dir, "listings"), new_scratch_folder(spark)
    )


def _build_manifest_entry(name: str, rows: DataFrame) -> DataFrame:
    covered_count = F.sum(expr(PUBLISHED[name][1]))
    return rows.agg(
        lit(name).alias("report"),
        count("*").alias("row_count"),
        coalesce(covered_count, lit(0)).alias("covered_count"),
    )


def _compute_input_fingerprint(spark: SparkSession, source: str) -> str:
    """Hash the names, sizes and modification times of the input files."""
    files = list_files(spark, source)
    return files.agg(F.hex(bit_xor(xxhash64(*files.columns)))).first()[0]
