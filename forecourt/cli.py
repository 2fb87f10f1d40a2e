"""Run jobs over used-car listings."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.catalog import all_queries
from forecourt.learning.band_guess import learn_bands
from forecourt.learning.fair_price import learn_prices
from forecourt.learning.slow_sales import learn_slow_sales
from forecourt.operators.cleaning_profiles import PROFILES
from forecourt.plans.bands.band_reports import write_numbered_band_stats
from forecourt.plans.bands.vocabulary import write_band_word_counts
from forecourt.plans.engines.groups import write_model_profiles
from forecourt.plans.exports.datasets import (
    EXPORT_POSITIONS,
    check_folders,
    restore_datasets,
    write_dataset_reports,
    write_dataset_texts,
)
from forecourt.plans.exports.dumps import ingest_dump
from forecourt.plans.exports.ingest import ingest_exports
from forecourt.plans.exports.typed_tables import load_folders
from forecourt.plans.exports.uploads import report_on_all_files
from forecourt.plans.prices.estimates import write_model_sample, write_vehicle_sketches
from forecourt.plans.prices.market import query_cars
from forecourt.plans.quality.duplicates import write_deduplicated
from forecourt.plans.quality.validation import write_clean_listings, write_quarantine
from forecourt.plans.quality.versions import reconcile_reports
from forecourt.plans.reports import REPORTS, Report, write_report
from forecourt.plans.upkeep.incremental import ModelStatsTable
from forecourt.plans.upkeep.listings_table import ListingsTable
from forecourt.plans.upkeep.publishing import publish_reports
from forecourt.plans.upkeep.scaling import write_scaled_datasets
from forecourt.session import build_session
from forecourt.sources.listings import Source, open_source, read_listings
from forecourt.sources.sinks import validate_no_path_overlap, write_table
from forecourt.sources.tables import CAR_FIELDS
from forecourt.sources.workspace import short_lived_scratch
from forecourt.streaming import change_feed, live_reports, upload_feed
from forecourt.streaming.batches import read_stream, stream_lines

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
INPUT_OPTIONS = ("input", "uploads", "listings", "dump")

# Jobs that require only an input and an output location.
PLAIN_JOBS = {
    "publish": publish_reports,
    "reconcile": reconcile_reports,
    "ingest": ingest_exports,
    "ingest-dump": ingest_dump,
    "clean": write_clean_listings,
    "quarantine": write_quarantine,
    "dedupe": write_deduplicated,
    "profiles": write_model_profiles,
    "word-counts": write_band_word_counts,
    "numbered-bands": write_numbered_band_stats,
    "sample": write_model_sample,
    "sketch-vehicles": write_vehicle_sketches,
    "learn-prices": learn_prices,
    "learn-bands": learn_bands,
    "learn-slow-sales": learn_slow_sales,
}

# The subset of PLAIN_JOBS that open their own input and therefore need the multiline flag.
OPENING_JOBS = (publish_reports, ingest_exports)

# Maps each stream to its job and the table that defines its input schema.
STREAMS = {
    "model_stats": (live_reports.keep_model_stats, "listings"),
    "similar_components": (live_reports.keep_similar_components, "listings"),
    "price_band_words": (live_reports.keep_price_band_words, "listing_changes"),
    "current_listings": (change_feed.keep_current_listings, "listing_changes"),
    "daily_activity": (change_feed.keep_daily_activity, "listing_changes"),
    "price_drops": (change_feed.keep_price_drops, "listing_changes"),
    "time_to_removal": (change_feed.keep_time_to_removal, "listing_changes"),
    "deal_alerts": (change_feed.keep_deal_alerts, "listing_changes"),
    "upload_ingest": (upload_feed.keep_uploads_loaded, "dealer_uploads"),
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print a preview of its result and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark, options = build_session(), vars(args)
    try:
        if options.get("output"):
            validate_no_path_overlap(
                spark, filter(None, map(options.get, INPUT_OPTIONS)), args.output
            )
        with short_lived_scratch():
            args.run(spark, args).show(PREVIEW_ROWS, truncate=60)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one report from Parquet or CSV listings."""
    options = args.text, args.keep_rejected, args.max_rejected
    return write_report(
        spark,
        _build_report(args),
        _open_input_source(spark, args),
        args.output,
        *options,
    )


def _run_datasets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one report for each labelled CSV dataset."""
    positions = EXPORT_POSITIONS if args.by_position else None
    return write_dataset_reports(
        spark,
        _build_report(args),
        dict(args.dataset),
        args.output,
        positions,
        args.multiline,
        args.text,
    )


def _run_dataset_texts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write all three reports as sorted text for each labelled CSV dataset."""
    return write_dataset_texts(spark, dict(args.dataset), args.output, args.multiline)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load each labelled CSV dataset into a table with an inferred schema."""
    return load_folders(spark, dict(args.dataset), args.output, args.multiline)


def _run_all_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one price band report over CSV exports and dealer files, listing excluded input."""
    return report_on_all_files(
        spark, args.input, args.uploads, args.output, args.multiline
    )


def _run_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check which labelled CSV datasets are usable."""
    return check_folders(spark, dict(args.dataset), args.multiline)


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Unpack the exports archived in a data folder into CSV files."""
    datasets = restore_datasets(spark, args.input, args.output)
    return spark.createDataFrame(
        sorted(datasets.items()), "dataset string, location string"
    )


def _run_scale(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write downsampled or upsampled copies of the listings."""
    return write_scaled_datasets(
        spark, _open_input_source(spark, args), args.output, args.percent, args.seed
    )


def _run_merge_stats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a named batch of new listings into the model statistics table."""
    table = ModelStatsTable(spark, args.output)
    table.merge(
        read_listings(spark, _open_input_source(spark, args), CAR_FIELDS),
        lit(args.batch),
    )
    return table.read()


def _run_merge_changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a named batch of changes into the listings table."""
    table = ListingsTable(spark, args.output)
    if args.dump:
        dump = open_source(spark, args.dump, args.multiline)
        table.store(read_listings(spark, dump, ["listing_id"]))
    table.merge(args.batch, spark.read.parquet(args.input))
    return table.read()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the valid listings, exposed as the ``cars`` view."""
    return _maybe_write(
        query_cars(spark, _open_input_source(spark, args), args.statement), args.output
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of raw tables."""
    return _maybe_write(all_queries()[args.name](spark, args.input), args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from Parquet files arriving in a folder."""
    job, table = STREAMS[args.name]
    stream = read_stream(spark, args.input, table)
    if job is not change_feed.keep_deal_alerts:
        return job(stream, args.output, args.every)
    if not args.listings:
        raise ValueError("deal_alerts needs --listings to take its benchmarks from")
    return job(stream, args.listings, args.output, args.every)


def _run_dealer_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest dealer CSV files arriving in a folder."""
    return upload_feed.keep_files_loaded(
        stream_lines(spark, args.input), args.output, args.every
    )


def _run_plain_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = PLAIN_JOBS[args.command]
    if job is ingest_dump:
        return job(spark, args.input, args.output)
    if job in OPENING_JOBS:
        return job(spark, args.input, args.output, args.multiline)
    return job(spark, _open_input_source(spark, args), args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        summary = _docstring_summary(PLAIN_JOBS.get(name, handler))
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        for option in path_options:
            command.add_argument(f"--{option}", required=True, metavar="LOCATION")
        return command

    report = add_command("report", _run_report, "input", "output")
    datasets = add_command("datasets", _run_datasets, "output")
    dataset_texts = add_command("dataset-texts", _run_dataset_texts, "output")
    load = add_command("load", _run_load, "output")
    check = add_command("check", _run_check)
    sql = add_command("sql", _run_sql, "input")
    query = add_command("query", _run_query, "input")
    stream = add_command("stream", _run_stream, "input", "output")
    dealer_files = add_command("dealer-files", _run_dealer_files, "input", "output")
    scale = add_command("scale", _run_scale, "input", "output")
    merge_stats = add_command("merge-stats", _run_merge_stats, "input", "output")
    merge_changes = add_command("merge-changes", _run_merge_changes, "input", "output")
    all_files = add_command("all-files", _run_all_files, "input", "uploads", "output")
    add_command("restore", _run_restore, "input", "output")
    plain_commands = {
        job: add_command(name, _run_plain_job, "input", "output")
        for name, job in PLAIN_JOBS.items()
    }
    dataset_commands = [datasets, dataset_texts, load, check]
    csv_commands = [
        report,
        sql,
        scale,
        merge_stats,
        merge_changes,
        all_files,
        *dataset_commands,
    ]
    csv_commands += [
        command for job, command in plain_commands.items() if job is not ingest_dump
    ]

    for command in (report, datasets):
        command.add_argument(
            "name", choices=REPORTS, metavar="REPORT", help="%(choices)s"
        )
        command.add_argument(
            "--profile", choices=PROFILES, metavar="PROFILE", help="%(choices)s"
        )
        command.add_argument(
            "--tolerance", type=float, help="for similar engines; default 0.1"
        )
        command.add_argument(
            "--text", action="store_true", help="also write text lines"
        )
    for command in csv_commands:
        command.add_argument(
            "--multiline",
            action="store_true",
            help="the CSV has line breaks inside quotes",
        )
    for command in dataset_commands:
        command.add_argument(
            "--dataset",
            required=True,
            action="append",
            type=_parse_labelled_path,
            metavar="LABEL=LOCATION",
        )
    for command in (merge_stats, merge_changes):
        command.add_argument(
            "--batch", required=True, help="a batch is merged only once"
        )
    for command in (stream, dealer_files):
        command.add_argument(
            "--every", metavar="INTERVAL", help="keep running: '5 minutes'"
        )
    for command in (sql, query):
        command.add_argument(
            "--output", metavar="LOCATION", help="also write the result there"
        )

    report.add_argument(
        "--keep-rejected", action="store_true", help="also write dropped rows"
    )
    report.add_argument(
        "--max-rejected", type=float, metavar="SHARE", help="fail beyond it"
    )
    datasets.add_argument(
        "--by-position", action="store_true", help="ignore the header's names"
    )
    sql.add_argument("statement")
    query.add_argument("name", choices=all_queries(), metavar="QUERY")
    stream.add_argument("name", choices=STREAMS, metavar="STREAM", help="%(choices)s")
    stream.add_argument(
        "--listings", metavar="LOCATION", help="benchmarks for deal_alerts"
    )
    merge_changes.add_argument(
        "--dump", metavar="LOCATION", help="store these listings first"
    )
    scale.add_argument("--percent", required=True, action="append", type=int)
    scale.add_argument("--seed", type=int, default=0)
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _parse_labelled_path(text: str) -> tuple[str, str]:
    label, _, location = text.partition("=")
    if not location:
        raise argparse.ArgumentTypeError(f"expected LABEL=LOCATION, got {text!r}")
    return label, location


def _build_report(args: argparse.Namespace) -> Report:
    report = REPORTS[args.name]
    if args.profile:
        report = replace(report, profile=PROFILES[args.profile])
    if args.tolerance is not None:
        if not hasattr(report, "tolerance"):
            raise ValueError(f"{args.name} has no tolerance")
        report = replace(report, tolerance=args.tolerance)
    return report


def _open_input_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    return open_source(spark, args.input, args.multiline)


def _maybe_write(rows: DataFrame, output: str | None) -> DataFrame:
    return write_table(rows, output) if output else rows
