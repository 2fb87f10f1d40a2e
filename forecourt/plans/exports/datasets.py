"""Run a report over multiple labelled CSV datasets at once.

All datasets share the same Spark jobs, with the label as an additional grouping key. An unusable
dataset is reported and produces no rows; it never fails the run for the others.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
)

from forecourt.operators import cleaning
from forecourt.operators.cleaning_profiles import VALID, CleaningProfile
from forecourt.plans import reports
from forecourt.session import run_concurrently
from forecourt.sources.csv_lines import CsvLines, line_problem, restore_archived_folders
from forecourt.sources.labelled import LabelledDatasets, tag_rejected_lines
from forecourt.sources.listings import require_columns
from forecourt.sources.replacement import OutputTransaction
from forecourt.sources.sinks import (
    read_sorted_lines,
    read_back_parquet,
    prevent_input_overwrite,
    write_sorted_lines,
    write_table,
)
from forecourt.sources.storage import join_path
from forecourt.sources.tables import CAR_FIELDS, REPORT_FIELDS, read_table
from forecourt.sources.workspace import (
    checkpoint,
    new_scratch_folder,
    short_lived_scratch,
    stage,
)

# Zero-based field positions in the standard 66-column export.
EXPORT_POSITIONS = {"make_name": 42, "model_name": 45, "price": 48, "year": 65}

# Label of the baseline dataset that the others were sampled or scaled up from.
FULL_DATASET = "100%"

TEXT_REPORTS = (
    "model_stats_null_tokens",
    "price_band_alpha_words",
    "similar_components",
)

# Spark reads an empty partition value back as null, so empty labels need restoring.
EMPTY_LABEL = {"dataset": ""}


@prevent_input_overwrite("datasets")
@short_lived_scratch()
def write_dataset_reports(
    spark: SparkSession,
    report: reports.Report,
    datasets: Mapping[str, str],
    output: str,
    positions: Mapping[str, int] | None = None,
    multiline: bool = False,
    as_text: bool = False,
) -> DataFrame:
    """Write a report for each dataset in ``datasets``, a mapping of label to CSV location.

    Under ``output``, ``report``, any intermediate tables and the optional sorted ``text`` are
    partitioned by dataset. ``status`` records which datasets were usable, and ``rejected`` holds
    lines that failed parsing or validation, with line number and reason. All outputs are replaced
    in one transaction. ``positions`` selects fields by position instead of by header name, and
    ``multiline`` allows line breaks in quoted fields.
    """
    if positions:
        require_columns(list(positions), report.raw_columns)

    def parse_and_validate(csv: CsvLines) -> DataFrame:
        return _validate_lines(
            csv.parse(report.raw_columns, positions), report.profile, report.columns
        )

    inputs = LabelledDatasets.from_folders(
        spark, datasets, parse_and_validate, multiline
    )
    with OutputTransaction(spark) as txn:
        report_df = _write(
            report,
            inputs,
            txn,
            output,
            () if positions else report.raw_columns,
            as_text,
        )
    return read_back_parquet(report_df, join_path(output, "report")).fillna(EMPTY_LABEL)


@prevent_input_overwrite("datasets")
def write_dataset_texts(
    spark: SparkSession,
    datasets: Mapping[str, str],
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Write the three ``TEXT_REPORTS`` for each dataset from a single scan, one folder per report.

    Records with more fields than their header are rejected. Returns every written ``line`` with
    its ``dataset``, ``report`` and ``line_no``, as read back from the text files.
    """

    def parse(csv: CsvLines) -> DataFrame:
        return csv.parse(REPORT_FIELDS).drop("fields")

    def write_report(name: str) -> None:
        report = reports.REPORTS[name]
        lines_df = _validate_lines(
            inputs.lines, replace(report.profile, arity="at_most"), report.columns
        )
        report_inputs = replace(inputs, lines=stage(lines_df))
        _write(
            report,
            report_inputs,
            txn,
            join_path(output, name),
            report.raw_columns,
            as_text=True,
        )

    def read_report(name: str) -> DataFrame:
        text_df = read_sorted_lines(spark, join_path(output, name, "text"), "dataset")
        return text_df.select("dataset", lit(name).alias("report"), "line_no", "line")

    with short_lived_scratch(), OutputTransaction(spark) as txn:
        inputs = LabelledDatasets.from_folders(spark, datasets, parse, multiline)
        run_concurrently(spark, *[partial(write_report, name) for name in TEXT_REPORTS])
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(read_report, name) for name in TEXT_REPORTS]),
    )


def check_datasets(labels_df: DataFrame, csv: CsvLines) -> DataFrame:
    """Check whether a report can run on each ``dataset`` and ``folder`` in ``labels_df``.

    See ``LabelledDatasets.status`` for a description of the result.
    """
    return (
        LabelledDatasets.from_archive(labels_df, csv, _validate)
        .status(CAR_FIELDS)
        .drop("read_error")
    )


def check_folders(
    spark: SparkSession, datasets: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Run the same checks as ``check_datasets`` on a mapping of label to CSV location.

    A dataset with a file that cannot be read is ``unreadable``, and ``read_error`` names the file.
    """
    return LabelledDatasets.from_folders(spark, datasets, _validate, multiline).status(
        CAR_FIELDS
    )


def model_stats_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model statistics for each labelled dataset from its CSV files."""
    return _report_on_archive(spark, data_dir, reports.MODEL_STATS)


def model_stats_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-dataset model stats from positional fields, with no price cap or engine check."""
    return _report_on_archive(
        spark, data_dir, reports.MODEL_STATS_UNCAPPED, EXPORT_POSITIONS
    )


def price_bands_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price band report for each labelled dataset from its CSV files."""
    return _report_on_archive(spark, data_dir, reports.ALL_WORD_BANDS)


def similar_components_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of models with similar engines in each labelled CSV dataset."""
    return _report_on_archive(spark, data_dir, reports.STAGED_COMPONENTS)


def dataset_text_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three reports for each labelled dataset as numbered lines of sorted text files."""
    datasets = restore_datasets(spark, data_dir, new_scratch_folder(spark))
    return write_dataset_texts(spark, datasets, new_scratch_folder(spark))


def dataset_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preflight check showing which labelled datasets are usable and why others are not."""
    csv = CsvLines.from_table(read_table(spark, data_dir, "export_lines"))
    return check_datasets(read_table(spark, data_dir, "datasets"), csv)


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each dataset's drift from the baseline in listing share and mean price per make."""
    csv = CsvLines.from_table(read_table(spark, data_dir, "export_lines"))
    make_stats_df = checkpoint(
        cleaning.clean(csv.records(CAR_FIELDS), ["folder", "make_name", "price"])
        .groupBy("folder", "make_name")
        .agg(count("*").alias("listing_count"), avg("price").alias("avg_price"))
        .join(read_table(spark, data_dir, "datasets"), "folder")
    )
    # Safe to collect: only one row per dataset label.
    sizes = dict(make_stats_df.groupBy("dataset").agg(F.sum("listing_count")).collect())
    baseline_size = sizes.pop(FULL_DATASET, 1)
    other_labels = lit(list(sizes)).cast("array<string>")
    size_by_label = map_from_arrays(
        other_labels, lit(list(sizes.values())).cast("array<bigint>")
    )

    is_baseline = col("dataset") == FULL_DATASET
    baseline_df = make_stats_df.where(is_baseline).select(
        explode(other_labels).alias("dataset"),
        "make_name",
        col("listing_count").alias("base_count"),
        col("avg_price").alias("base_price"),
    )
    count_columns = ["listing_count", "base_count"]
    return (
        make_stats_df.where(~is_baseline)
        .join(baseline_df, ["dataset", "make_name"], "full")
        .fillna(0, count_columns)
        .select(
            "dataset",
            "make_name",
            *count_columns,
            (col("listing_count") / size_by_label[col("dataset")]).alias(
                "listing_share"
            ),
            (col("base_count") / baseline_size).alias("base_share"),
            (col("avg_price") / col("base_price")).alias("price_ratio"),
        )
    )


@prevent_input_overwrite("data_dir", "root")
@short_lived_scratch()
def restore_datasets(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """Restore the archived exports in ``data_dir`` to CSV and return each dataset's location."""
    folder_by_label = dict(read_table(spark, data_dir, "datasets").collect())
    archive_df = read_table(spark, data_dir, "export_lines")
    location_by_folder = restore_archived_folders(
        archive_df, sorted(set(folder_by_label.values())), root
    )
    return {
        label: location_by_folder[folder] for label, folder in folder_by_label.items()
    }


def _report_on_archive(
    spark: SparkSession,
    data_dir: str,
    report: reports.Report,
    positions: Mapping[str, int] | None = None,
) -> DataFrame:
    output = new_scratch_folder(spark)
    with short_lived_scratch():
        datasets = restore_datasets(spark, data_dir, new_scratch_folder(spark))
        return write_dataset_reports(spark, report, datasets, output, positions)


def _write(
    report: reports.Report,
    inputs: LabelledDatasets,
    txn: OutputTransaction,
    output: str,
    required_columns: Sequence[str],
    as_text: bool,
) -> DataFrame:
    """Stage one report's output tables in the transaction and return the report rows."""

    def stage_output(name: str) -> str:
        return txn.draft(join_path(output, name))

    def write_partitioned(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, stage_output(name), ["dataset"]).fillna(EMPTY_LABEL)

    def write_report() -> DataFrame:
        valid_df = inputs.lines.where(col("reject_reason").isNull())
        listings_df = valid_df.join(inputs.labels, "folder").select(
            "dataset", *report.columns
        )
        report_df = write_partitioned(
            report.build(listings_df, ["dataset"], write_partitioned), "report"
        )
        if as_text:
            write_sorted_lines(
                report_df, stage_output("text"), report.line(), "dataset", report.order
            )
        else:
            txn.retire(join_path(output, "text"))
        return report_df

    write_status = partial(
        inputs.write_status, stage_output("status"), required_columns
    )
    write_rejected = partial(inputs.write_rejected, stage_output("rejected"))
    return run_concurrently(
        inputs.lines.sparkSession, write_report, write_status, write_rejected
    )[0]


def _validate(csv: CsvLines) -> DataFrame:
    return _validate_lines(csv.parse(CAR_FIELDS), VALID)


def _validate_lines(
    parsed_df: DataFrame, profile: CleaningProfile, columns: Sequence[str] = ()
) -> DataFrame:
    """Cast and validate each line. Invalid lines get a ``reject_reason`` and keep their text."""
    source_columns = tuple(cleaning.get_source_columns(profile, columns))
    reason = coalesce(
        line_problem(profile.arity, source_columns), cleaning.reject_reason(profile)
    )
    return tag_rejected_lines(
        cleaning.parse(parsed_df, profile), reason, *cleaning.values(columns, profile)
    )
