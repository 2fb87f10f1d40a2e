"""Row-level reconciliation between report versions."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from forecourt.operators.reconciliation import reconcile
from forecourt.plans.reports import CLOSED_GROUPS, REPORTS
from forecourt.session import run_concurrently
from forecourt.sources.listings import Source, materialize_source, read_listings
from forecourt.sources.replacement import OutputTransaction
from forecourt.sources.sinks import (
    read_back_parquet,
    prevent_input_overwrite,
    write_table,
)
from forecourt.sources.storage import join_path
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch, stage

# Maps each main report to the version it is compared with by default.
REPORT_VERSION_PAIRS = {
    "model_stats": "model_stats_null_tokens",
    "price_band_report": "price_band_alpha_words",
    "similar_neighbours_by_listing": "similar_neighbours_by_model",
}

# Treat means that differ by one cent after rounding as equal.
TOLERANCE = 0.015


@prevent_input_overwrite()
@short_lived_scratch()
def reconcile_reports(
    spark: SparkSession,
    source: Source,
    output: str,
    versions: Mapping[str, str] = REPORT_VERSION_PAIRS,
) -> DataFrame:
    """Compare pairs of report versions on the same input and write the mismatched rows.

    ``versions`` maps each left report name to a right report name. Unmatched and differing rows
    are written, with the values from both sides, to a directory named after the left report.
    Returns ``output/verdicts``, which holds the ``status`` per ``report`` and ``row_key``.
    All outputs are replaced in one transaction. CSV input is parsed once for all reports.
    """
    for left, right in versions.items():
        reports = REPORTS[left], REPORTS[right]
        # Closed groups can share a name, so they have no unique join key.
        if reports[0].keys != reports[1].keys or CLOSED_GROUPS in reports:
            raise ValueError(f"the rows of {left} and {right} cannot be matched")
    source = materialize_source(spark, source)

    def build_report(name: str) -> DataFrame:
        report = REPORTS[name]
        return report(
            read_listings(spark, source, report.raw_columns, report.profile.arity)
        )

    def reconcile_pair(left: str, right: str) -> DataFrame:
        keys = REPORTS[left].keys
        report_dfs = run_concurrently(
            spark, partial(build_report, left), partial(build_report, right)
        )
        comparison = stage(
            reconcile(*report_dfs, keys, TOLERANCE, unordered=["top_words"])
        )
        write_table(
            comparison.where("status != 'equal'"), txn.draft(join_path(output, left))
        )
        row_key = array(*[col(name).cast("string") for name in keys]).alias("row_key")
        return comparison.select(
            lit(left).alias("report"), row_key, "status", "differing_columns"
        )

    with OutputTransaction(spark) as txn:
        comparisons = run_concurrently(
            spark, *[partial(reconcile_pair, *pair) for pair in versions.items()]
        )
        row_statuses = reduce(DataFrame.union, comparisons)
        write_table(row_statuses, txn.draft(join_path(output, "verdicts")))
    return read_back_parquet(row_statuses, join_path(output, "verdicts"))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two versions of each main report, labelling rows as equal, different or unmatched."""
    return reconcile_reports(
        spark, read_table(spark, data_dir, "listings"), new_scratch_folder(spark)
    )
