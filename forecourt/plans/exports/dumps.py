"""Ingest a single CSV dump of any size with multiline quoted descriptions."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, struct, when

from forecourt.functions.csv_text import unquoted
from forecourt.functions.csv_types import try_cast_text, deduplicate_column_names
from forecourt.session import run_concurrently
from forecourt.sources.csv_lines import SKIPPED, CsvLines, line_problem
from forecourt.sources.replacement import OutputTransaction
from forecourt.sources.sinks import (
    read_back_parquet,
    prevent_input_overwrite,
    write_table,
)
from forecourt.sources.storage import join_path
from forecourt.sources.workspace import short_lived_scratch, stage

log = logging.getLogger(__name__)

# All other columns in a listings dump are strings.
LISTING_TYPES = {"listing_id": "bigint"}


@prevent_input_overwrite()
@short_lived_scratch()
def ingest_dump(
    spark: SparkSession,
    source: str,
    output: str,
    types: Mapping[str, str] = LISTING_TYPES,
) -> DataFrame:
    """Load a CSV dump with multiline quoted fields, tagging each record with its line number.

    The source is a file, or a folder of consecutive chunks split at arbitrary offsets. It is read
    in parallel, and only a single record needs to fit in memory.

    Writes and returns ``output/records``, with each record's starting ``line_no`` and one column
    per header name. Values are untrimmed strings unless overridden in ``types``, and null if empty
    or missing. Empty lines and repeated headers are skipped. Records that cannot be loaded without
    data loss go to ``output/rejected`` as ``ill_formed``, ``surplus_fields`` or ``unfit_value``.
    Both tables are replaced in one transaction.
    """
    csv = CsvLines.from_pieces(spark, source)
    header = next((row.header for row in csv.headers.collect()), [])
    output_names = deduplicate_column_names(filter(None, header), reserved=["line_no"])
    if not output_names:
        raise ValueError(f"{source} does not start with a header")

    raw_values = {
        name: unquoted(get("fields", header.index(name))) for name in output_names
    }
    typed_values = {
        name: try_cast_text(text, types.get(name, "string"))
        for name, text in raw_values.items()
    }
    cast_errors = [
        when(raw_values[name].isNotNull() & typed_values[name].isNull(), "unfit_value")
        for name in output_names.keys() & types.keys()
    ]
    reason = col("reject_reason")
    record = struct(
        *[value.alias(output_names[name]) for name, value in typed_values.items()]
    )
    lines_df = stage(
        csv.parse()
        .withColumn("reject_reason", coalesce(line_problem("at_most"), *cast_errors))
        .select(
            "line_no",
            reason,
            when(reason.isNotNull(), col("line")).alias("line"),
            when(reason.isNull(), record).alias("record"),
        )
    )
    tables = {
        "records": lines_df.where(reason.isNull()).select("line_no", "record.*"),
        "rejected": lines_df.where(reason != SKIPPED).select("line_no", "line", reason),
    }
    with OutputTransaction(spark) as txn:
        staging_paths = {name: txn.draft(join_path(output, name)) for name in tables}
        run_concurrently(
            spark,
            *[
                partial(write_table, tables[name], staging_paths[name])
                for name in tables
            ],
        )
    if not tables["rejected"].isEmpty():
        log.warning(
            "Some lines of %s were set aside in %s",
            source,
            join_path(output, "rejected"),
        )
    return read_back_parquet(tables["records"], join_path(output, "records"))
