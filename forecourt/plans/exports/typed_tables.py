"""Load labelled CSV datasets into typed tables using schema inference.

A dataset's schema is the union of its files' header columns, and each column gets the narrowest
type that fits all its values. Files may reorder or omit columns. The text is scanned and split
once; inference and casting both read the staged fields.
"""

from collections.abc import Mapping
from functools import partial, reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    transform,
    when,
)

from forecourt.functions.csv_text import unquoted
from forecourt.functions.csv_types import (
    TYPES,
    try_cast_text,
    quoted_name,
    deduplicate_column_names,
)
from forecourt.plans.exports.inspection import column_types
from forecourt.session import run_concurrently
from forecourt.sources import storage
from forecourt.sources.csv_lines import CsvLines, has_arity, line_problem
from forecourt.sources.labelled import LabelledDatasets, tag_rejected_lines
from forecourt.sources.replacement import OutputTransaction
from forecourt.sources.sinks import prevent_input_overwrite, write_table
from forecourt.sources.storage import join_path
from forecourt.sources.tables import read_table
from forecourt.sources.text_files import FILE_KEYS, with_line_numbers
from forecourt.sources.workspace import new_scratch_folder, short_lived_scratch, stage

# Columns added to every table alongside the source columns.
METADATA_COLUMNS = ("file_id", "line_no", "unfit_columns")

# Column metadata key that stores a renamed column's original header name.
HEADER_NAME = "header_name"

VALUES_SCHEMA = (
    "dataset string, file_id bigint, line_no bigint, "
    + "".join(f"{dtype}_values array<{dtype}>, " for dtype in TYPES)
    + "unfit_columns array<string>"
)


@prevent_input_overwrite("datasets")
@short_lived_scratch()
def load_folders(
    spark: SparkSession,
    datasets: Mapping[str, str],
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Load datasets from a mapping of label to CSV location and return their load status.

    Writes one table per non-empty dataset to ``output/tables``; open them with ``read_tables``.
    Each row includes its ``file_id`` and ``line_no``. Types are inferred from records whose field
    count matches their header. Other records are still loaded: values that fail to cast become
    null and their columns are listed in ``unfit_columns``. ``output/status`` reports which datasets
    were skipped and why, and ``output/rejected`` holds the malformed lines. All three outputs are
    replaced together.
    """
    return _load_typed_tables(
        LabelledDatasets.from_folders(spark, datasets, _split_lines, multiline), output
    )


@prevent_input_overwrite("archive")
@short_lived_scratch()
def load_archive(
    spark: SparkSession, labels: DataFrame, archive: DataFrame, output: str
) -> DataFrame:
    """Like ``load_folders``, but read each dataset's ``folder`` from a table of archived lines."""

    def split_and_stage(csv: CsvLines) -> DataFrame:
        # Sort by folder so that each dataset's scan can skip the other folders' rows.
        return stage(_split_lines(csv).sortWithinPartitions("folder"))

    csv = CsvLines.from_table(archive)
    return _load_typed_tables(
        LabelledDatasets.from_archive(labels, csv, split_and_stage), output
    )


def read_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the typed tables under ``output``, keyed by dataset label."""
    folder = join_path(output, "tables")
    names = storage.list_names(spark, folder)
    read_tasks = [
        partial(spark.read.parquet, join_path(folder, name)) for name in names
    ]
    tables = run_concurrently(spark, *read_tasks)
    return {
        unquote(name.partition("=")[2]): table for name, table in zip(names, tables)
    }


def values_by_type(table: DataFrame) -> DataFrame:
    """Convert a typed table to a common schema: one array per type, ordered by column name."""
    fields = [field for field in table.schema if field.name not in METADATA_COLUMNS]
    fields.sort(key=lambda field: field.metadata.get(HEADER_NAME, field.name))

    def build_value_array(dtype: str) -> Column:
        names = [
            field.name for field in fields if field.dataType.simpleString() == dtype
        ]
        return (
            array(*map(quoted_name, names))
            .cast(f"array<{dtype}>")
            .alias(f"{dtype}_values")
        )

    return table.select(
        "file_id", "line_no", *map(build_value_array, TYPES), "unfit_columns"
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every labelled dataset with an inferred schema and read all its records back."""
    labels, archive = (
        read_table(spark, data_dir, name) for name in ("datasets", "export_lines")
    )
    load_archive(spark, labels, archive, output := new_scratch_folder(spark))
    tables = [
        values_by_type(table).select(lit(label).alias("dataset"), "*")
        for label, table in read_tables(spark, output).items()
    ]
    return (
        reduce(DataFrame.union, tables)
        if tables
        else spark.createDataFrame([], VALUES_SCHEMA)
    )


def _split_lines(csv: CsvLines) -> DataFrame:
    is_exact = has_arity("exact").alias("is_exact")
    return tag_rejected_lines(csv.parse(), line_problem("any"), "fields", is_exact)


def _load_typed_tables(datasets: LabelledDatasets, output: str) -> DataFrame:
    spark = datasets.lines.sparkSession
    with OutputTransaction(spark) as transaction:
        status_path, rejected_path, tables_path = (
            transaction.draft(join_path(output, name))
            for name in ("status", "rejected", "tables")
        )
        types, loadable_labels, _ = run_concurrently(
            spark,
            partial(
                stage, column_types(datasets.lines.where("is_exact"), datasets.headers)
            ),
            partial(datasets.write_status, status_path),
            partial(datasets.write_rejected, rejected_path),
        )
        records = with_line_numbers(datasets.lines).where("is_record")
        typed_records = _cast_records(records, datasets.headers, types)
        # Small enough to collect: one row per label, and one per column of each folder.
        folder_by_label = dict(datasets.labels.select("dataset", "folder").collect())
        columns = sorted(
            types.collect(), key=lambda column: (column.position, column.column_name)
        )

        def write_dataset(label: str) -> None:
            dataset_columns = [
                column for column in columns if column.folder == folder_by_label[label]
            ]
            table = _named(
                typed_records.where(col("folder") == folder_by_label[label]),
                dataset_columns,
            )
            write_table(
                table, join_path(tables_path, f"dataset={quote(label, safe='')}")
            )

        run_concurrently(
            spark, *[partial(write_dataset, label) for label in loadable_labels]
        )
        storage.write_note(spark, join_path(tables_path, "_SUCCESS"))
    return spark.read.parquet(join_path(output, "status"))


def _cast_records(
    records: DataFrame, headers: DataFrame, types: DataFrame
) -> DataFrame:
    """Cast each record into one array per type and list failed casts in ``unfit_columns``.

    Values are ordered by column name. Arrays let all folders share one query plan, whose size does
    not depend on the number of columns.
    """

    def collect_column_names(dtype: str) -> Column:
        name = when(col("inferred_type") == dtype, col("column_name"))
        return sort_array(collect_list(name)).alias(f"{dtype}_names")

    def get_field_indices(dtype: str) -> Column:
        return transform(
            f"{dtype}_names", lambda name: array_position("header", name) - 1
        )

    def extract_raw_values(dtype: str) -> Column:
        return transform(
            f"{dtype}_at", lambda i: unquoted(get("fields", i.cast("int")))
        )

    def cast_values(dtype: str) -> Column:
        return transform(f"{dtype}_texts", lambda text: try_cast_text(text, dtype))

    def find_failed_casts(dtype: str) -> Column:
        texts = col(f"{dtype}_texts")
        values = col(f"{dtype}_values")
        return F.filter(
            f"{dtype}_names", lambda _, i: texts[i].isNotNull() & values[i].isNull()
        )

    # A folder whose headers have no column names has no inferred types, but may still have records.
    folders = headers.select("folder").distinct().join(types, "folder", "left")
    layouts = headers.join(
        folders.groupBy("folder").agg(*map(collect_column_names, TYPES)), "folder"
    )
    layouts = layouts.withColumns(
        {f"{dtype}_at": get_field_indices(dtype) for dtype in TYPES}
    )
    return (
        records.join(stage(layouts.drop("header", "header_line")), FILE_KEYS)
        .withColumns({f"{dtype}_texts": extract_raw_values(dtype) for dtype in TYPES})
        .withColumns({f"{dtype}_values": cast_values(dtype) for dtype in TYPES})
        .withColumn(
            "unfit_columns", sort_array(concat(*map(find_failed_casts, TYPES[:-1])))
        )
    )


def _named(typed_records: DataFrame, columns: list[Row]) -> DataFrame:
    """Expand one folder's value arrays into named columns, in the given order."""
    name_mapping = deduplicate_column_names(
        [column.column_name for column in columns], METADATA_COLUMNS
    )
    expr_by_name = {
        name: f"{dtype}_values[{i}]"
        for dtype in TYPES
        for i, name in enumerate(
            sorted(c.column_name for c in columns if c.inferred_type == dtype)
        )
    }
    table = typed_records.selectExpr(
        *map(expr_by_name.get, name_mapping), *METADATA_COLUMNS
    )
    output_columns = [
        (
            col(quoted_name(output_name)).alias(
                output_name, metadata={HEADER_NAME: header_name}
            )
            if output_name != header_name
            else quoted_name(output_name)
        )
        for header_name, output_name in name_mapping.items()
    ]
    return table.toDF(*name_mapping.values(), *METADATA_COLUMNS).select(
        *output_columns, *METADATA_COLUMNS
    )
