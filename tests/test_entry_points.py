"""Test that file-based jobs account for every record and never overwrite their input.

The malformed lines and corrupt files are synthetic.
"""

import gzip

import pytest

from forecourt.plans.exports.datasets import (
    check_folders,
    write_dataset_reports,
    write_dataset_texts,
)
from forecourt.plans.exports.uploads import report_on_all_files
from forecourt.plans.quality.validation import write_clean_listings, write_quarantine
from forecourt.plans.reports import ALPHA_WORD_BANDS, MODEL_STATS, write_report
from forecourt.plans.upkeep.publishing import publish_reports
from forecourt.sources.csv_lines import CsvLines
from forecourt.sources.sinks import read_sorted_lines, write_sorted_lines, write_table
from forecourt.sources.tables import LISTING_FIELDS
from tests.support import make_df, listing, rows, read_output_lines, write_files


def record(columns=LISTING_FIELDS, **overrides) -> str:
    return ",".join(str(listing(**overrides).get(name, "")) for name in columns)


HEADER = ",".join(LISTING_FIELDS)
DIRTY_LINES = [
    record(),
    record(price="free"),
    record() + ",surplus",
    record(description='a 5" screen'),
    *record(description='"two\nlines"').split("\n"),
]


@pytest.fixture
def dirty(tmp_path):
    return write_files(
        tmp_path / "in", dump="\n".join([HEADER, *DIRTY_LINES, "", HEADER])
    )


def test_report_writes_every_excluded_line_to_rejected(spark, dirty, tmp_path):
    report_df = write_report(
        spark, ALPHA_WORD_BANDS, dirty, str(tmp_path / "out"), keep_rejected=True
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    reasons = ["bad_price", "surplus_fields", "ill_formed", "ill_formed", "ill_formed"]
    assert report_df.first().listing_count == 1 and set(LISTING_FIELDS) < set(
        rejected_df.columns
    )
    assert rows(rejected_df["raw_text", "reject_reason"]) == sorted(
        zip(DIRTY_LINES[1:], reasons)
    )


def test_clean_and_quarantine_counts_sum_to_input_count(spark, dirty, tmp_path):
    valid_df = write_clean_listings(
        spark, dirty, str(tmp_path / "a"), ALPHA_WORD_BANDS.profile
    )
    quarantined_df = write_quarantine(
        spark, dirty, str(tmp_path / "b"), ALPHA_WORD_BANDS.profile
    )
    assert (valid_df.count(), quarantined_df.count()) == (1, len(DIRTY_LINES) - 1)


def test_published_reports_account_for_every_line(spark, dirty, tmp_path):
    output = tmp_path / "out"
    covered_counts = dict(
        publish_reports(spark, dirty, str(output))["report", "covered_count"].collect()
    )
    assert covered_counts["model_stats"] == covered_counts["price_band_report"] == 2
    for name in covered_counts:
        assert (
            spark.read.parquet(str(output / name / "rejected")).count()
            == len(DIRTY_LINES) - 2
        )
    subdirs = {folder.name for folder in (output / "similar_components").iterdir()}
    assert subdirs == {"profiles", "links", "report", "text", "rejected"}


def test_report_combines_exports_and_dealer_files(spark, dirty, tmp_path):
    uploads = write_files(
        tmp_path / "uploads", one="\n".join([HEADER, *DIRTY_LINES[4:], DIRTY_LINES[1]])
    )
    rejected_df = report_on_all_files(spark, dirty, uploads, str(tmp_path / "out"))
    assert rows(rejected_df["folder", "line_no"]) == [
        (None, 4),
        *[(dirty, n) for n in range(3, 8)],
    ]
    assert (
        spark.read.parquet(str(tmp_path / "out" / "report")).first().listing_count == 2
    )


def test_output_path_overlapping_input_raises(spark, tmp_path):
    input_dir = tmp_path / "my data" / "listings"
    input_df = write_table(make_df(spark, [listing()]), str(input_dir))
    for source in (str(input_dir), f"file:{input_dir}/*.parquet", input_df):
        for output in (input_dir, input_dir.parent):
            with pytest.raises(ValueError, match="overlaps the input"):
                write_clean_listings(spark, source, str(output))
    with pytest.raises(ValueError, match="overlaps the input"):
        write_report(
            spark, MODEL_STATS, str(input_dir), output=str(input_dir / "stats")
        )
    assert (
        write_clean_listings(spark, str(input_dir), f"{input_dir}_clean").count() == 1
    )


def test_unreadable_and_empty_files_do_not_block_other_datasets(
    spark, tmp_path, caplog
):
    content = "\n".join([HEADER, *[record(vin=n) for n in range(3_000)]])
    datasets = {name: write_files(tmp_path / name) for name in ("corrupt", "cut")}
    (tmp_path / "corrupt" / "bad.csv.gz").write_bytes(b"not gzip")
    (tmp_path / "cut" / "half.csv.gz").write_bytes(
        gzip.compress(content.encode())[:-999]
    )
    datasets["zero"] = write_files(tmp_path / "zero", nothing="")
    datasets["good"] = write_files(tmp_path / "good 1%", one=content)

    statuses = rows(check_folders(spark, datasets)["dataset", "status", "file_count"])
    assert statuses == [
        ("corrupt", "unreadable", 0),
        ("cut", "unreadable", 0),
        ("good", "ok", 1),
        ("zero", "empty", 1),
    ]
    report_df = write_dataset_reports(
        spark, MODEL_STATS, datasets, str(tmp_path / "out")
    )
    assert rows(report_df["dataset", "listing_count"]) == [("good", 3_000)]
    assert "bad.csv.gz" in caplog.text and "half.csv.gz" in caplog.text


def test_header_is_read_without_full_file_scan(spark, tmp_path):
    content = "price\n" + "".join(f"{n}\n" for n in range(500_000))
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(content.encode())[:-999])
    assert CsvLines.from_folders(spark, [str(tmp_path)]).headers.first().header == [
        "price"
    ]


def test_header_is_read_from_files_only_spark_can_decompress(spark, tmp_path):
    lines_df = make_df(spark, [("price",), ("7",)], "line string").coalesce(1)
    lines_df.write.text(str(tmp_path / "packed"), compression="deflate")
    csv = CsvLines.from_folders(spark, [write_files(tmp_path, plain="a,price\n1,8")])
    assert rows(csv.records(["price"]).select("price")) == [("7",), ("8",)]


def test_dataset_texts_handle_mixed_column_order_and_multiline_fields(spark, tmp_path):
    reversed_columns = LISTING_FIELDS[::-1]
    multiline_record = record(
        reversed_columns, model_name="Ka", description='"lines\r\nlines"'
    )
    second_file_lines = [",".join(reversed_columns), multiline_record]
    folder = write_files(
        tmp_path / "in",
        a="\n".join([HEADER, *DIRTY_LINES]),
        b="\r\n".join(second_file_lines),
    )
    output = tmp_path / "out"
    (output / "price_band_alpha_words" / "text" / "dataset=stale").mkdir(parents=True)
    result_df = write_dataset_texts(spark, {"may": folder}, str(output), multiline=True)

    (partition_dir,) = (output / "price_band_alpha_words" / "text").glob("dataset=*")
    assert read_output_lines(partition_dir) == [
        "Reno | 2020 | low | num=3 | avg_days=10.0 | top3=['lines', 'car', 'clean']"
    ]
    assert result_df.count() == 4
    rejected_df = spark.read.parquet(str(output / "similar_components" / "rejected"))
    reasons = sorted(row.reject_reason for row in rejected_df.collect())
    assert reasons == ["bad_price", "ill_formed", "surplus_fields"]


def test_sorted_lines_preserve_order_across_files_and_splits(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.files.maxPartitionBytes", "500")
    numbers_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, '', 'b/c') label", "id * 7 % 3001 n"
    )
    write_sorted_lines(
        numbers_df, str(tmp_path), numbers_df["n"].cast("string"), "label", ["n"]
    )
    actual = rows(read_sorted_lines(spark, str(tmp_path), "label"))
    assert [(label, int(line)) for label, _, line in actual] == rows(numbers_df)
    assert [line_no for _, line_no, _ in actual] == [*range(1, 1_001), *range(1, 2_001)]
    assert len(list(tmp_path.glob("*/part-*"))) > 6
